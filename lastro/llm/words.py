"""Finding and hashing the words of a batch of texts inside a task, without a loop over them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm import ragged

# The characters between words, as a regular expression.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenSpans(NamedTuple):
    """Byte ranges within ``data``. Texts begin at byte ``offsets`` and at word ``bounds``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = self.ends - self.starts
        return hash_byte_ranges(self.data, self.starts, lengths.clip(0, max_bytes))


def split(texts: pa.Array) -> TokenSpans:
    """The runs of characters between ASCII whitespace."""
    data, offsets = _encode_with_newlines(texts)
    return _token_spans_from_mask(
        data, offsets, (data != 0x20) & ~between(data, "\t", "\r")
    )


def tokenize_normalized(texts: pa.Array) -> TokenSpans:
    """The words in lower case and without punctuation, which separates them like whitespace."""
    data, offsets = _encode_with_newlines(pc.utf8_lower(texts))
    inside = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # In UTF-8, Latin-1 signs start with C2, and typographic spaces, dashes and quotes with E2 80.
    signs = np.flatnonzero(data == 0xC2)
    marks = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    inside[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
    return _token_spans_from_mask(data, offsets, inside)


def _encode_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with a line feed after each, and the bounds of the texts."""
    return ragged.from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _token_spans_from_mask(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> TokenSpans:
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges.reshape(-1, 2).T.copy()
    return TokenSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one. Each seed gives an unrelated order."""
    mixed = (
        values.view(np.uint64)
        + np.atleast_1d(seed + 1).astype(np.uint64) * _GOLDEN_RATIO_64
    )
    for shift, scrambler in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= scrambler
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(octets[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths
    long = np.flatnonzero(lengths > 8)
    n_further = (lengths[long] - 1) // 8
    owner = np.repeat(long, n_further)
    skipped = 8 * ragged.concat_ranges(1, n_further)
    kept = _BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    np.add.at(hashes, owner, mix64(octets[starts[owner] + skipped] & kept, skipped))
    return mix64(hashes)


class KarpRabin:
    """Running sums over a sequence of word hashes, which give any stretch's hash in one step."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64, np.uint64))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes.view(np.uint64) * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hashes of the stretches. Equal words give equal hashes wherever they stand."""
        shifted = self._sums[starts + lengths] - self._sums[starts]
        return mix64(shifted * self._inverse_powers[starts])
