"""Per-line features for the quality model: layout, character classes and repetition."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lastro.llm import ragged, words

_SENTENCE_ENDS = np.frombuffer(b".?!\"')", np.uint8)
_BYTE_CLASSES = {
    "symbol": bytes(range(0x80)),
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "pause": b".,;:?\"'()-",
}
# If a byte appears in several classes, the last one takes precedence.
_CLASS_OF_BYTE = np.array(
    [
        max(i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
        for byte in range(256)
    ]
)


class LineFeatures(NamedTuple):
    """Features of non-blank lines. ``numbers`` are 0-based per text and include blank lines."""

    numbers: np.ndarray
    n_bytes: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute language-agnostic features for every non-blank line of the texts."""
    tokenized = words.split(texts)
    line_starts = np.append(0, np.flatnonzero(tokenized.data == ord("\n")) + 1)
    first_words = np.searchsorted(tokenized.starts, line_starts)
    non_blank = np.flatnonzero(np.diff(first_words))
    word_bounds = np.append(first_words[non_blank], len(tokenized.starts))
    bounds = np.searchsorted(word_bounds, tokenized.bounds)
    row_indices = ragged.parent_indices(np.diff(bounds))
    line_indices = np.arange(len(non_blank))
    n_bytes = np.diff(line_starts)[non_blank] - 1
    n_words = np.diff(word_bounds)

    bins = (
        ragged.parent_indices(np.diff(line_starts)) * len(_BYTE_CLASSES)
        + _CLASS_OF_BYTE[tokenized.data]
    )
    class_counts = np.bincount(
        bins, minlength=(len(line_starts) - 1) * len(_BYTE_CLASSES)
    )
    class_fractions = class_counts.reshape(-1, len(_BYTE_CLASSES))[non_blank].T / (
        n_bytes + 1
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(mask, word_bounds, np.int64) / n_words

    # Salt with the row index so that hashes only match within the same text.
    hashes = words.mix64(tokenized.hashes(), ragged.parent_indices(tokenized.counts))
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[tokenized.bounds[:-1][tokenized.counts > 0]] = 0
    bigram_hashes = words.mix64(previous_hashes) + hashes
    word_bytes = tokenized.ends - tokenized.starts
    features = [
        *class_fractions,
        *np.sqrt(class_fractions),
        np.log(n_bytes),
        np.log(n_words),
        compute_word_fraction(word_bytes <= 3),
        compute_word_fraction(hashes == previous_hashes),
        compute_word_fraction(pd.Index(bigram_hashes).duplicated(keep=False)),
        pd.Index(
            ragged.segment_sums(words.mix64(bigram_hashes), word_bounds)
        ).duplicated(),
        words.between(tokenized.data[tokenized.starts[word_bounds[:-1]]], "A", "Z"),
        np.isin(
            tokenized.data[tokenized.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
        ),
        line_indices == bounds[row_indices],
        line_indices == bounds[row_indices + 1] - 1,
        np.log(tokenized.counts[row_indices]),
        tokenized.counts[row_indices] ** -0.5,
    ]
    line_numbers = (
        non_blank - np.searchsorted(line_starts, tokenized.offsets)[row_indices]
    )
    return LineFeatures(line_numbers, n_bytes, np.stack(features, axis=1), bounds)


N_FEATURES = 2 * len(_BYTE_CLASSES) + 12
