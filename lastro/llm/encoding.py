"""Encode batches of texts as token ids inside a Spark task, using the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lastro.llm import ragged, words

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
# An encoder stops caching new words once its cache reaches this size.
_MAX_KNOWN_WORDS = 200_000


class _Glossary(NamedTuple):
    """A cache of words and their packed ``ids``. ``places`` maps sorted ``hashes`` to word indices."""

    spellings: pa.Array
    ids: pa.Array
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def blank(cls) -> "_Glossary":
        """Create a cache with only an empty sentinel word, whose maximal hash keeps lookups in range."""
        sentinel = pa.array([b""], pa.large_binary())
        return cls(
            sentinel,
            sentinel,
            np.array([np.iinfo(np.int64).max]),
            np.zeros(1, np.int32),
        )

    def find(self, spellings: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 on a miss. Hash lookups are verified by comparing bytes."""
        indices = self.places[np.searchsorted(self.hashes, _hashes(spellings))]
        return np.where(pc.equal(self.spellings.take(indices), spellings), indices, -1)

    def adding(self, spellings: pa.Array, ids: pa.Array) -> "_Glossary":
        hashes = _hashes(spellings)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self.hashes, hashes[order])
        return _Glossary(
            pa.concat_arrays([self.spellings, spellings]),
            pa.concat_arrays([self.ids, ids]),
            np.insert(self.hashes, insertion_points, hashes[order]),
            np.insert(self.places, insertion_points, len(self.places) + order),
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the space after a word. For these tokenizers,
    ids are cached per word and only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _is_word_splittable(json.loads(tokenizer_json))
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = _Glossary.blank()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Build the tokenizer lazily, so it is not serialised to executors with the encoder."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(ids_per_text), ragged.lengths_to_bounds(
                np.array(list(map(len, ids_per_text)))
            )
        data, offsets = ragged.from_binary_array(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_array = ragged.to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(word_array.dictionary).take(word_array.indices)
        ids, bounds = ragged.from_binary_array(encoded, ID_TYPE)
        return ids, bounds[np.searchsorted(word_offsets, offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding those that are not cached."""
        indices = self._known.find(distinct_words)
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        cached_ids = self._known.ids.take(indices[~is_new])
        new_ids = self._encode_words(new_words)
        if len(self._known.places) < _MAX_KNOWN_WORDS:
            self._known = self._known.adding(new_words, new_ids)
        indices[np.argsort(is_new, kind="stable")] = np.arange(len(indices))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = ragged.from_binary_array(distinct_words)
        can_concat = _word_boundary_mask(data)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        chunks = ragged.to_binary_array(data, offsets[~can_concat]).to_pylist()
        ids_per_chunk = chain(
            [np.empty(0, ID_TYPE)], (self._ids(chunk.decode()) for chunk in chunks)
        )
        ids = np.concatenate(list(ids_per_chunk))
        token_offsets = ragged.lengths_to_bounds(self._token_bytes[ids])
        return ragged.to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _hashes(spellings: pa.Array) -> np.ndarray:
    data, offsets = ragged.from_binary_array(spellings)
    return words.hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


def _is_word_splittable(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in tokenizer_config["added_tokens"]
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a character known not to be whitespace.

    These characters are visible ASCII and the two-byte range U+00C0 to U+07FF. The mask has one
    entry per byte, plus one for the end offset.
    """
    after_word = np.zeros(len(data) + 1, bool)
    after_word[1:] = words.between(data, "!", "~")
    after_word[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return after_word & np.append(data == 0x20, False)
