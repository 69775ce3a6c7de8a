"""Tests for word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import words
from tests.llm.corpora import split_words


def decode_words(spans: words.TokenSpans) -> list[str]:
    return [
        bytes(spans.data[start:end]).decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaab \n\t\x0b\x00é 😀", max_size=40), max_size=8))
def test_splits_on_ascii_whitespace_and_hashes_without_collisions(texts):
    spans = words.split(pa.array(["sliced away", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert decode_words(spans) == expected
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_with_reordered_chunks_have_distinct_hashes():
    chunks = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    text = " ".join(a + b + c for a in chunks for b in chunks for c in chunks)
    assert len(set(words.split(pa.array([text])).hashes())) == 27


def test_tokenize_normalized_lowercases_and_strips_punctuation():
    spans = words.tokenize_normalized(pa.array(["“Ação,” said—O'Neil: ¿42?"]))
    assert decode_words(spans) == ["ação", "said", "o", "neil", "42"]


def test_rolling_hash_depends_on_words_and_order_but_not_offset():
    rolling_hash = words.KarpRabin(words.split(pa.array(["a b c a b c b a"])).hashes())
    ab, bc, _, second_ab, _, cb, ba = rolling_hash.of(np.arange(7), 2)
    assert ab == second_ab and len({ab, ba, bc, cb}) == 4
