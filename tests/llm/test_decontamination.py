"""Test greedy string tiling and benchmark decontamination against a brute-force reference."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import decontamination, tiling, words
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    assign_random_ids,
)


def brute_force_matches(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (
                    i + n < len(item)
                    and j + n < len(text)
                    and item[i + n] == text[j + n]
                ):
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_match:
            return tiles
        item[i : i + n], text[j : j + n] = ["item tile"] * n, ["text tile"] * n
        tiles.append(longest_match)


SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, text, min_match):
    hashed_sequences = (
        words.mix64(np.array(sequence, np.int64)) for sequence in (item, text)
    )
    assert tiling.greedy_string_tiling(
        *hashed_sequences, min_match
    ) == brute_force_matches(item, text, min_match)


@pytest.mark.parametrize(
    "n_cells", [1, 1 << 20], ids=["full filter", "selective filter"]
)
def test_find_leaks_matches_brute_force(spark, chance, monkeypatch, n_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", n_cells)
    common_prefix = generate_words(chance, 9)
    items = [
        common_prefix + generate_words(chance, chance.randint(0, 25)) for _ in range(8)
    ]
    word_lists = []
    for _ in range(60):
        item, text = chance.choice(items), []
        for _ in range(chance.randint(1, 4)):
            start = chance.randrange(len(item))
            text += item[start : start + chance.randint(2, 14)]
            text += generate_words(chance, chance.randrange(4))
        word_lists.append(text)
    texts = assign_random_ids(map(" ".join, word_lists))
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in enumerate(items):
            tiles = sorted(brute_force_matches(item, text.split(), 4))
            if (coverage := sum(length for _, _, length in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark_df = create_documents_df(
        spark, enumerate(map(" ".join, items)), "item_id"
    )
    assert expected
    assert collect_sorted_rows(
        decontamination.find_leaks(create_documents_df(spark, texts), benchmark_df)
    ) == sorted(expected)


def test_flags_reordered_and_reformatted_item_but_not_short_quote(spark, chance):
    item = generate_words(chance, 30)
    reordered = [
        *item[20:],
        *generate_words(chance, 500),
        *item[10:20],
        "and",
        *item[:10],
    ]
    texts = {
        1: re.sub(" ", ",\n", " ".join(reordered).upper()),
        2: " ".join(item[:14]),
        3: " ".join(item[:15]),
        4: " ".join(item[:10] * 3),
    }
    items = [
        (9, " ".join(item)),
        (8, " ".join(item)),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents_df = create_documents_df(spark, texts)
    leaks_df = decontamination.find_leaks(
        documents_df, create_documents_df(spark, items, "item_id")
    )
    assert collect_sorted_rows(
        decontamination.contamination(documents_df, leaks_df)
    ) == [
        (1, True, 1, 8, 1.0),
        (2, False, 0, None, 0.0),
        (3, True, 1, 8, 0.5),
        (4, False, 0, None, 0.0),
    ]


def test_empty_benchmark_returns_no_leaks(spark):
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, {1: "a b c d e"}),
        create_documents_df(spark, {}, "item_id"),
    )
    assert leaks_df.isEmpty()
