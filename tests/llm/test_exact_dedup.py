"""Test exact deduplication against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from lastro.llm import corpus, exact_dedup
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    split_words,
)


@pytest.mark.parametrize("limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    prefix = "same start " * 20
    similar_texts = [
        prefix + "a",
        prefix + "b",
        prefix + " a",
        "ab c",
        "a bc",
        "abc",
        "é😀",
        "é 😀",
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *similar_texts, *["a crowd"] * 200]
    )
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    assert collect_sorted_rows(
        exact_dedup.duplicate_groups(create_documents_df(spark, texts))
    ) == sorted(expected)


def test_rereads_only_texts_with_same_length_and_prefix(spark, monkeypatch):
    requested_ids, original_only = [], corpus.only

    def spy_only(documents_df, ids_df):
        requested_ids.extend(row.doc_id for row in ids_df.collect())
        return original_only(documents_df, ids_df)

    monkeypatch.setattr(corpus, "only", spy_only)
    texts = {1: "alone in length", 2: "abcd", 3: "xycd", 4: "abzz"}
    groups_df = exact_dedup.duplicate_groups(
        create_documents_df(spark, texts), prefix_length=2
    )
    assert sorted(requested_ids) == [2, 4]
    assert groups_df.where("NOT kept").isEmpty()
