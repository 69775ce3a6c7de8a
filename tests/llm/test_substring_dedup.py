"""Tests for substring deduplication against a brute-force index of all word windows."""

import pyarrow as pa
import pytest

from lastro.llm.substring_dedup import remove_repeats
from lastro.llm.suffix_trees import Subtree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    edited,
    create_documents_df,
    generate_words,
    assign_random_ids,
    split_words,
)


def assert_equals_brute_force(result_df, texts: dict, width: int) -> None:
    actual = collect_by_doc_id(result_df)
    first_doc_by_window = {}
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, removed, row = split_words(texts[doc_id]), set(), actual[doc_id]
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + width))
        assert [pos for span in row.spans for pos in range(*span)] == sorted(removed)
        assert not any(span.end in removed for span in row.spans)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("group_size", [12_000, 48], ids=["one tree", "denser trees"])
def test_passages_near_window_length_match_brute_force(spark, chance, group_size):
    passage = generate_words(chance, 130)
    word_lists = []
    for _ in range(120):
        start = chance.randrange(40)
        length = chance.choice([20, 49, 50, 51, 70, 90])
        padding = [generate_words(chance, chance.randrange(60)) for _ in range(2)]
        word_lists.append([*padding[0], *passage[start : start + length], *padding[1]])
    original = generate_words(chance, 600)
    repeated = generate_words(chance, 60) * 2
    word_lists += [
        repeated,
        *(edited(chance, original, n_edits) for n_edits in (0, 0, 1, 5, 20)),
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, word_lists)]
    )
    assert_equals_brute_force(
        remove_repeats(create_documents_df(spark, texts), 50, group_size), texts, 50
    )


@pytest.mark.parametrize(("width", "group_size"), [(1, 16), (9, 16), (13, 400)])
def test_texts_with_two_word_vocabulary_match_brute_force(
    spark, chance, width, group_size
):
    texts = assign_random_ids(
        " ".join(chance.choices("ab", k=chance.randrange(80))) for _ in range(60)
    )
    assert_equals_brute_force(
        remove_repeats(create_documents_df(spark, texts), width, group_size),
        texts,
        width,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b c", 2: " É\n\na\tb  c\nlast \n", 3: "A b  c\n"}
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts), window_words=3)
    )
    assert [actual[doc_id].text for doc_id in texts] == [
        "a b c",
        " É\n\nlast \n",
        "A b  c\n",
    ]


def test_leaves_share_ancestors_up_to_common_prefix_length():
    tree = Subtree(pa.chunked_array([["a b c", "x b c", "a b d", "a b"]]))
    assert [len(set(tree.nodes_at(depth))) for depth in range(4)] == [1, 2, 2, 4]
