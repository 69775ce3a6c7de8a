"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from lastro.llm import jaccard_join, jaccard_tiles, shingles
from lastro.llm.jaccard_join import JaccardJoinConfig, similarity_classes
from lastro.llm.jaccard_tiles import Tile
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    create_documents_df,
    generate_words,
    assign_random_ids,
    split_words,
)


def brute_force_similarity_classes(
    texts: dict, config: JaccardJoinConfig
) -> list[tuple]:
    shingle_sets = {}
    shingle_size = config.shingle_words
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    neighbors = {
        a: [
            b
            for b, y in shingle_sets.items()
            if a != b and x and len(x & y) >= config.ratio * len(x | y)
        ]
        for a, x in shingle_sets.items()
    }
    component_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbors[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


@pytest.fixture
def texts(chance) -> dict:
    """Build edit chains, a near-duplicate cluster with outliers, exact copies and boilerplate."""
    base_words = generate_words(chance, 120)
    boilerplate = generate_words(chance, 60)
    word_lists = [
        edited(chance, base_words, chance.choice([0, 1, 1, 1, 2, 3, 4]))
        for _ in range(150)
    ]
    word_lists += [
        boilerplate + generate_words(chance, chance.randint(1, 30)) for _ in range(60)
    ]
    for _ in range(12):
        words = generate_words(chance, chance.randint(20, 200))
        for _ in range(8):
            word_lists.append(words := edited(chance, words, chance.randint(0, 3)))
    return assign_random_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, word_lists)]
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(tile_shingles=5_000),
        JaccardJoinConfig(2, 0.5, 4, 8_000),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, texts, join):
    classes_df = similarity_classes(
        create_documents_df(spark, texts), join, count_links=True
    )
    assert collect_sorted_rows(classes_df) == brute_force_similarity_classes(
        texts, join
    )


@pytest.mark.parametrize("n_busy", [0, 30])
def test_pruning_comparisons_within_clusters_preserves_components(
    spark, texts, monkeypatch, n_busy
):
    monkeypatch.setattr(shingles, "MAX_BUSY_SHINGLES", n_busy)
    config = JaccardJoinConfig(tile_shingles=3_000)
    expected = [row[:3] for row in brute_force_similarity_classes(texts, config)]
    assert (
        collect_sorted_rows(
            similarity_classes(create_documents_df(spark, texts), config)
        )
        == expected
    )


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(
    spark, chance, monkeypatch
):
    candidate_counts = []
    original_compare = jaccard_join._compare

    def spy_compare(shingle_sets_df, candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_compare(shingle_sets_df, candidates_df, config)

    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    body = " ".join(generate_words(chance, 100))
    near_duplicates_df = create_documents_df(
        spark, {doc_id: f"{body} copy{doc_id}" for doc_id in range(3_000)}
    )
    classes_df = similarity_classes(
        near_duplicates_df, JaccardJoinConfig(tile_shingles=10_000)
    )
    assert classes_df.where("component_id = 0").count() == 3_000
    assert sum(candidate_counts) < 3 * 3_000


def test_threshold_is_inclusive_and_exact(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = {
        1: make_text("a", 100),
        2: make_text("a", 80),
        3: make_text("b", 100),
        4: make_text("b", 79),
    }
    actual = collect_sorted_rows(similarity_classes(create_documents_df(spark, texts)))
    assert actual == [(1, 100, 1), (2, 80, 1), (3, 100, 3), (4, 79, 4)]


def test_additional_shingle_orderings_prune_candidate_pairs():
    # The sets share only their rarest shingle.
    shingle_ids = np.arange(40 * 50).reshape(40, 50)
    shingle_ids[:, 0] = 0
    tile = Tile(np.full(40, 50), np.full(40, 50), shingle_ids.ravel())
    n_pairs = [
        np.triu(
            jaccard_tiles.find_candidate_pairs(tile, tile, Fraction(4, 5), n_orderings),
            1,
        ).sum()
        for n_orderings in (1, 3)
    ]
    assert n_pairs[0] == 40 * 39 / 2 and n_pairs[1] < n_pairs[0] / 10
