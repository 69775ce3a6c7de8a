"""Tests for the block-max index against a full scan, and toxicity scoring on held-out documents."""

import numpy as np
import pytest

from lastro.llm import ragged, toxicity
from lastro.llm.block_max import BlockMaxIndex, Vectors
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    create_labels_df,
)

# Fictional insults used as test data.
INSULTS = ("Zorkwit!", "klutzhead,", "WAXBRAIN", "jinxwart")


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        terms, matrix[rows, terms], ragged.lengths_to_bounds((matrix > 0).sum(axis=1))
    )


@pytest.mark.parametrize("k", [1, 5, 900])
def test_index_neighbours_match_full_scan(k):
    rng = np.random.default_rng(0)
    # Small integer weights produce many exact ties.
    examples, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.06) * 1.0
        for n in (800, 200)
    )
    examples = examples[np.lexsort(examples.T)]
    actual = BlockMaxIndex(to_sparse_vectors(examples), 30, block_size=8).search(
        to_sparse_vectors(queries), k
    )

    dot_products = np.pad(queries @ examples.T, ((0, 0), (0, k)))
    nearest = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    similarities = np.take_along_axis(dot_products, nearest, 1)
    assert np.array_equal(actual.similarities, similarities)
    assert np.array_equal(actual.examples, np.where(similarities > 0, nearest, -1))
    n_candidate_blocks = (
        dot_products[:, :800].reshape(200, -1, 8).max(axis=2) > 0
    ).sum()
    assert actual.n_blocks_read <= n_candidate_blocks * (1 if k > 800 else 0.6)


def test_scores_held_out_documents_with_evidence_from_training_examples(spark, chance):
    def generate_text(is_toxic: bool) -> str:
        words = generate_words(chance, chance.randint(20, 400))
        for _ in range(is_toxic * max(2, len(words) // 50)):
            words.insert(chance.randrange(len(words)), chance.choice(INSULTS))
        return " ".join(words)

    documents_df = create_documents_df(
        spark, {doc_id: generate_text(doc_id % 8 == 0) for doc_id in range(700)}
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)]
    labels += [(501, None), (None, 1), (502, 7)]
    model = toxicity.fit(documents_df, create_labels_df(spark, labels))
    scored = collect_by_doc_id(toxicity.score(documents_df, model))
    for doc_id in range(500, 700):
        row = scored[doc_id]
        assert row.score > 0.7 if doc_id % 8 == 0 else row.score < 0.1
        similarities = [example.similarity for example in row.evidence]
        assert similarities == sorted(similarities, reverse=True)
        assert all(
            example.doc_id < 500 and example.label == 1 for example in row.evidence
        )
    assert np.mean([scored[n].score for n in range(500, 700)]) == pytest.approx(
        1 / 8, 0.1
    )
