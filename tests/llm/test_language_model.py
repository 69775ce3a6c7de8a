"""Tests for the GRU language model: gradients, probabilities and training."""

import math
from collections import Counter

import numpy as np
import pytest

from lastro.llm import gru, language_model
from lastro.llm.language_model import TrainingConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    assign_random_ids,
    generate_prose,
    split_words,
)

END = 2
NETWORK = gru.GRUNetwork(n_units=3, class_bounds=np.array([0, 1, 4, 7]), end=END)


@pytest.fixture
def weights() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial(np.ones(7), 0)))


def compute_window_loss(weights, inputs, targets, state):
    return NETWORK.backpropagate(
        weights, inputs, np.ones(inputs.shape, bool), targets, state
    )


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    window = rng.integers(0, 7, (6, 4)), rng.integers(0, 7, 24), rng.normal(size=(3, 4))
    perturbations = 1e-6 * np.eye(len(weights))
    differences = [
        compute_window_loss(weights + delta, *window)[0]
        - compute_window_loss(weights - delta, *window)[0]
        for delta in perturbations
    ]
    assert compute_window_loss(weights, *window)[1] == pytest.approx(
        np.array(differences) / 2e-6, abs=1e-7
    )


def test_token_probabilities_sum_to_one(weights):
    inputs = np.array([[5]])
    state = np.full((3, 1), 0.4)
    losses = [
        compute_window_loss(weights, inputs, np.array([token]), state)[0]
        for token in range(7)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_texts(weights):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.choice([0, 1, 3, 4, 5, 6], n), END) for n in (700, 0, 3, 256)
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [
        -len(ids)
        * compute_window_loss(weights, np.roll(ids, 1)[:, None], ids, np.zeros((3, 1)))[
            0
        ]
        for ids in texts
    ]
    actual = NETWORK.log_likelihoods(weights, np.concatenate(texts), bounds)
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("limit", [0, 100, 10**6], ids=["joined", "both", "broadcast"])
def test_untrained_model_matches_unigram_baseline(spark, chance, monkeypatch, limit):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_COUNTS", limit)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_prose(chance, 80) for _ in range(40)),
            *EDGE_CASE_TEXTS,
        ]
    )
    train_texts = dict(list(texts.items())[:35])
    tokens = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_texts for token in tokens[doc_id])
    model = language_model.fit(
        create_documents_df(spark, train_texts), TrainingConfig(20, learning_rate=0)
    )
    assert model.n_tokens == counts.total()
    for doc_id, row in collect_by_doc_id(
        language_model.score(create_documents_df(spark, texts), model)
    ).items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(unigram_score, rel=1e-5)


def test_averaged_replicas_learn_word_order(spark, chance):
    def make_cyclic_words(start: int) -> list[str]:
        return [f"w{(start + step) % 30}" for step in range(100)]

    train_df = create_documents_df(
        spark, {doc_id: " ".join(make_cyclic_words(doc_id)) for doc_id in range(1_500)}
    )
    model = language_model.fit(train_df, TrainingConfig(tokens_per_replica=30_000))
    held_out = {
        0: " ".join(make_cyclic_words(7)[:60]),
        1: " ".join(chance.sample(make_cyclic_words(7)[:60], 60)),
    }
    scored = collect_by_doc_id(
        language_model.score(create_documents_df(spark, held_out), model)
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[1].score < scored[0].base_score < 4 * scored[0].score
