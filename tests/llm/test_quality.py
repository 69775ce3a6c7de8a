"""Tests for the line-quality CRF against brute-force enumeration and on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from lastro.llm import crf, quality
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    create_labels_df,
    generate_prose,
)


def generate_junk_text(rng, n_lines: int) -> str:
    """Generate synthetic, deliberately low-quality lines of text."""
    separator, convert_case = rng.choice(
        [(" | ", str.lower), ("!! ", str.upper), ("### ", str.lower)]
    )
    return "\n".join(
        convert_case(separator.join(generate_words(rng, 10))) for _ in range(n_lines)
    )


def compute_log_weights(model, features):
    """Return the unnormalised log probability of every label sequence for one chain."""
    unary_potentials = model.potentials(features, np.array([0, len(features)]))
    return {
        labels: unary_potentials @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(
        0, 1, rng.normal(size=(3, 2)), 0.3, rng.normal(size=(2, 2))
    )
    features = rng.normal(size=(11, 2))
    bounds = np.array([0, 1, 1, 7, 11, 11])
    expected = []
    for start, end in pairwise(bounds):
        log_weights = compute_log_weights(model, features[start:end])
        expected += list(
            np.average(list(log_weights), 0, np.exp(list(log_weights.values())))
        )
    assert model.marginals(features, bounds) == pytest.approx(expected)


def test_fit_maximises_penalised_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2))
    bounds = np.arange(0, 61, 4)
    labels = (
        features[:, 0] + np.roll(features[:, 1], 1) + rng.normal(size=60) > 0
    ).astype(int)

    def penalised_log_likelihood(model):
        total = -sum(np.sum(np.square(param)) for param in model[2:]) / 2
        for start, end in pairwise(bounds):
            log_weights = compute_log_weights(model, features[start:end])
            total += log_weights[tuple(labels[start:end])] - np.logaddexp.reduce(
                list(log_weights.values())
            )
        return total

    fitted = crf.fit(features, labels, bounds, ridge=1)
    for _ in range(20):
        perturbed = (
            param + rng.normal(0, 0.01, np.shape(param)) for param in fitted[2:]
        )
        assert penalised_log_likelihood(
            crf.LinearChainCRF(*fitted[:2], *perturbed)
        ) < penalised_log_likelihood(fitted)


def test_classifies_held_out_documents_and_flags_bad_lines(spark, chance):
    texts = {
        n: (
            generate_prose(chance, chance.randint(30, 150))
            if n % 4
            else generate_junk_text(chance, 2 + n % 9)
        )
        for n in range(400)
    }
    labels_df = create_labels_df(
        spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300))
    )
    model = quality.fit(create_documents_df(spark, texts), labels_df)
    mixed_text = "\n".join(
        [
            generate_prose(chance, 48),
            "",
            generate_junk_text(chance, 4),
            generate_prose(chance, 48),
        ]
    )
    scored = collect_by_doc_id(
        quality.score(create_documents_df(spark, {**texts, -1: mixed_text}), model)
    )

    assert all(
        (scored[doc_id].score >= 0.5) == (doc_id % 4 > 0) for doc_id in range(300, 400)
    )
    assert scored[-1].bad_lines == [5, 6, 7, 8]
    line_sizes = [len(line.encode()) for line in mixed_text.split("\n")]
    assert scored[-1].score == pytest.approx(
        1 - sum(line_sizes[5:9]) / sum(line_sizes), abs=0.05
    )
