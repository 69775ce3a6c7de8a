"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

Abuse is typically a few words in a long text, so neighbours over the full vocabulary would only
share its topic. As is standard for nearest-neighbour text classification (Yang and Pedersen, 1997),
texts are therefore matched only on terms chosen by supervised feature selection. Every word still
adds one to its text's squared norm, so an isolated term in a long text gives low similarities.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, ragged, words
from lastro.llm.block_max import BlockMaxIndex, Vectors
from lastro.llm.fitting import minimise, sigmoid

# Each word yields itself and its byte prefixes as terms; prefixes act as language-agnostic stems.
_TERM_PREFIX_BYTES = (None, 6, 4)
# Feature selection thresholds: a term's G statistic, and its rate in toxic relative to clean texts.
_MIN_SIGNIFICANCE = 15
_MIN_LIFT = 10
# Smoothing added to every distance, so that one exact match does not dominate all other votes.
_MIN_DISTANCE = 0.05


class TfidfVocabulary(NamedTuple):
    """Term hashes and their inverse document frequencies."""

    terms: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Vectors:
        """Return a sparse vector of ``count * idf`` weights per text, divided by the text's norm."""
        tokens = words.tokenize_normalized(texts)
        rows, hashes = _extract_terms(tokens)
        term_ids = self.terms.get_indexer(hashes)
        n_columns = max(len(self.terms), 1)
        flat_indices, counts = np.unique(
            (rows * n_columns + term_ids)[term_ids >= 0], return_counts=True
        )
        rows, term_ids = np.divmod(flat_indices, n_columns)
        weights = counts * self.idf[term_ids]
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)) + tokens.counts)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        return Vectors(term_ids, weights / norms[rows], bounds)


class ToxicityModel(NamedTuple):
    """The indexed examples, and the slope and intercept that map their votes to log-odds."""

    space: TfidfVocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    calibration: np.ndarray


def fit(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Index up to ``max_examples`` rows from :func:`corpus.sample_labelled`; label 1 is toxic.

    Up to ``max_terms`` terms are selected from the sample, and their document frequencies are
    computed over all documents. Both limits bound the size of the model, which is sent to every
    task. Votes are calibrated with Platt scaling on leave-one-out predictions for the examples.
    """
    with runtime.temporary_scratch(documents.sparkSession) as scratch_dir:
        sample_df, (n_toxic, n_clean) = corpus.materialize_with_metrics(
            corpus.sample_labelled(documents, labels, max_examples),
            F.expr("count_if(label = 1)"),
            F.expr("count_if(label = 0)"),
            within=scratch_dir,
        )
        vocabulary = _fit_idf(
            documents,
            _select_discriminative_terms(sample_df, n_toxic, n_clean, max_terms),
        )
        doc_ids, example_labels, vectors = _vectorise_examples(sample_df, vocabulary)
    index = BlockMaxIndex(vectors, len(vocabulary.terms))
    neighbours, similarities, _ = index.search(vectors, n_neighbours + 1)
    is_self = neighbours == np.arange(len(doc_ids))[:, None]
    non_self = np.argsort(is_self, axis=1, kind="stable")[:, :-1]
    votes = _toxic_vote_share(
        example_labels,
        *(
            np.take_along_axis(matrix, non_self, 1)
            for matrix in (neighbours, similarities)
        ),
    )
    return ToxicityModel(
        vocabulary,
        index,
        doc_ids,
        example_labels,
        n_neighbours,
        _fit_calibration(votes, example_labels),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability as ``score``, and ``evidence``.

    ``evidence`` lists the ``doc_id``, ``label`` and ``similarity`` of the voting neighbours,
    nearest first, with ties broken by index order. A text with none of the model's terms, such as
    a null or empty one, has no evidence and no toxic votes. A model with no examples scores every
    row 0.5.

    Each row is scored in full and independently, without a shuffle, even if its id is null or
    duplicated. Empty input gives empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        queries = model.space.vectors(batch["text"])
        neighbours, similarities, _ = model.index.search(queries, model.n_neighbours)
        slope, intercept = model.calibration
        scores = sigmoid(
            slope * _toxic_vote_share(model.labels, neighbours, similarities)
            + intercept
        )
        is_valid = neighbours >= 0
        evidence = ragged.to_struct_list_array(
            ragged.lengths_to_bounds(is_valid.sum(axis=1)),
            doc_id=model.ids[neighbours[is_valid]],
            label=model.labels[neighbours[is_valid]],
            similarity=similarities[is_valid],
        )
        return [batch["doc_id"], scores, evidence]

    evidence_field = (
        "evidence array<struct<doc_id: long, label: int, similarity: double>>"
    )
    schema = f"doc_id long, score double, {evidence_field}"
    return corpus.map_texts(corpus.select_texts(documents), score_batch, schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Apply :func:`corpus.deduplicate_by_id` and keep the full rows scoring below ``threshold``."""
    documents = corpus.deduplicate_by_id(documents)
    return corpus.exclude_documents(
        documents, score(documents, model).where(F.col("score") >= threshold)
    )


def _extract_terms(tokens: words.TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    hashes = [
        tokens.hashes(n_bytes) + salt for salt, n_bytes in enumerate(_TERM_PREFIX_BYTES)
    ]
    return np.tile(ragged.parent_indices(tokens.counts), len(hashes)), np.concatenate(
        hashes
    )


def _select_discriminative_terms(
    sample_df: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> pd.Index:
    """Select the terms most strongly associated with the toxic label by a likelihood-ratio test."""

    def count_terms_by_label(batch: pa.RecordBatch) -> list:
        rows, hashes = _extract_terms(words.tokenize_normalized(batch["text"]))
        is_first = ~pd.Index(words.mix64(hashes, rows)).duplicated()
        codes, terms = pd.factorize(hashes[is_first])
        toxic_counts = np.bincount(codes, batch["label"].to_numpy()[rows[is_first]])
        return [terms, toxic_counts, np.bincount(codes) - toxic_counts]

    def log_likelihood(doc_frequency: Column, n_texts: int) -> Column:
        summands = (
            F.when(n > 0, n * F.log(n / max(n_texts, 1)))
            for n in (doc_frequency, n_texts - doc_frequency)
        )
        return sum(summand.otherwise(0) for summand in summands)

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    per_class_log_likelihood = log_likelihood(toxic_count, n_toxic) + log_likelihood(
        clean_count, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
    top_terms_df = (
        corpus.map_texts(
            sample_df, count_terms_by_label, "term long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(toxic_count * n_clean >= clean_count * n_toxic * _MIN_LIFT)
        .where(g_statistic >= _MIN_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pd.Index(top_terms_df.toArrow()["term"].to_numpy())


def _fit_idf(documents: DataFrame, terms: pd.Index) -> TfidfVocabulary:
    """Return a vocabulary of ``terms`` with smoothed IDF weights computed over all documents."""
    unweighted = TfidfVocabulary(terms, np.ones(len(terms)))

    def count_doc_frequencies(batch: pa.RecordBatch) -> list:
        # An extra sentinel term carries the total document count.
        term_ids, counts = np.unique(
            unweighted.vectors(batch["text"]).terms, return_counts=True
        )
        return [np.append(term_ids, len(terms)), np.append(counts, batch.num_rows)]

    counts_df = corpus.map_texts(
        corpus.select_texts(documents), count_doc_frequencies, "term long, n long"
    )
    frequencies = np.zeros(len(terms) + 1)
    for term_id, frequency in counts_df.groupBy("term").sum("n").collect():
        frequencies[term_id] = frequency
    return TfidfVocabulary(
        terms, 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))
    )


def _vectorise_examples(
    sample_df: DataFrame, vocabulary: TfidfVocabulary
) -> tuple[np.ndarray, np.ndarray, Vectors]:
    """Return the sample's ids, labels and vectors, sorted by terms so similar ones share a block."""

    def vectorise_batch(batch: pa.RecordBatch) -> list:
        terms, weights, bounds = vocabulary.vectors(batch["text"])
        vectors = ragged.to_list_array(terms, bounds), ragged.to_list_array(
            weights, bounds
        )
        return [batch["doc_id"], batch["label"], batch["draw"], *vectors]

    schema = (
        "doc_id long, label int, draw long, terms array<long>, weights array<double>"
    )
    vectors_df = corpus.map_texts(
        sample_df.withColumn("draw", F.xxhash64("text")), vectorise_batch, schema
    )
    table = vectors_df.toArrow().sort_by("draw")
    term_lists = table["terms"].to_pylist()
    table = table.take(
        np.array(sorted(range(len(term_lists)), key=term_lists.__getitem__), np.int64)
    )
    terms, bounds = ragged.from_list_array(table["terms"])
    weights, _ = ragged.from_list_array(table["weights"])
    return (
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        Vectors(terms, weights, bounds),
    )


def _toxic_vote_share(
    labels: np.ndarray, neighbours: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the toxic vote share, weighted by similarity / distance, with one clean prior vote."""
    weights = similarities / (1 - similarities + _MIN_DISTANCE)
    return (np.append(labels, 0)[neighbours] * weights).sum(axis=1) / (
        1 + weights.sum(axis=1)
    )


def _fit_calibration(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([votes, np.ones_like(votes)], axis=1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        loss = np.logaddexp(0, log_odds).sum() - targets @ log_odds
        return loss, (sigmoid(log_odds) - targets) @ features

    return minimise(loss_and_gradient, np.zeros(2))
