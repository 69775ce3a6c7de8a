"""Score document quality with a conditional random field that labels each line good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import corpus, crf, line_features, ragged
from lastro.llm.crf import LinearChainCRF

# For training, documents are split into parts of this many lines. Every document's first part is
# sampled before any later part, so one huge document cannot dominate the sample.
_LINES_PER_PART = 500


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_lines: int = 120_000,
    ridge: float = 1.0,
) -> LinearChainCRF:
    """Train the CRF on a sample from :func:`corpus.sample_labelled`, where label 1 means good.

    The sample is capped at ``max_examples`` documents and ``max_lines`` lines. Each line inherits
    its document's label. That alone would produce no label transitions, so every third document is
    concatenated with the previous one to simulate pages of mixed quality.
    """

    def featurize_batch(batch: pa.RecordBatch) -> list:
        lines = line_features.extract_line_features(batch["text"])
        row_indices = ragged.parent_indices(np.diff(lines.bounds))
        feature_bounds = line_features.N_FEATURES * np.arange(len(row_indices) + 1)
        features = ragged.to_binary_array(
            lines.features.astype(np.float32).ravel(), feature_bounds
        )
        return [
            batch["draw"].take(row_indices),
            lines.numbers,
            batch["label"].take(row_indices),
            features,
        ]

    sample = corpus.sample_labelled(documents, labels, max_examples)
    schema = "draw long, line long, label int, features binary"
    lines = corpus.map_texts(
        sample.withColumn("draw", F.xxhash64("text")), featurize_batch, schema
    )
    lines = lines.selectExpr("*", f"line DIV {_LINES_PER_PART} AS part")
    sampled_lines = lines.orderBy("part", "draw", "line").limit(max_lines).toArrow()
    features, _ = ragged.from_binary_array(sampled_lines["features"], np.float32)
    _, part_starts = np.unique(
        np.add(sampled_lines["draw"], sampled_lines["part"]), return_index=True
    )
    bounds = np.append(np.delete(np.sort(part_starts), np.s_[2::3]), len(sampled_lines))
    features = features.reshape(-1, line_features.N_FEATURES).astype(np.float64)
    return crf.fit(features, sampled_lines["label"].to_numpy(), bounds, ridge)


def score(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its ``bad_lines`` line numbers.

    The score is the byte-weighted mean of each line's probability of being good. Line numbers are
    0-based, and blank lines are not scored. Null, empty or blank text scores 0.

    Each row is scored in full and independently, without a shuffle, including rows with null or
    duplicate ids. Empty input returns an empty DataFrame.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        lines = line_features.extract_line_features(batch["text"])
        good_probs = model.marginals(lines.features, lines.bounds)
        n_bytes = ragged.segment_sums(lines.n_bytes, lines.bounds)
        scores = ragged.segment_sums(
            good_probs * lines.n_bytes, lines.bounds
        ) / np.maximum(n_bytes, 1)
        bad_indices = np.flatnonzero(good_probs < 0.5)
        bad_lines = ragged.to_list_array(
            lines.numbers[bad_indices], np.searchsorted(bad_indices, lines.bounds)
        )
        return [batch["doc_id"], scores, bad_lines]

    schema = "doc_id long, score double, bad_lines array<long>"
    return corpus.map_texts(corpus.select_texts(documents), score_batch, schema)
