"""Compute word shingle sets and find the shingles shared between documents."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, ragged, words

# Maximum number of hot (most frequent) shingles, which are sent to every task and salted across
# all buckets. Every other shingle is counted in a single bucket.
MAX_BUSY_SHINGLES = 500_000

_POSTINGS_PER_BUCKET = 500_000
# Shuffle partition counts are limited, so above this cap each task counts several buckets.
_MAX_COUNTING_TASKS = 100_000
# A shingle is a hot candidate if it occurs in at least this many documents of one batch.
_MIN_SIGHTINGS = 4
# Rank offset that sorts hot shingles after all exactly counted ones.
_BUSY_RANK = 1 << 40


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    or none if it has no words.
    """
    tokens = words.split(pc.ascii_lower(texts))
    widths = np.minimum(tokens.counts, width)
    n_shingles = np.where(widths > 0, tokens.counts - widths + 1, 0)
    rows = ragged.parent_indices(n_shingles)
    starts = ragged.concat_ranges(tokens.bounds[:-1], n_shingles)
    shingles = words.KarpRabin(tokens.hashes()).of(starts, widths[rows])
    is_first = ~pd.Index(shingles + rows).duplicated()
    return shingles[is_first], np.searchsorted(
        rows[is_first], np.arange(len(texts) + 1)
    )


def summarise_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``sighted``.

    ``sighted`` holds the hot candidates: shingles that occur in several documents of a batch. They
    are listed once, with their counts, on the first document of the batch.
    """

    def summarise_batch(batch: pa.RecordBatch) -> list:
        shingles, bounds = compute_shingle_sets(batch["text"], width)
        fingerprints = np.stack(
            [
                ragged.segment_sums(words.mix64(shingles, seed), bounds)
                for seed in (1, 2)
            ],
            1,
        )
        unique_shingles, counts = np.unique(shingles, return_counts=True)
        is_candidate = counts >= _MIN_SIGHTINGS
        candidate_bounds = np.append(0, np.full(batch.num_rows, is_candidate.sum()))
        return [
            batch["doc_id"],
            np.diff(bounds),
            ragged.to_binary_array(fingerprints.ravel(), 2 * np.arange(len(bounds))),
            ragged.to_struct_list_array(
                candidate_bounds,
                shingle=unique_shingles[is_candidate],
                n=counts[is_candidate],
            ),
        ]

    candidates_field = "sighted array<struct<shingle: long, n: long>>"
    schema = f"doc_id long, n_shingles long, fingerprint binary, {candidates_field}"
    return corpus.map_texts(texts_df, summarise_batch, schema)


def find_hot_shingles(summaries_df: DataFrame) -> np.ndarray:
    """Return the most frequent hot candidates in ascending order of frequency."""
    counts_df = (
        summaries_df.select(F.inline("sighted"))
        .groupBy("shingle")
        .agg(F.expr("sum(n) AS n"))
    )
    top_df = counts_df.orderBy(F.desc("n"), "shingle").limit(MAX_BUSY_SHINGLES)
    return top_df.toArrow()["shingle"].to_numpy()[::-1].copy()


def find_shared_shingles(
    texts_df: DataFrame, width: int, hot_shingles: np.ndarray, n_postings: int
) -> DataFrame:
    """Return the ``shared`` shingles of each ``doc_id``: those that occur in another document.

    Shingles follow one global order, by document frequency, with ``hot_shingles`` last. For
    counting, the ``n_postings`` (shingle, document) pairs are packed into binary arrays and
    shuffled into buckets of bounded size. Each task holds one bucket in memory at a time.
    """
    n_tasks = runtime.parallelism(texts_df.sparkSession)
    n_buckets = max(n_tasks, math.ceil(n_postings / _POSTINGS_PER_BUCKET))
    hot_index = pd.Index(hot_shingles)

    def partition_postings(batch: pa.RecordBatch) -> list:
        shingles, bounds = compute_shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
        salt = np.where(hot_index.get_indexer(shingles) >= 0, doc_ids, 0)
        buckets = (words.mix64(shingles + salt) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, lengths = np.unique(buckets[order], return_counts=True)
        offsets = ragged.lengths_to_bounds(lengths)
        return [
            bucket_ids,
            ragged.to_binary_array(shingles[order], offsets),
            ragged.to_binary_array(doc_ids[order], offsets),
        ]

    def rank_shingles(bucket: pa.Table) -> pa.Table:
        shingles, _ = ragged.from_binary_array(bucket["shingles"], np.int64)
        doc_ids, _ = ragged.from_binary_array(bucket["ids"], np.int64)
        codes, unique_shingles = pd.factorize(shingles)
        hot_rank = hot_index.get_indexer(unique_shingles)
        ranks = np.where(hot_rank >= 0, _BUSY_RANK + hot_rank, np.bincount(codes))[
            codes
        ]
        is_shared = ranks > 1
        return pa.table(
            {
                "doc_id": doc_ids[is_shared],
                "rank": ranks[is_shared],
                "shingle": shingles[is_shared],
            }
        )

    return (
        corpus.map_texts(
            texts_df,
            partition_postings,
            "bucket int, shingles binary, ids binary",
            2 << 20,
        )
        .repartitionById(min(n_buckets, max(n_tasks, _MAX_COUNTING_TASKS)), "bucket")
        .groupBy("bucket")
        .applyInArrow(rank_shingles, "doc_id long, rank long, shingle long")
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, shingle))).shingle AS shared")
        )
    )
