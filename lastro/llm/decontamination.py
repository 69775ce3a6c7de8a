"""Detect benchmark contamination by greedy string tiling, including reordered matches.

A *seed* is a word n-gram of the minimum tile length. Documents and benchmark items are joined on
their seeds, so the benchmark can be of any size. Before the join, a size-bounded Bloom filter prunes
each document to the few words that could be part of a tile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import corpus, ragged, tiling, words
from lastro.operators.joins import lookup_join

# Maximum number of 64-bit Bloom filter cells. A fuller filter passes more false positives to the join.
MAX_FILTER_CELLS = 1 << 21

# Offsets of the six-bit fields in a seed's hash that select which bits to set in its cell.
_FILTER_FIELDS = (40, 46, 52)
# Sentinel token for the words pruned between two fragments of a document.
_GAP = 0


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair whose ``tiles`` reach ``min_coverage`` of the item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    A tile is a run of at least ``min_match`` matching words, with an ``item_start``, a ``start`` in
    the document and a ``length``, all measured in words. Tiles do not overlap on either side and
    can appear in any order. ``coverage`` is the fraction of the item's words that they cover.

    Null and empty texts, and texts shorter than ``min_match`` words, never match. Items with the
    same text are deduplicated, keeping the smallest id. Missing and duplicate document ids are
    handled by :func:`corpus.deduplicate_by_id`. If either input is empty, so is the result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items, (n_seeds,) = corpus.materialize_with_metrics(
        _prepare_benchmark_items(benchmark, min_match),
        F.expr("coalesce(sum(size(seeds)), 0)"),
    )
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    fragments = corpus.store(
        _extract_candidate_fragments(
            texts, _build_seed_bloom_filter(items, n_seeds), min_match
        )
    )
    seeds = fragments.select(
        "doc_id", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    signatures = _select_signature_seeds(items, min_match, min_coverage)
    pairs = (
        lookup_join(seeds, signatures, "seed", "inner")
        .select("doc_id", "item")
        .distinct()
    )
    pairs = pairs.join(fragments.drop("seeds"), "doc_id")
    pairs = pairs.join(
        items.selectExpr("item", "item_id", "tokens AS item_tokens"), "item"
    )
    return _tile(pairs, min_match).where(F.col("coverage") >= min_coverage)


def contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Flag each ``doc_id`` as ``contaminated`` or not, given ``leaks`` from :func:`find_leaks`.

    ``n_items`` is the number of leaked items. ``item_id`` and ``coverage`` describe the item with
    the highest coverage, with ties broken by smallest id; they are null and 0 for a clean document.
    """
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_ids = corpus.select_texts(documents).select("doc_id").dropna().distinct()
    return doc_ids.join(leak_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Apply :func:`corpus.deduplicate_by_id` and drop documents in ``leaks``, keeping all columns."""
    return corpus.exclude_documents(
        corpus.deduplicate_by_id(documents), leaks.select("doc_id").distinct()
    )


def _hash_words_and_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, ...]:
    """Return the word hashes, their offsets per text, and each seed's start index and hash."""
    tokenized = words.tokenize_normalized(texts)
    tokens = tokenized.hashes()
    starts = ragged.concat_ranges(
        tokenized.bounds[:-1], np.maximum(tokenized.counts - min_match + 1, 0)
    )
    return (
        tokens,
        tokenized.bounds,
        starts,
        words.KarpRabin(tokens).of(starts, min_match),
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return the ``tokens`` and ``seeds`` of each distinct text, keyed by its MD5 as ``item``."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        tokens, bounds, starts, seeds = _hash_words_and_seeds(batch["text"], min_match)
        seeds = ragged.to_list_array(seeds, np.searchsorted(starts, bounds))
        return [
            batch["item"],
            batch["item_id"],
            ragged.to_list_array(tokens, bounds),
            seeds,
        ]

    distinct_items = benchmark.select(corpus.text().alias("text"), "item_id").groupBy(
        "text"
    )
    distinct_items = distinct_items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", F.md5("text")
    )
    schema = "item string, item_id long, tokens array<long>, seeds array<long>"
    return corpus.map_texts(distinct_items, hash_batch, schema)


def _build_seed_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of the seeds of all benchmark items."""
    n_cells = min(MAX_FILTER_CELLS, 1 << math.ceil(math.log2(4 * n_seeds + 1)))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_FIELDS
    )
    nonzero_cells = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.expr(f"seed & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _extract_candidate_fragments(
    texts: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document's ``seeds`` that pass the Bloom filter, dropping documents with none.

    ``tokens`` holds the words those seeds cover, and ``places`` their positions in the document.
    """

    def filter_batch(batch: pa.RecordBatch) -> list:
        tokens, bounds, starts, seeds = _hash_words_and_seeds(batch["text"], min_match)
        for shift in _FILTER_FIELDS:
            is_hit = (
                bloom_filter[seeds & (len(bloom_filter) - 1)] >> ((seeds >> shift) & 63)
            ) & 1 == 1
            starts, seeds = starts[is_hit], seeds[is_hit]
        covered_indices = np.unique(starts[:, None] + np.arange(min_match))
        covered_bounds = np.searchsorted(covered_indices, bounds)
        positions = covered_indices - np.repeat(bounds[:-1], np.diff(covered_bounds))
        return [
            batch["doc_id"],
            ragged.to_list_array(seeds, np.searchsorted(starts, bounds)),
            ragged.to_list_array(tokens[covered_indices], covered_bounds),
            ragged.to_list_array(positions, covered_bounds),
        ]

    schema = "doc_id long, seeds array<long>, tokens array<long>, places array<long>"
    return corpus.map_texts(texts, filter_batch, schema).where("size(seeds) > 0")


def _select_signature_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select seeds for each ``item`` such that any leak of it must contain at least one.

    An item's most frequent seeds are dropped as long as they cannot reach ``min_coverage`` on their
    own. This stops a prefix shared by many items from joining them all to every document with it.
    """
    seeds = items.selectExpr(
        "item", "size(tokens) n_words", "posexplode(seeds) AS (start, seed)"
    )
    seeds_with_counts = lookup_join(seeds, seeds.groupBy("seed").count(), "seed")
    ranked_seeds = seeds_with_counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY count DESC, start) AS rank"
    )
    cumulative_coverage = (
        ranked_seeds.withColumn(
            "word", F.explode(F.sequence("start", F.col("start") + min_match - 1))
        )
        .groupBy("item", "n_words", "word")
        .agg(F.min("rank").alias("rank"))
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY item ORDER BY rank) / n_words AS coverage"
        )
    )
    meets_threshold = cumulative_coverage.where(F.col("coverage") >= min_coverage)
    cutoff_ranks = meets_threshold.groupBy("item").agg(
        F.min("rank").alias("first_needed")
    )
    signatures = ranked_seeds.join(cutoff_ranks, "item").where("rank >= first_needed")
    return signatures.select("seed", "item").distinct()


def _tile(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_pair(
        item_tokens: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        matches = tiling.greedy_string_tiling(
            item_tokens, np.insert(tokens, gaps, _GAP), min_match
        )
        tiles = np.array(sorted(matches), np.int64).reshape(-1, 3)
        tiles[:, 1] = np.insert(positions, gaps, -1)[tiles[:, 1]]
        return tiles

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item_tokens"], batch["tokens"], batch["places"])
            tiles_per_pair = [
                tile_pair(*(cell.values.to_numpy() for cell in row)) for row in rows
            ]
            bounds = ragged.lengths_to_bounds(
                np.array([len(tiles) for tiles in tiles_per_pair])
            )
            fields = dict(zip(tiling.Match._fields, np.concatenate(tiles_per_pair).T))
            n_words = batch["item_tokens"].value_lengths().to_numpy()
            coverage = ragged.segment_sums(fields["length"], bounds) / n_words
            result = batch.select(["doc_id", "item_id"]).append_column(
                "coverage", coverage
            )
            yield result.append_column(
                "tiles", ragged.to_struct_list_array(bounds, **fields)
            )

    tiles_schema = "tiles array<struct<item_start: long, start: long, length: long>>"
    return pairs.mapInArrow(
        tile_batches, f"doc_id long, item_id long, coverage double, {tiles_schema}"
    )
