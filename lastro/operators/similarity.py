"""Set similarity search using MinHash LSH to avoid an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.operators.joins import TILE_SIZE, lookup_join


def find_similar_sets(
    sets_df: DataFrame, threshold: float, miss_rate: float = 0.001, band_size: int = 8
) -> DataFrame:
    """Return pairs ``id_a``, ``id_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets_df`` must have a unique ``id`` and non-empty, distinct ``items``. It is read several
    times. MinHash LSH generates candidate pairs, which are then verified exactly. A pair at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    Two sets become candidates when all ``band_size`` MinHash values of a band match, so whether a
    pair is found is independent of the other sets. Larger bands need more hashing but give fewer
    false positives; each extra hash per band supports about five times as many sets.
    """
    band_match_probability = min(threshold, 0.99) ** band_size
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-band_match_probability))
    bucket = F.explode(_lsh_band_keys("items", n_bands, band_size))
    members_df = sets_df.select(F.xxhash64("id"), F.size("items"), bucket).toDF(
        "tag", "size", "bucket"
    )
    pairs_df = _find_candidate_pairs(runtime.materialize(members_df), threshold)
    for side in "ab":
        side_exprs = (
            f"xxhash64(id) AS tag_{side}",
            f"id AS id_{side}",
            f"items AS {side}",
        )
        pairs_df = pairs_df.join(sets_df.selectExpr(*side_exprs), f"tag_{side}")
    similarity = F.expr(
        "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity"
    )
    return pairs_df.select("id_a", "id_b", similarity).where(
        F.col("similarity") >= threshold
    )


def _find_candidate_pairs(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs that share a bucket and whose size ratio can reach ``threshold``.

    Large buckets are split into tiles, and each pair of tiles gets its own join key. This spreads
    a skewed bucket across tasks without dropping any candidates.
    """
    tile_count = F.expr(f"ceil(count(*) / {TILE_SIZE}) AS n_tiles")
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(tile_count, F.count("*").alias("n"))
        .where("n > 1")
    )
    tiled_df, (n_comparisons,) = runtime.materialize_and_measure(
        lookup_join(members_df, buckets_df, "bucket", "inner").withColumn(
            "tile", F.pmod("tag", "n_tiles")
        ),
        F.zeroifnull(F.sum("n")),
    )
    join_keys = ["bucket", "tile_a", "tile_b"]
    n_tasks = runtime.get_task_count(members_df.sparkSession, n_comparisons)

    def build_join_side(side: str, other_side: str, other_tiles: str) -> DataFrame:
        aliases = (f"{column} AS {column}_{side}" for column in ("tag", "size", "tile"))
        replicated_df = tiled_df.selectExpr(
            "bucket", *aliases, f"explode({other_tiles}) AS tile_{other_side}"
        )
        # The join outputs far more rows than it reads, so AQE must not coalesce by input size.
        return replicated_df.repartition(n_tasks, *join_keys)

    return (
        build_join_side("a", "b", "sequence(tile, n_tiles - 1)")
        .join(build_join_side("b", "a", "sequence(0, tile)").hint("merge"), join_keys)
        .where("tile_a < tile_b OR tag_a < tag_b")
        .where(F.expr("least(size_a, size_b) / greatest(size_a, size_b)") >= threshold)
        .selectExpr("least(tag_a, tag_b) AS tag_a", "greatest(tag_a, tag_b) AS tag_b")
        .distinct()
    )


def _lsh_band_keys(items_col: str, n_bands: int, band_size: int) -> Column:
    """Return one LSH bucket key per band of a set's MinHash signature."""
    shape = (n_bands, band_size)
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = (
        np.random.default_rng(0).integers(0, 2**64, shape, dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<bigint>")
    def band_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        sizes = hashed_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((len(sizes), n_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    return band_keys(F.transform(items_col, lambda item: F.xxhash64(item)))
