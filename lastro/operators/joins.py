"""Join strategies for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
IS_BUSY = "_is_busy"
SALT = "_salt"
# Keys with more rows than this are split into tiles of about this size, joined by separate tasks.
TILE_SIZE = 256

JoinKeys = str | Sequence[str]


def lookup_join(
    df: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Lazily join master data or aggregates to a lookup ``table`` with one row per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions across tasks. AQE can only split a join when both sides are shuffled for it, so the
    table is rebalanced to discard any partitioning on the key left by an earlier aggregation.
    """
    return df.join(table.hint("rebalance"), _as_key_list(on), how)


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    row_id_col: str,
    how: str = "left",
    counted_in: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """Join transaction-level rows, where skew is expected, to a ``table`` with one row per key.

    The table is materialized and sized first. If small, it is broadcast to avoid shuffling ``df``.
    Otherwise hot keys are salted by ``row_id_col`` to spread them across all tasks, and only their
    rows in the table are replicated for each salt. Key frequencies are counted in ``df``, or in
    ``counted_in``, a cheaper DataFrame with the same keys. Long-running jobs should pass a
    temporary directory as ``within`` to hold the materialized table.
    """
    keys = _as_key_list(on)
    table, (n_bytes,) = runtime.materialize_and_measure(
        table, _estimate_size_bytes(table), within=within
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(table), keys, how)

    hot_keys = find_hot_keys(df if counted_in is None else counted_in, keys)
    replicated = replicate_for_salts(table, keys, hot_keys)
    return (
        salted(df, keys, hot_keys, row_id_col)
        .join(replicated, [*keys, SALT], how)
        .drop(SALT)
    )


def is_small(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Scans the table to estimate its size."""
    return table.select(_estimate_size_bytes(table)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it :func:`is_small`.

    AQE would switch to a broadcast join only after it had already shuffled the other side.
    """
    return F.broadcast(table) if is_small(table) else table


def salted(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, row_id_col: str
) -> DataFrame:
    """Add a ``SALT`` column: hash-based for keys from :func:`find_hot_keys`, and 0 otherwise."""
    salt = F.pmod(F.xxhash64(row_id_col), _salt_count_column(df))
    return flag_hot_keys(df, keys, hot_keys).withColumn(SALT, salt).drop(IS_BUSY)


def replicate_for_salts(
    table: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row for every ``SALT`` value that :func:`salted` can assign to its key."""
    salts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), _salt_count_column(table) - 1)
    )
    return flag_hot_keys(table, keys, hot_keys).withColumn(SALT, salts).drop(IS_BUSY)


def tiled_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, within: str | None = None
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed on the key. Each side is read twice.

    Each key's rows are hashed into tiles on both sides, and each pair of tiles gets its own join
    key, so no single task produces all of a hot key's output. Per-key counts are materialized in
    the ``within`` directory.
    """
    keys = _as_key_list(on)
    tile_cols = ["_left_tile", "_right_tile"]
    sides = [
        left.selectExpr(*keys, "true AS _left"),
        right.selectExpr(*keys, "false AS _left"),
    ]
    counts = sides[0].union(sides[1]).groupBy(keys)
    counts = counts.agg(
        F.expr("count_if(_left) _n_left"), F.expr("count_if(NOT _left) _n_right")
    )
    counts, (n_pairs,) = runtime.materialize_and_measure(
        counts.where("_n_left > 0 AND _n_right > 0"),
        F.expr("coalesce(sum(double(_n_left) * _n_right), 0)"),
        within=within,
    )
    n_tasks = runtime.get_task_count(left.sparkSession, int(n_pairs))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.join(counts, keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64(*), ceil(_n_{side} / {TILE_SIZE})) AS _{side}_tile",
            f"explode(sequence(0, ceil(_n_{other_side} / {TILE_SIZE}) - 1)) AS _{other_side}_tile",
        )
        # The join outputs far more rows than it reads, so AQE must not coalesce by input size.
        return replicated.repartition(n_tasks, *keys, *tile_cols)

    tiled_right = assign_tiles(right, "right", "left").hint("merge")
    return (
        assign_tiles(left, "left", "right")
        .join(tiled_right, [*keys, *tile_cols])
        .drop(*tile_cols)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 64-bit hashes of the most frequent keys, up to four per parallel task.

    Any remaining key then has less than a quarter of the average number of rows per task.
    """
    counts = df.groupBy(F.xxhash64(*keys).alias("_busy")).count()
    return (
        counts.orderBy(F.desc("count"), "_busy")
        .limit(_max_salt_count(df))
        .select("_busy")
    )


def flag_hot_keys(df: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    """Add an ``IS_BUSY`` column marking rows whose key was returned by :func:`find_hot_keys`."""
    joined = df.join(F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_busy"), "left")
    return joined.withColumn(IS_BUSY, F.isnotnull("_busy")).drop("_busy")


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    subquery = scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    return (
        df.withColumn("_scalars", subquery)
        .selectExpr("*", "_scalars.*")
        .drop("_scalars")
    )


def _estimate_size_bytes(table: DataFrame) -> Column:
    size_exprs = (
        f"8L + coalesce(octet_length(string(`{name}`)), 0)" for name in table.columns
    )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _max_salt_count(df: DataFrame) -> int:
    return 4 * runtime.parallelism(df.sparkSession)


def _salt_count_column(df: DataFrame) -> Column:
    return F.when(F.col(IS_BUSY), _max_salt_count(df)).otherwise(1)


def _as_key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
