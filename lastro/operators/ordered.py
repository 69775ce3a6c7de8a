"""Skew-resistant ordered computations that never send all of a key's rows to one task.

A window partitioned by card or account would process the hottest key on a single core. These
operators split each key's rows into consecutive blocks that are processed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions.clock import to_micros, to_ticks
from lastro.operators.joins import IS_BUSY, find_hot_keys, flag_hot_keys

# One hour of a key is about one core's share, even if the key has a third of a few months' rows.
TIME_BLOCK_DURATION = timedelta(hours=1)
# When only hot keys are split, much smaller blocks add little overhead.
HOT_KEY_BLOCK_DURATION = timedelta(minutes=5)
COUNTER_BLOCK_SIZE = 65_536

BLOCK_COLUMN = "_block"


def with_time_blocks(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``BLOCK_COLUMN``, which splits hot keys into time blocks and is null for other keys.

    The input is materialized first because hot key detection needs an extra pass over it.
    """
    df = runtime.materialize(df)
    flagged_df = flag_hot_keys(df, [key], find_hot_keys(df, [key]))
    block = F.when(F.col(IS_BUSY), to_ticks(time_col, HOT_KEY_BLOCK_DURATION))
    return flagged_df.withColumn(BLOCK_COLUMN, block).drop(IS_BUSY)


def magnitude_block(value_col: str) -> Column:
    """Return an ordered, log-scale block ID; each block spans about 0.1% of the value."""
    return F.expr(f"floor(signum({value_col}) * log1p(abs({value_col})) * 1000)")


def running_sum(
    blocked_df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per key as ``output_col``, and drop ``BLOCK_COLUMN``.

    A key's block IDs must be non-decreasing in ``order``, or all null. Sums do not carry across
    blocks for null keys.
    """

    def null_safe_add(carry: Column, block_sum: Column) -> Column:
        return F.coalesce(carry + block_sum, carry, block_sum)

    return _running(blocked_df, key, order, value_col, output_col, F.sum, null_safe_add)


def running_max(
    blocked_df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value_col``, ignoring nulls. See :func:`running_sum`."""
    return _running(blocked_df, key, order, value_col, output_col, F.max, F.greatest)


def _running(
    blocked_df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per block and combine it with that of all preceding blocks.

    For a key split into blocks, the only window over the whole key reads one row per block.
    """
    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(key).orderBy(BLOCK_COLUMN).rowsBetween(start, -1)
    )
    carry_df = (
        blocked_df.where(F.isnotnull(BLOCK_COLUMN))
        .groupBy(key, BLOCK_COLUMN)
        .agg(aggregate(value_col).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_blocks))
    )
    block_window = (
        Window.partitionBy(key, BLOCK_COLUMN).orderBy(*order).rowsBetween(start, 0)
    )
    return (
        blocked_df.withColumn(output_col, aggregate(value_col).over(block_window))
        .join(carry_df, [key, BLOCK_COLUMN], "left")
        .withColumn(output_col, combine(F.col("_carried"), F.col(output_col)))
        .drop(BLOCK_COLUMN, "_carried")
    )


def cumulative_value_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the count (``n_equal``) and cumulative count (``n_at_most``) per key and value."""
    counts_df = df.groupBy(key, value_col).agg(F.count("*").alias("n_equal"))
    blocked_df = counts_df.withColumn(BLOCK_COLUMN, magnitude_block(value_col))
    return running_sum(blocked_df, key, [value_col], "n_equal", "n_at_most")


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's row count ``n`` and, for each named quantile q, the value at ceil(q * n).

    Counts per magnitude block identify the block containing each rank; only that block is sorted.
    """
    counts_df = (
        df.groupBy(key, value_col)
        .agg(F.count("*").alias("n_equal"))
        .withColumn("block", magnitude_block(value_col))
    )
    key_window = Window.partitionBy(key)
    ranks = {name: f"ceil(n * {q})" for name, q in quantiles.items()}
    contains_rank = " OR ".join(
        f"{rank} BETWEEN below + 1 AND below + size" for rank in ranks.values()
    )
    target_blocks_df = (
        counts_df.groupBy(key, "block")
        .agg(F.sum("n_equal").alias("size"))
        .withColumn("n", F.sum("size").over(key_window))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("block")) - F.col("size")
        )
        .where(contains_rank)
    )
    rank_in_block = F.sum("n_equal").over(
        Window.partitionBy(key, "block").orderBy(value_col)
    )
    agg_exprs = (
        f"min(if(reached >= {rank}, {value_col}, NULL)) {name}"
        for name, rank in ranks.items()
    )
    return (
        counts_df.join(target_blocks_df, [key, "block"])
        .withColumn("reached", F.col("below") + rank_in_block)
        .groupBy(key, "n")
        .agg(*map(F.expr, agg_exprs))
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Events and versions are unioned into one timeline, so each event matches at most one version.
    Version keys must be non-null; events with a null key match no version.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (key, version_time)
    ]
    changes_df = versions.select(
        key,
        F.col(version_time).alias(event_time),
        F.struct(version_time, *attribute_cols).alias("_version"),
        F.lit(False).alias("_is_event"),
    )
    timeline_df = events.withColumn("_is_event", F.lit(True)).unionByName(
        changes_df, True
    )
    blocked_df = with_time_blocks(timeline_df, key, event_time)
    filled_df = running_max(
        blocked_df, key, [event_time, "_is_event"], "_version", "_latest"
    )
    return filled_df.where("_is_event").select(*events.columns, "_latest.*")


def with_lookback(df: DataFrame, time_col: str, lookback: timedelta) -> DataFrame:
    """Split rows into time blocks, each padded with copies of the preceding ``lookback`` period.

    Adds ``tick`` (the time in microseconds), ``block`` and ``is_copy``. A window partitioned by key
    and block is exact for the original rows, provided its range does not exceed ``lookback``.
    """
    width = to_micros(max(TIME_BLOCK_DURATION, lookback))
    block_expr = f"explode(sequence(tick div {width}, (tick + {to_micros(lookback)}) div {width})) AS block"
    return (
        df.withColumn("tick", to_ticks(time_col))
        .selectExpr("*", block_expr)
        .selectExpr("*", f"block > tick div {width} AS is_copy")
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart, summing the ``sums`` columns.

    Intervals that start in the same ``gap``-sized slot always merge, so they are pre-aggregated
    and the window reads at most one row per key and slot.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(c).alias(c) for c in sums),
    ]
    slots_df = intervals.groupBy(key, to_ticks(start, gap).alias("_slot")).agg(*aggs)
    key_window = Window.partitionBy(key).orderBy(start)
    previous_max_end = F.max(to_ticks(end)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        slots_df.withColumn(
            "_opens", to_ticks(start) - previous_max_end > to_micros(gap)
        )
        .withColumn("_run", F.count_if("_opens").over(running_window))
        .groupBy(key, "_run")
        .agg(*aggs)
        .drop("_run")
    )


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], counter_col: str
) -> DataFrame:
    """Return the ranges of numbers missing between 1 and each key's maximum ``counter_col``.

    Counters are grouped into fixed-width blocks. Gaps within a block are found locally, so the
    per-key window reads only each block's minimum and maximum.
    """
    blocks_df = (
        df.where(f"{counter_col} >= 1")
        .groupBy(*keys, F.expr(f"{counter_col} div {COUNTER_BLOCK_SIZE} AS block"))
        .agg(F.sort_array(F.collect_set(counter_col)).alias("seen"))
    )
    adjacent_pairs = "arrays_zip(seen, slice(seen, 2, size(seen)))"
    intra_block_df = blocks_df.selectExpr(
        *keys, f"inline({adjacent_pairs}) AS (below, above)"
    )
    previous_end = F.lag("high", 1, 0).over(Window.partitionBy(*keys).orderBy("block"))
    inter_block_df = blocks_df.selectExpr(
        *keys, "block", "seen[0] AS low", "array_max(seen) AS high"
    ).select(*keys, previous_end, "low")
    return (
        intra_block_df.union(inter_block_df)
        .where("above > below + 1")
        .selectExpr(
            *keys,
            "below + 1 AS first_missing",
            "above - 1 AS last_missing",
            "above - below - 1 AS n_missing",
        )
    )
