"""Deduplication and upserts for versioned records."""

import math
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.sources import frames

# Maximum rows sorted by one `first_rows_gathered` task, regardless of the total input size.
MAX_ROWS_PER_TASK = 400_000
# Maximum number of multi-date keys (those with versions on several dates) to broadcast as hashes.
MAX_WANDERING_KEYS = 2_000_000


def get_ranking_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    """Return the ``order`` columns, followed by all other non-key columns as tie-breakers.

    Only identical rows can tie, so the ranking does not depend on input order.
    """
    return [*order, *(name for name in rows.columns if name not in (*keys, *order))]


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Literal["first", "last"],
) -> DataFrame:
    """Return the complete first or last row for each key. Nulls sort lowest.

    Spark plans the row number filter as a window group limit that runs in every task before the
    shuffle, so each task shuffles at most one row per key, however many duplicates there are.
    """
    direction = {"first": "ASC", "last": "DESC"}[keep]
    order_by = ", ".join(
        f"`{name}` {direction}" for name in get_ranking_columns(rows, keys, order)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return rows.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")


def first_rows_gathered(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    date: str,
    within: str | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first row and cluster by a non-null ``date``, in one shuffle of full rows.

    A statistics pass over a few columns, materialized under ``within``, counts the rows per date
    and finds multi-date keys, whose versions are all routed to the first version's date. Tasks get
    equal-sized contiguous ranges of dates, and a date that spans tasks is split by key hash. If
    there are too many multi-date keys, or one key would overflow a task, this falls back to
    deduplicating first and rebalancing in a second shuffle.

    ``outline`` is an optional, cheaper input for the statistics pass. It must contain the key, date
    and first ``order`` column of every input row, and may contain additional rows.
    """
    hashed_df = rows.withColumn("_hash", F.xxhash64(key))
    projected_df = (
        hashed_df if outline is None else outline.withColumn("_hash", F.xxhash64(key))
    )
    projected_df = frames.repartition_for_grouping(
        projected_df.select("_hash", date, order[0]), "_hash"
    )
    key_stats_df = projected_df.groupBy("_hash").agg(
        F.coalesce(F.min_by(date, order[0]), F.min(date)).alias("_home"),
        (F.min(date) < F.max(date)).alias("_wanders"),
        F.count("*").alias("_n"),
    )
    # Ties can change a multi-date key's target date on a retry, so group it by its hash only.
    grouped = key_stats_df.groupBy(
        F.expr("if(_wanders, NULL, _home) AS _only"),
        F.expr("if(_wanders, _hash, NULL) AS _hash"),
    )
    stats_df, (n_rows, max_versions, n_multi_date_keys) = (
        runtime.materialize_and_measure(
            grouped.agg(
                *map(
                    F.expr, ("min(_home) AS _home", "sum(_n) AS _n", "max(_n) AS _most")
                )
            ),
            F.sum("_n"),
            F.max("_most"),
            F.count("_hash"),
            within=within,
        )
    )
    if (
        not n_rows
        or max_versions > MAX_ROWS_PER_TASK
        or n_multi_date_keys > MAX_WANDERING_KEYS
    ):
        return deduplicate_by_key(rows, [key], order, "first").hint("rebalance", date)

    min_tasks = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    n_tasks = max(runtime.get_task_count(rows.sparkSession, n_rows), min_tasks)
    date_counts_df = stats_df.groupBy("_home").agg(F.sum("_n").alias("_n"))
    # An unpartitioned window is safe here because there is only one row per date.
    date_offsets_df = date_counts_df.selectExpr(
        "*", "sum(_n) OVER (ORDER BY _home) - _n AS _start"
    )
    multi_date_keys_df = stats_df.where("_hash IS NOT NULL").select("_hash", "_home")
    task_id_expr = f"int((_start + pmod(_hash, _n)) * {n_tasks} DIV {n_rows}) AS _task"
    partitioned_df = (
        hashed_df.join(F.broadcast(multi_date_keys_df), "_hash", "left")
        .withColumn("_home", F.coalesce("_home", date))
        .join(F.broadcast(date_offsets_df), "_home", "left")
        .select(*rows.columns, F.expr(task_id_expr))
        .repartitionById(n_tasks, "_task")
    )
    return deduplicate_by_key(partitioned_df, [key, "_task"], order, "first").drop(
        "_task"
    )


def get_first_values(
    read_versions: Callable[[DataFrame | None], DataFrame],
    key: str,
    order: Sequence[str],
    *columns: str,
) -> DataFrame:
    """The ``wanted`` values of each key's first row, without shuffling the other columns.

    The first column of ``order`` nearly always decides. Only the keys on which it ties between
    different values are ranked on whole rows. ``versions`` gives the rows of such keys, or all.
    """
    projected_df = read_versions(None).select(
        key, order[0], F.struct(*columns).alias("values")
    )
    rank = F.rank().over(Window.partitionBy(key).orderBy(order[0]))
    earliest_by_key = (
        projected_df.withColumn("_place", rank).where("_place = 1").groupBy(key)
    )
    values_df = earliest_by_key.agg(
        F.expr("if(min(values) = max(values), min(values), NULL) AS values")
    )
    materialized_df, (n_tied,) = runtime.materialize_and_measure(
        values_df.selectExpr(f"if(values IS NULL, {key}, NULL) AS _tied", "values.*"),
        F.count("_tied"),
    )
    resolved_df = materialized_df.where("_tied IS NULL").drop("_tied")
    if not n_tied:
        return resolved_df
    tied_keys_df = runtime.materialize(
        materialized_df.select(F.col("_tied").alias(key)).dropna()
    )
    return resolved_df.union(
        deduplicate_by_key(read_versions(tied_keys_df), [key], order, "first").select(
            *columns
        )
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Merge ``incoming`` into ``stored``, keeping the latest row for each key.

    The merge is idempotent and independent of batch order. Unaffected stored rows only pass
    through a join with the batch's keys, so a small batch does not shuffle them.
    """
    incoming_keys_df = incoming.select(key).distinct()
    candidates_df = stored.join(incoming_keys_df, key, "left_semi").unionByName(
        incoming
    )
    latest_df = deduplicate_by_key(candidates_df, [key], order, "last")
    return stored.join(incoming_keys_df, key, "left_anti").unionByName(latest_df)


def unseen(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    order: Sequence[str],
    first_rows: Callable[[DataFrame, str, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Return the first version of each incoming key that is not already in ``stored``.

    A custom ``first_rows`` deduplicator runs after the anti join, to preserve its partitioning.
    """
    if first_rows:
        return first_rows(incoming.join(stored, key, "left_anti"), key, order)
    return deduplicate_by_key(incoming, [key], order, "first").join(
        stored, key, "left_anti"
    )
