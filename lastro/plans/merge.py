"""Bronze to silver: quarantine invalid rows and merge valid rows into the silver tables."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.layers import silver
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.operators.joins import broadcast_if_small
from lastro.operators.versions import (
    MAX_ROWS_PER_TASK,
    first_rows_gathered,
    unseen,
    upsert,
)
from lastro.plans import catalog, compaction
from lastro.sources import buckets, frames
from lastro.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

# Keys are broadcast as 8-byte hashes, so this caps the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 500_000
# Above this many distinct id prefixes in a batch, a range filter per prefix is not worth the cost.
MAX_ID_RANGES = 256

# Commit metadata key listing the partition dates with ids that encode a different date, or none.
STRAY_DATES = "stray_dates"

# A well-formed transaction id starts with its channel prefix followed by its date.
_ID_STEM = r"regexp_extract(id_transacao, r'^\D{0,8}\d{0,8}', 0)"
_ID_DIGITS = r"regexp_extract(id_transacao, r'^\D*([12]\d{7})', 1)"
_PARSED_DAY = (
    f"try_cast(regexp_replace({_ID_DIGITS}, '(....)(..)(..)', '$1-$2-$3') AS date)"
)
# Fast path: most ids encode their row's processing date, which can be checked without parsing.
_OWN_DIGITS = (
    "string(year(data_processamento) * 10000"
    " + month(data_processamento) * 100 + day(data_processamento))"
)
_NAMES_OWN_DAY = " OR ".join(
    f"startswith(id_transacao, '{feed.id_prefix}' || {_OWN_DIGITS})"
    for feed in tables.TRANSACTIONS.feeds
)
_ID_DAY = (
    f"if(year(data_processamento) DIV 1000 IN (1, 2) AND ({_NAMES_OWN_DAY}),"
    f" data_processamento, {_PARSED_DAY})"
)
_STRAY = f"if({_ID_DAY} <=> data_processamento, NULL, data_processamento)"
STRAYS = f"collect_set({_STRAY})"


def refresh_silver(lake: Lakehouse) -> bool:
    """Refresh the silver layer. Return False without merging if any bronze table is empty.

    Each table checkpoints the bronze versions it has processed, so a run reads only new loads and
    an interrupted run resumes where it stopped.
    """
    catalog.create_silver_tables(lake)
    if not all_bronze_tables_populated(lake):
        log.warning("silver is not merged, as a bronze table has no rows")
        return False
    merge_pending_loads(lake)
    catalog.create_silver_tables(lake)
    return True


def merge_pending_loads(lake: Lakehouse) -> None:
    """Apply unprocessed bronze loads to every silver table and quarantine table."""
    runtime.run_concurrently(
        lake.spark,
        *(partial(update_table, lake, table) for table in tables.ALL),
        *(partial(update_quarantine, lake, feed) for feed in feeds.ALL_FEEDS),
    )


def all_bronze_tables_populated(lake: Lakehouse) -> bool:
    """Return whether every bronze table has at least one row."""
    empty_flags = runtime.map_concurrently(
        lake.spark, lambda feed: lake.bronze(feed).rows().isEmpty(), feeds.ALL_FEEDS
    )
    return not any(empty_flags)


def update_table(lake: Lakehouse, table: SilverTable) -> Table:
    """Merge unprocessed bronze loads into a silver table."""
    target = lake.silver(table)
    sources = {feed: lake.bronze(feed) for feed in table.feeds}
    new_folders = {
        feed: target.unread(source, feed.name) for feed, source in sources.items()
    }
    if not any(new_folders.values()):
        return target
    loads = {feed: source.scan(new_folders[feed]) for feed, source in sources.items()}
    marks = {feed.name: source.version for feed, source in sources.items()}
    return merge_loads(target, table, loads, marks)


def update_quarantine(lake: Lakehouse, feed: Feed) -> Table:
    """Quarantine the invalid rows in a feed's unprocessed bronze loads."""
    target = lake.rejects(feed)
    source = lake.bronze(feed)
    new_folders = target.unread(source, feed.name)
    if not new_folders:
        return target
    return quarantine(
        target, feed, source.scan(new_folders), {feed.name: source.version}
    )


def quarantine(
    target: Table, feed: Feed, bronze_df: DataFrame, marks: CommitMetadata | None = None
) -> Table:
    """Append the invalid rows of ``bronze_df`` to the feed's quarantine table."""
    # Each scan task yields few rejected rows, so rebalance to avoid writing many small files.
    rejected_df = silver.rejected(bronze_df, feed).hint("rebalance")
    return compaction.compact_if_needed(target.append(rejected_df, marks))


def merge_loads(
    target: Table,
    table: SilverTable,
    loads: Mapping[Feed, DataFrame],
    marks: CommitMetadata | None = None,
) -> Table:
    """Validate, cast and :func:`merge` a batch of bronze rows from each of a table's feeds."""
    outline = silver.get_version_metadata(table, loads) if table.insert_only else None
    return merge(target, table, silver.versions(table, loads), marks, outline)


def merge(
    target: Table,
    table: SilverTable,
    incoming_df: DataFrame,
    marks: CommitMetadata | None = None,
    outline: DataFrame | None = None,
) -> Table:
    """Idempotently merge validated, typed record versions into a silver table.

    Inserts are planned from ``outline`` (see :func:`silver.get_version_metadata`), if provided.
    """
    if table.insert_only:
        merged = compaction.compact_if_needed(
            _insert_transactions(target, table.key, incoming_df, outline, marks or {})
        )
    else:
        upsert_fn = partial(upsert, key=table.key, order=silver.ARRIVAL_ORDER)
        merged = buckets.rewrite(target, incoming_df, upsert_fn, marks)
    log.info("%s: merged into version %d", table.name, merged.version)
    return merged


def merge_mismatched_dates(target: Table, dates: Sequence[date]) -> CommitMetadata:
    """Return the table's ``STRAY_DATES`` metadata extended with ``dates`` (see ``STRAYS``)."""
    return {STRAY_DATES: sorted({*target.marks.get(STRAY_DATES, ()), *map(str, dates)})}


def _insert_transactions(
    target: Table,
    key: str,
    incoming_df: DataFrame,
    outline: DataFrame | None,
    marks: CommitMetadata,
) -> Table:
    partition_col = target.layout.partition_by
    order = silver.ARRIVAL_ORDER
    observation = Observation()
    with runtime.temporary_scratch(target.spark) as scratch_dir:
        if outline is None:
            outline = runtime.materialize(
                incoming_df.select(key, order[0], partition_col), scratch_dir
            )
        deduplicate = partial(
            first_rows_gathered, date=partition_col, within=scratch_dir, outline=outline
        )
        if target.folders:
            counts_by_date = dict(outline.groupBy(F.expr(_ID_DAY)).count().collect())
            id_dates = list(filter(None, counts_by_date))
            n_rows = sum(counts_by_date.values())
            existing_keys_df = find_existing_keys(
                target, outline.select(key), id_dates, n_rows
            )
            if n_rows <= MAX_BROADCAST_KEYS:
                new_df, shuffle = (
                    unseen(existing_keys_df, incoming_df, key, order),
                    "always",
                )
            else:
                duplicate_keys_df = broadcast_if_small(
                    runtime.materialize(existing_keys_df, scratch_dir)
                )
                new_df, shuffle = (
                    unseen(duplicate_keys_df, incoming_df, key, order, deduplicate),
                    "never",
                )
        else:
            new_df, shuffle = deduplicate(incoming_df, key, order), "never"
        # A separate column gets codegen; inside the observation Spark would interpret this.
        new_df = new_df.withColumn("_stray", F.expr(_STRAY))
        folders = target.stage(
            new_df.observe(observation, F.collect_set("_stray").alias("strays")),
            shuffle,
        )
    mismatched_dates = observation.get["strays"] if folders else []
    return target.attach(
        folders, {**marks, **merge_mismatched_dates(target, mismatched_dates)}
    )


def find_existing_keys(
    target: Table,
    ids: DataFrame,
    id_dates: Sequence[date],
    n_ids: int,
    *extra_columns: str,
) -> DataFrame:
    """Return the stored transaction ids that may match ``ids``, without a full table scan.

    An id is stored under the date it encodes or one of the ``STRAY_DATES``, so all other partitions
    are pruned. A large batch uses a shuffle semi-join on the ids alone. A small batch uses one
    range filter per prefix and date, which lets Parquet statistics skip most files because they
    are sorted by id, then filters the rest with a broadcast semi-join on id hashes. The result
    also includes ``extra_columns``.
    """
    (key,) = ids.columns
    candidates_df = target.partitions(
        [*id_dates, *target.marks.get(STRAY_DATES, ())]
    ).select(key, *extra_columns)
    if n_ids > MAX_BROADCAST_KEYS:
        n_tasks = max(
            runtime.get_task_count(target.spark, n_ids),
            math.ceil(n_ids / MAX_ROWS_PER_TASK),
        )
        batch_keys_df = ids.repartition(n_tasks, key).hint("shuffle_hash")
        return candidates_df.repartition(n_tasks, key).join(
            batch_keys_df, key, "left_semi"
        )
    ranges = (
        ids.groupBy(F.expr(_ID_STEM))
        .agg(F.min(key), F.max(key))
        .take(MAX_ID_RANGES + 1)
    )
    if len(ranges) <= MAX_ID_RANGES:
        candidates_df = candidates_df.where(
            frames.in_ranges(key, ((low, high) for _, low, high in ranges))
        )
    hashes_df = F.broadcast(ids.select(F.xxhash64(key).alias("hash")))
    return candidates_df.join(hashes_df, F.xxhash64(key) == F.col("hash"), "left_semi")


def reconcile_row_counts(lake: Lakehouse) -> DataFrame:
    """Count the bronze rows rejected, superseded and stored for each up-to-date silver table."""
    tagged_dfs = []
    for table in tables.ALL:
        table_name_expr = f"'{table.name}' AS tabela"
        tagged_dfs.append(
            lake.silver_rows(table).selectExpr(
                table_name_expr, "1 AS stored", "timestamp_ingestao"
            )
        )
        for feed in table.feeds:
            tagged_dfs.append(
                lake.bronze(feed).rows().selectExpr(table_name_expr, "1 AS read")
            )
            tagged_dfs.append(
                lake.rejects(feed).rows().selectExpr(table_name_expr, "1 AS rejected")
            )
    return (
        frames.union_by_name(tagged_dfs)
        .groupBy("tabela")
        .agg(
            F.count("read").alias("n_read"),
            F.count("rejected").alias("n_rejected"),
            F.expr("count(read) - count(rejected) - count(stored) AS n_superseded"),
            F.count("stored").alias("n_stored"),
            F.max("timestamp_ingestao").alias("last_ingestao"),
        )
    )


def report_merge_outcomes(
    lake: Lakehouse, table: SilverTable, before: Table
) -> DataFrame:
    """Report the merge outcome for each incoming key since table version ``before``.

    ``action`` is 'inserted', 'updated' or 'kept'. Status and load time are the current values.
    """
    after = lake.silver(table)
    sources = {
        feed: lake.bronze(feed).at(after.marks.get(feed.name, 0))
        for feed in table.feeds
    }
    new_folders = {
        feed: before.unread(source, feed.name) for feed, source in sources.items()
    }
    loads = {feed: source.scan(new_folders[feed]) for feed, source in sources.items()}
    key_expr = f"{table.key} AS record_id"
    versions_df = silver.versions(table, loads)
    if table.insert_only:
        deduplicated_df = silver.deduplicate_versions(
            table, versions_df.select(table.key, *silver.ARRIVAL_ORDER)
        )
        incoming_df = runtime.materialize(deduplicated_df.select(table.key))
        (current_df, previous_df), is_updated_expr = (
            _get_candidate_rows(incoming_df, after, before),
            "false",
        )
    else:
        incoming_df = silver.deduplicate_versions(table, versions_df)
        current_df = after.rows()
        previous_df = before.rows()
        is_updated_expr = "stored = offered"
    return (
        incoming_df.selectExpr(key_expr, "struct(*) AS offered")
        .join(current_df.selectExpr(key_expr, "struct(*) AS stored", "*"), "record_id")
        .join(previous_df.selectExpr(key_expr, "true AS existed"), "record_id", "left")
        .selectExpr(
            f"'{table.name}' AS tabela",
            "record_id",
            f"if(existed, if({is_updated_expr}, 'updated', 'kept'), 'inserted') AS action",
            f"{silver.status_code_sql(table)} AS status",
            "timestamp_ingestao",
        )
    )


def _get_candidate_rows(
    ids: DataFrame, after: Table, before: Table
) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the transactions matching ``ids`` in each of two table versions.

    Ids are unique, so only those missing from the new folders are looked up in the shared folders.
    """
    (key,), extra_columns = ids.columns, ("status", "timestamp_ingestao")
    shared_folders = set(after.folders) & set(before.folders)
    added_df, removed_df = (
        version.scan(sorted(set(version.folders) - shared_folders)).select(
            key, *extra_columns
        )
        for version in (after, before)
    )
    missing_ids_df = runtime.materialize(ids.join(added_df, key, "left_anti"))
    id_dates, n_ids = missing_ids_df.selectExpr(
        f"collect_set({_PARSED_DAY})", "count(*)"
    ).first()
    shared_table = replace(after, folders=sorted(shared_folders))
    unchanged_df = runtime.materialize(
        find_existing_keys(
            shared_table, missing_ids_df, id_dates, n_ids, *extra_columns
        )
    )
    return added_df.union(unchanged_df), removed_df.union(unchanged_df)
