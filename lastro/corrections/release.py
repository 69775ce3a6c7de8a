"""Repair and release quarantined rows that have only formatting errors."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.corrections.revision import (
    RELEASED,
    WITHDRAWN,
    AuditedTable,
    get_affected_partitions,
)
from lastro.lakehouse import Lakehouse
from lastro.layers import silver
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.plans import catalog, ingest, merge
from lastro.sources.table import Table

RECORD_DATE_COLUMNS = {
    tables.CUSTOMERS: "data_cadastro",
    tables.ACCOUNTS: "data_abertura",
    tables.CARDS: "data_emissao",
    tables.TRANSACTIONS: "data_processamento",
}


def release_quarantined(lake: Lakehouse) -> None:
    """Repair rows with :func:`silver.tidied` and merge them into silver, preserving their lineage.

    Repaired rows move from quarantine to :meth:`Lakehouse.released`, which silver consumes
    incrementally, like bronze. No row is released twice, and the next run completes an
    interrupted one.
    """
    recover_interrupted_jobs(lake)
    runtime.map_concurrently(
        lake.spark, partial(_move_repaired_rows, lake), feeds.ALL_FEEDS
    )
    runtime.map_concurrently(lake.spark, partial(_merge_released, lake), tables.ALL)
    catalog.create_silver_tables(lake)


def recover_interrupted_jobs(lake: Lakehouse) -> None:
    """Complete pending work from interrupted jobs so that it cannot undo a later correction."""
    for feed in feeds.ALL_FEEDS:
        lake.withdrawn(feed).attach_named(
            ingest.recover_bronze_table(lake, feed), WITHDRAWN
        )
        lake.released(feed).attach_named(lake.rejects(feed), RELEASED)
    merge.merge_pending_loads(lake)
    runtime.map_concurrently(lake.spark, partial(_merge_released, lake), tables.ALL)


def get_release_outcomes(
    lake: Lakehouse, table: SilverTable, snapshot: Table
) -> DataFrame:
    """Return the merge action and current state of each key released since ``snapshot``."""
    key_expr = f"{table.key} AS record_id"
    released_counts = (
        _get_unmerged_versions(lake, table, snapshot)[0]
        .groupBy(F.expr(key_expr))
        .count()
    )
    old_df = snapshot.rows().drop("filename").selectExpr(key_expr, "struct(*) AS old")
    new_df = lake.silver_rows(table).selectExpr(key_expr, "struct(*) AS new", "*")
    return (
        released_counts.join(new_df, "record_id")
        .join(old_df, "record_id", "left")
        .selectExpr(
            f"'{table.name}' AS tabela",
            "record_id",
            "count AS n_released",
            "if(old IS NULL, 'inserted', if(old = new, 'kept', 'updated')) AS action",
            f"{silver.status_code_sql(table)} AS status",
            f"{RECORD_DATE_COLUMNS[table]} AS record_date",
            "timestamp_ingestao",
        )
    )


def _move_repaired_rows(lake: Lakehouse, feed: Feed) -> None:
    invalid_sql = silver.is_invalid(feed)

    def repair_and_flag(df: DataFrame) -> DataFrame:
        # An erased row no longer fails validation, so it isn't repaired and stays in quarantine.
        flagged_df = df.withColumns(
            {"raw": F.struct(*feed.columns), "faulty": F.expr(invalid_sql)}
        )
        return silver.tidied(flagged_df, feed).selectExpr(
            "*", f"faulty AND NOT ({invalid_sql}) AS repaired"
        )

    def drop_repaired(df: DataFrame) -> DataFrame:
        metadata_columns = (
            name for name in feed.rejected_columns if name not in feed.columns
        )
        return (
            repair_and_flag(df).where("NOT repaired").select("raw.*", *metadata_columns)
        )

    quarantine = AuditedTable(lake.rejects(feed), lake.released(feed), RELEASED)
    repaired_df = repair_and_flag(quarantine.table.rows()).where("repaired")
    quarantine.revise(
        get_affected_partitions(quarantine.table, repaired_df),
        drop_repaired,
        repaired_df,
    )


def _merge_released(lake: Lakehouse, table: SilverTable) -> None:
    target = lake.silver(table)
    versions, offsets = _get_unmerged_versions(lake, table, target)
    if offsets:
        merge.merge(target, table, versions, offsets)


def _get_unmerged_versions(
    lake: Lakehouse, table: SilverTable, target: Table
) -> tuple[DataFrame, dict]:
    """Return released versions not yet merged into ``target``, and the source offsets to commit."""
    rows_by_feed, offsets = {}, {}
    for feed in table.feeds:
        source = lake.released(feed)
        offset_key = f"released:{feed.name}"
        folders = target.unread(source, offset_key)
        rows_by_feed[feed] = source.scan(folders)
        if folders:
            offsets[offset_key] = source.version
    return silver.versions(table, rows_by_feed), offsets
