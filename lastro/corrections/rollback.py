"""Roll back the loads in a time range, as if they had never been ingested."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.corrections import release
from lastro.corrections.revision import WITHDRAWN, AuditedTable, get_affected_partitions
from lastro.functions.clock import in_time_range
from lastro.lakehouse import Lakehouse
from lastro.layers import silver
from lastro.layers.bronze import LOADED_AT
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.operators.joins import broadcast_if_small
from lastro.plans import catalog, merge, publish
from lastro.sources import frames
from lastro.sources.table import REVISED_KEY, TableLayout, Table

Period = tuple[datetime, datetime]

_OUTCOMES_LAYOUT = TableLayout(
    {
        "tabela": "string",
        "record_id": "string",
        "action": "string",
        "old_status": "smallint",
        "old_ingestao": "timestamp_ntz",
        "new_status": "smallint",
        "new_ingestao": "timestamp_ntz",
    }
)


def roll_back(lake: Lakehouse, start: datetime, end: datetime) -> None:
    """Roll back the loads in ``[start, end)`` across all layers, preserving later loads.

    Their rows move from bronze to :meth:`Lakehouse.withdrawn`. Each affected silver key reverts to
    its highest-ranked remaining version, or is deleted if it has none. Gold is refreshed and
    validated, and live views are rebuilt on their next update. Every step is idempotent, so the
    job is safe to interrupt and rerun.
    """
    release.recover_interrupted_jobs(lake)
    runtime.map_concurrently(
        lake.spark, partial(_withdraw_loads, lake, (start, end)), feeds.ALL_FEEDS
    )
    runtime.map_concurrently(
        lake.spark, partial(_restore_previous_versions, lake, (start, end)), tables.ALL
    )
    catalog.create_silver_tables(lake)
    publish.refresh_gold(lake)


def get_rollback_outcomes(lake: Lakehouse) -> DataFrame:
    """Return each 'removed' or 'replaced' silver key with its old and new status and load time."""
    return frames.union_by_name(_record(lake, table).rows() for table in tables.ALL)


def _record(lake: Lakehouse, table: SilverTable) -> Table:
    return lake.table(_OUTCOMES_LAYOUT, "rollbacks", table.name)


def _withdraw_loads(lake: Lakehouse, period: Period, feed: Feed) -> None:
    in_period = in_time_range(LOADED_AT, *period)
    bronze = AuditedTable(lake.bronze(feed), lake.withdrawn(feed), WITHDRAWN)
    start_date, end_date = (str(ts.date()) for ts in period)
    days = [
        day for day in bronze.table.partition_values if start_date <= day <= end_date
    ]
    withdrawn_df = bronze.table.partitions(days).where(in_period)
    bronze.revise(
        get_affected_partitions(bronze.table, withdrawn_df),
        lambda df: df.where(~in_period),
        withdrawn_df,
    )
    for side_table in (lake.rejects(feed), lake.released(feed), lake.rescued(feed)):
        if not side_table.rows().where(in_period).isEmpty():
            side_table.overwrite(side_table.rows().where(~in_period))


def _restore_previous_versions(
    lake: Lakehouse, period: Period, table: SilverTable
) -> None:
    in_period = in_time_range("timestamp_ingestao", *period)
    key = table.key
    audited = AuditedTable(lake.silver(table), _record(lake, table), "rolled_back")
    target = audited.table

    def select_audit_columns(df: DataFrame, prefix: str) -> DataFrame:
        status_expr = f"{silver.status_code_sql(table)} AS {prefix}_status"
        return df.selectExpr(
            f"{key} record_id", status_expr, f"timestamp_ingestao {prefix}_ingestao"
        )

    with runtime.temporary_scratch(lake.spark) as scratch_dir:
        withdrawn_df = runtime.materialize(target.rows().where(in_period), scratch_dir)
        if withdrawn_df.isEmpty():
            return
        remaining_history = {
            feed: frames.union_by_name(
                [lake.bronze(feed).rows(), lake.released(feed).rows()]
            )
            for feed in table.feeds
        }
        affected_keys = broadcast_if_small(withdrawn_df.select(key))
        affected_history = {
            feed: silver.filter_by_keys(df, affected_keys)
            for feed, df in remaining_history.items()
        }
        candidates_df = silver.versions(table, affected_history)
        restored_df = runtime.materialize(
            silver.deduplicate_versions(table, candidates_df), scratch_dir
        )
        metadata = {REVISED_KEY: target.version + 1}
        if table.insert_only:
            metadata |= merge.merge_mismatched_dates(
                target, restored_df.selectExpr(merge.STRAYS).first()[0]
            )
        audit_entries = select_audit_columns(withdrawn_df, "old").join(
            select_audit_columns(restored_df, "new"), "record_id", "left"
        )
        action = F.expr("if(new_ingestao IS NULL, 'removed', 'replaced')")
        audited.revise(
            get_affected_partitions(target, withdrawn_df.unionByName(restored_df)),
            lambda df: df.where(~in_period).unionByName(restored_df),
            audit_entries.withColumns({"tabela": F.lit(table.name), "action": action}),
            metadata,
        )
