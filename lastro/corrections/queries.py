"""Dry runs of the correction jobs, each applied to a scratch lakehouse built from an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastro.corrections import erasure, release, rollback
from lastro.model import feeds, tables
from lastro.plans import merge, publish
from lastro.plans.replay import create_scratch_lakehouse
from lastro.sources import frames
from lastro.timeline import BAD_LOAD_WINDOW


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined rows that have only formatting errors and report the outcome per key."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    merge.merge_pending_loads(lake)
    snapshots = {table: lake.silver(table) for table in tables.ALL}
    release.release_quarantined(lake)
    return frames.union_by_name(
        release.get_release_outcomes(lake, table, snapshots[table])
        for table in tables.ALL
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = BAD_LOAD_WINDOW,
) -> DataFrame:
    """Roll back one day's loads across all layers and list the affected silver keys."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    merge.merge_pending_loads(lake)
    publish.refresh_gold(lake)
    rollback.roll_back(lake, *period)
    return rollback.get_rollback_outcomes(lake)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the PII of customers whose accounts are all closed and report counts per layer."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    merge.merge_pending_loads(lake)
    publish.refresh_gold(lake)
    former_customers = erasure.find_former_customers(
        *map(lake.silver_rows, (tables.CUSTOMERS, tables.ACCOUNTS))
    )
    erasure.erase(lake, former_customers)
    return erasure.build_erasure_report(lake, former_customers)
