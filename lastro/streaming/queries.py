"""Queries that replay an export through the streams in a scratch lakehouse and read the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro import runtime
from lastro.bank import ExportedBank
from lastro.lakehouse import Lakehouse
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.plans import ingest, merge
from lastro.plans.replay import merge_history
from lastro.sources import landing
from lastro.streaming import views
from lastro.streaming.replay import replay_files, replay_loads
from lastro.streaming.views.base import MaterializedView


def _replay_into_lakehouse(
    spark: SparkSession,
    data_dir: str,
    table: SilverTable,
    *materialized_views: MaterializedView
) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    replay_loads(lake, ExportedBank(spark, data_dir), table, materialized_views)
    return lake


def _replay_and_read_view(
    spark: SparkSession, data_dir: str, view: MaterializedView
) -> DataFrame:
    return view.rows(_replay_into_lakehouse(spark, data_dir, tables.TRANSACTIONS, view))


def stream_landing_to_bronze(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.PURCHASES
) -> DataFrame:
    """Stream one feed's files into bronze exactly once, and return the bronze table."""
    lake = Lakehouse.scratch(spark)
    files_df = landing.filter_by_feeds(
        ExportedBank(spark, data_dir).waiting_files(), feed
    )
    replay_files(lake, files_df, [feed])
    return lake.bronze(feed).rows()


def stream_archive_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feeds into bronze, and report each file's final location and row count."""
    lake = Lakehouse.scratch(spark)
    replay_files(lake, ExportedBank(spark, data_dir).waiting_files(), feeds.ALL_FEEDS)
    return ingest.report_file_locations(lake)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, table: SilverTable = tables.CARDS
) -> DataFrame:
    """Upsert streaming loads into the silver cards, customers or accounts table."""
    return _replay_into_lakehouse(spark, data_dir, table).silver_rows(table)


def stream_silver_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both transaction feeds into silver, deduplicating rows and accepting late arrivals."""
    return _replay_into_lakehouse(spark, data_dir, tables.TRANSACTIONS).silver_rows(
        tables.TRANSACTIONS
    )


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four silver streams concurrently, and reconcile row counts against bronze."""
    lake = Lakehouse.scratch(spark)
    runtime.map_concurrently(
        spark, partial(replay_loads, lake, ExportedBank(spark, data_dir)), tables.ALL
    )
    return merge.reconcile_row_counts(lake)


def stream_gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approved totals per day and channel; late rows update their event date's totals."""
    return _replay_and_read_view(spark, data_dir, views.DAILY_SUMMARY)


def stream_decline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's purchase decline rate over one-hour sliding event-time windows."""
    return _replay_and_read_view(spark, data_dir, views.DECLINE_WINDOWS)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's purchases; a late purchase can extend or merge existing sessions."""
    return _replay_and_read_view(spark, data_dir, views.SESSIONS)


def stream_pix_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to candidate transfers from the preceding week, as either side arrives."""
    return _replay_and_read_view(spark, data_dir, views.REFUND_PAIRS)


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's balance from streaming transfers and debit purchases."""
    lake = Lakehouse.scratch(spark)
    bank = ExportedBank(spark, data_dir)
    runtime.map_concurrently(
        spark, partial(merge_history, lake, bank), [tables.ACCOUNTS, tables.CARDS]
    )
    replay_loads(lake, bank, tables.TRANSACTIONS, [views.BALANCES])
    return views.BALANCES.rows(lake)
