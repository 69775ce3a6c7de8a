"""Materialized approval and decline counts. Late transactions update their event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import to_ticks
from lastro.lakehouse import Lakehouse
from lastro.layers import gold, silver
from lastro.layers.parties import payments
from lastro.model import feeds
from lastro.model.labels import DECLINED
from lastro.sources.table import TableLayout
from lastro.streaming.views.base import WEEK, IncrementalAggregateView


class DailySummary(IncrementalAggregateView):
    """Approved transactions per day and channel. Unpartitioned, as it has only two rows per day."""

    name = "daily_summary"
    layout = TableLayout(
        {
            "data": "date",
            "canal": "string",
            "n_transacoes": "bigint",
            "valor_total": money.TOTAL_TYPE,
        }
    )
    combine = {"n_transacoes": "sum", "valor_total": "sum"}

    def aggregate(self, transactions_df: DataFrame) -> DataFrame:
        return gold.daily_summary(payments(transactions_df))


class DeclineWindows(IncrementalAggregateView):
    """Purchase attempts and declines per category in one-hour windows sliding every 15 minutes."""

    name = "decline_windows"
    layout = TableLayout(
        {
            "window_start": "timestamp_ntz",
            "categoria": "string",
            "n_attempts": "bigint",
            "n_declined": "bigint",
            "week": "bigint",
        },
        partition_by="week",
    )
    combine = {"n_attempts": "sum", "n_declined": "sum"}

    def aggregate(self, transactions_df: DataFrame) -> DataFrame:
        return (
            silver.filter_by_feed(transactions_df, feeds.PURCHASES)
            .groupBy(
                F.window("timestamp_transacao", "1 hour", "15 minutes"), "categoria"
            )
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if(F.col("status") == DECLINED).alias("n_declined"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
            .withColumn("week", to_ticks("window_start", WEEK))
        )

    def rows(self, lake: Lakehouse) -> DataFrame:
        return (
            super()
            .rows(lake)
            .selectExpr("*", "n_declined / n_attempts AS decline_rate")
        )
