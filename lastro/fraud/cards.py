"""Fraud rules for card purchases: velocity bursts, duplicate charges and amount outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.functions.clock import to_micros
from lastro.layers.parties import payments
from lastro.layers.silver import filter_approved
from lastro.model.labels import DECLINED
from lastro.operators.joins import skew_aware_join
from lastro.operators.ordered import exact_quantiles, with_lookback


def detect_bursts(
    purchases: DataFrame,
    within: timedelta = timedelta(minutes=10),
    min_attempts: int = 5,
) -> DataFrame:
    """Return purchases whose card has at least ``min_attempts`` in the trailing ``within`` window.

    A sliding window frame would re-aggregate its rows for every purchase. Subtracting two running
    totals keeps the cost per row constant regardless of burst density.
    """
    card_window = Window.partitionBy("id_cartao", "block").orderBy("tick")
    through_current = card_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_lookback = card_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(within) - 1
    )

    def rolling_total(agg_sql: str) -> Column:
        return F.expr(agg_sql).over(through_current) - F.zeroifnull(
            F.expr(agg_sql).over(before_lookback)
        )

    return (
        with_lookback(purchases, "timestamp_transacao", within)
        .select(
            "id_transacao",
            "id_cartao",
            "timestamp_transacao",
            rolling_total("count(*)").alias("n_attempts"),
            rolling_total(f"count_if(status = {DECLINED})").alias("n_declined"),
            rolling_total("sum(valor_total_transacao)")
            .cast(money.TOTAL_TYPE)
            .alias("valor_total"),
            "is_copy",
        )
        .where(f"NOT is_copy AND n_attempts >= {min_attempts}")
        .drop("is_copy")
    )


def detect_double_charges(
    purchases: DataFrame, within: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Return approved purchases repeating a card, merchant and amount at most ``within`` later."""
    charges = payments(filter_approved(purchases)).where("estabelecimento IS NOT NULL")
    charge_window = Window.partitionBy("id_cartao", "estabelecimento", "valor", "block")
    ordered_window = charge_window.orderBy("tick", "id_transacao")
    return (
        with_lookback(charges, "timestamp_transacao", within)
        .select(
            "id_transacao",
            F.lag("id_transacao").over(ordered_window).alias("previous_id"),
            "id_cartao",
            "estabelecimento",
            "valor",
            (F.col("tick") - F.lag("tick").over(ordered_window)).alias("gap_micros"),
            "is_copy",
        )
        .where(f"NOT is_copy AND gap_micros <= {to_micros(within)}")
        .drop("is_copy")
    )


def detect_amount_outliers(
    purchases: DataFrame, min_purchases: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return approved purchases whose amount exceeds their card's ``Q3 + iqr_multiplier * IQR``."""
    amounts = runtime.materialize(
        payments(filter_approved(purchases)).select(
            "id_transacao", "id_cartao", "valor"
        )
    )
    quartiles = exact_quantiles(amounts, "id_cartao", "valor", {"q1": 0.25, "q3": 0.75})
    return (
        skew_aware_join(
            amounts,
            quartiles.where(f"n >= {min_purchases}"),
            "id_cartao",
            "id_transacao",
            "inner",
        )
        .where(f"valor > q3 + {iqr_multiplier} * (q3 - q1)")
        .selectExpr(
            "id_transacao", "id_cartao", "valor", "q1", "q3", "n AS n_purchases"
        )
    )
