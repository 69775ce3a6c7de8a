"""Gold layer: the star schema and its daily summary, computed from silver."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import explode_days
from lastro.layers.parties import (
    INSTRUMENT_KEY,
    payments,
    totals_with_holder,
    with_holder,
)
from lastro.layers.silver import filter_approved
from lastro.model import labels, star

Period = Literal["day", "month", "year"]

# Silver transaction columns required to build the fact table.
FACT_INPUT_COLUMNS = (
    "id_transacao",
    "id_cartao",
    "id_conta_origem",
    "valor_total_transacao",
    "status",
    "data_processamento",
)
SUMMARY_INPUT_COLUMNS = ("data", "canal", "status", "valor")


def _decode_label(code_col: str, label_names: Sequence[str]) -> Column:
    return F.try_element_at(F.lit(list(label_names)), F.col(code_col).cast("int"))


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, excluding identity documents and contact details."""
    return customers.select(*star.CUSTOMERS.columns)


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Build the account dimension, decoding type and status codes to labels."""
    decoded_columns = {
        "tipo_conta": _decode_label("tipo_conta", labels.ACCOUNT_TYPES),
        "status": _decode_label("status", labels.ACCOUNT_STATUSES),
    }
    return accounts.withColumns(decoded_columns).select(*star.ACCOUNTS.columns)


def get_date_range(transactions: DataFrame) -> DataFrame:
    """Return one row with the transactions' ``first_day`` and ``last_day``; null if empty."""
    return transactions.selectExpr(
        "min(data_processamento) AS first_day", "max(data_processamento) AS last_day"
    )


def build_date_dimension(date_range: DataFrame) -> DataFrame:
    """Build one row per day of a :func:`get_date_range` result. Monday is 1 and Sunday is 7."""
    return date_range.select(
        explode_days("first_day", "last_day").alias("data")
    ).selectExpr(
        "data",
        "year(data) AS ano",
        "quarter(data) AS trimestre",
        "month(data) AS mes",
        "day(data) AS dia",
        "weekday(data) + 1 AS dia_semana",
    )


def facts(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    within: str | None = None,
) -> DataFrame:
    """Build the fact table by joining transactions to their current paying account and customer.

    ``within`` is passed through to the :func:`with_holder` lookup.
    """
    return with_holder(payments(transactions), cards, accounts, within).select(
        *star.FACTS.columns
    )


def aggregate_facts(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Aggregate facts by instrument, status and ``period``, keeping each group's latest ``data``.

    Holders are joined after the aggregation, so high-volume cards do not skew the join.
    """
    grain = F.col("data") if period == "day" else F.trunc("data", period)
    totals = (
        payments(transactions)
        .groupBy(*INSTRUMENT_KEY, "status", grain.alias("period"))
        .agg(
            F.count("*").alias("n_transacoes"),
            money.total("valor").alias("valor"),
            F.max("data").alias("data"),
        )
    )
    return totals_with_holder(totals, cards, accounts).drop("instrument", "period")


def daily_summary(payments_df: DataFrame) -> DataFrame:
    """Count and sum approved facts or payments by day and channel."""
    return (
        filter_approved(payments_df)
        .groupBy("data", "canal")
        .agg(
            F.count("*").alias("n_transacoes"),
            money.total("valor").alias("valor_total"),
        )
    )
