"""Change history of accounts, customers and cards, which bronze retains and silver overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.layers import gold
from lastro.layers.parties import payments
from lastro.layers.silver import get_latest_per_load, filter_by_feed
from lastro.model import feeds, star, tables
from lastro.model.labels import APPROVED, CARD_BLOCKED, CARD_CANCELLED
from lastro.operators.ordered import as_of_join
from lastro.sources import frames

# A change in any of these columns starts a new SCD Type 2 version of the account.
TRACKED_ACCOUNT_COLUMNS = (
    "id_cliente",
    "tipo_conta",
    "limite_cheque_especial",
    "status",
)


def build_account_periods(account_versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 validity periods of each account; ``valid_to`` is exclusive.

    Records are deduplicated first, so the window holds one row per account and load.
    """
    account_window = Window.partitionBy("id_conta").orderBy("timestamp_ingestao")
    tracked_values = F.struct(*TRACKED_ACCOUNT_COLUMNS)
    return (
        get_latest_per_load(tables.ACCOUNTS, account_versions)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(account_window)),
        )
        .where("NOT unchanged")
        .select(
            "id_conta",
            F.row_number().over(account_window).alias("version_number"),
            *TRACKED_ACCOUNT_COLUMNS,
            F.col("timestamp_ingestao").alias("valid_from"),
            F.lead("timestamp_ingestao").over(account_window).alias("valid_to"),
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def get_customer_changes(customer_versions: DataFrame) -> DataFrame:
    """Return field-level changes to existing customers, with old and new values as strings."""
    table = tables.CUSTOMERS
    fields = [
        name for name in table.columns if name not in (table.key, "timestamp_ingestao")
    ]
    stack_args = ", ".join(
        f"'{name}', CAST(before.{name} AS string), CAST({name} AS string)"
        for name in fields
    )
    customer_window = Window.partitionBy("id_cliente").orderBy("timestamp_ingestao")
    return (
        get_latest_per_load(table, customer_versions)
        .withColumn("before", F.lag(F.struct(*fields)).over(customer_window))
        .where("before IS NOT NULL")
        .selectExpr(
            "id_cliente",
            "timestamp_ingestao AS changed_at",
            f"stack({len(fields)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def join_cards_as_of_purchase(
    purchases: DataFrame, card_versions: DataFrame
) -> DataFrame:
    """Join each purchase to its card's latest loaded status and limit as of the purchase time.

    ``approved_unusable`` flags approvals on a card known to be blocked, cancelled or expired.
    """
    card_states = get_latest_per_load(tables.CARDS, card_versions).selectExpr(
        "id_cartao",
        "timestamp_ingestao AS version_ingestao",
        "status AS card_status",
        "limite_total",
        "data_expiracao",
    )
    events = purchases.select(
        "id_transacao", "id_cartao", "status", "timestamp_transacao"
    )
    is_unusable = (
        f"card_status IN ({CARD_BLOCKED}, {CARD_CANCELLED})"
        " OR data_expiracao < CAST(timestamp_transacao AS date)"
    )
    return as_of_join(
        events, card_states, "id_cartao", "timestamp_transacao", "version_ingestao"
    ).selectExpr(
        "id_transacao",
        "id_cartao",
        "version_ingestao",
        "card_status",
        "limite_total",
        f"(status = {APPROVED} AND ({is_unusable})) IS TRUE AS approved_unusable",
    )


def join_payers_as_of_transaction(
    transactions: DataFrame, card_versions: DataFrame, account_versions: DataFrame
) -> DataFrame:
    """Build point-in-time facts using the account and customer on record at transaction time.

    Gold attributes a card's entire history to its current holder; this keeps the holder at the time.
    """
    event_time_col = "timestamp_transacao"
    load_time_col = "timestamp_ingestao"
    cards = get_latest_per_load(tables.CARDS, card_versions).select(
        "id_cartao", load_time_col, "id_conta"
    )
    owners = get_latest_per_load(tables.ACCOUNTS, account_versions)
    owners = owners.select("id_conta", load_time_col, "id_cliente")

    payments_df = runtime.materialize(
        payments(transactions.select(*gold.FACT_INPUT_COLUMNS, event_time_col))
    )
    purchases = as_of_join(
        filter_by_feed(payments_df, feeds.PURCHASES),
        cards,
        "id_cartao",
        event_time_col,
        load_time_col,
    )
    transfers = filter_by_feed(payments_df, feeds.TRANSFERS).withColumnRenamed(
        "id_conta_origem", "id_conta"
    )
    account_payments = frames.union_by_name([purchases, transfers]).drop(
        "id_cartao", "instrument", load_time_col
    )
    return as_of_join(
        account_payments, owners, "id_conta", event_time_col, load_time_col
    ).select(*star.FACTS.columns)
