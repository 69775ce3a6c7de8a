"""Read-only queries over the layers and their intermediate steps, for a lakehouse or an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import open_bank
from lastro.layers import bronze, gold, history, parties, silver
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.sources import frames, landing
from lastro.timeline import LOAD_TIMESTAMP


def bronze_lineage(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = feeds.ACCOUNTS,
    loaded_at: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Preview the bronze rows that loading a feed's pending files at ``loaded_at`` would add."""
    pending_files = landing.filter_loadable_files(
        open_bank(spark, data_dir).waiting_files(), feed
    )
    records = landing.records(
        landing.parse_files(pending_files, landing.raw_record_schema(feed)), feed
    )
    return bronze.with_lineage(records, feed, loaded_at)


def scan_landing_inferred(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.TRANSFERS
) -> DataFrame:
    """Read a feed's pending records with an inferred schema, including unknown fields."""
    pending_files = landing.filter_loadable_files(
        open_bank(spark, data_dir).waiting_files(), feed
    )
    return landing.parse_with_inferred_schema(pending_files)


def scan_bronze_parquet(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.TRANSFERS
) -> DataFrame:
    """Read a feed's full bronze history, including duplicate and invalid rows."""
    return open_bank(spark, data_dir).bronze(feed)


def entity_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each bronze table."""
    return bronze.row_counts(open_bank(spark, data_dir).history())


def probe_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which bronze tables are non-empty, without a full count."""
    return bronze.check_nonempty(open_bank(spark, data_dir).history())


def bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze table's size and whether all are non-empty, as a silver load requires."""
    return bronze.check_readiness(open_bank(spark, data_dir).history())


def silver_clean_filter(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.PURCHASES
) -> DataFrame:
    """Return a feed's bronze rows that pass silver validation, unmodified."""
    return silver.filter_valid(open_bank(spark, data_dir).bronze(feed), feed)


def project_pix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw PIX transfers with their silver column names."""
    return silver.to_silver_names(
        open_bank(spark, data_dir).bronze(feeds.TRANSFERS), feeds.TRANSFERS
    )


def project_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw card purchases with their silver column names."""
    return silver.to_silver_names(
        open_bank(spark, data_dir).bronze(feeds.PURCHASES), feeds.PURCHASES
    )


def union_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw transfers and purchases, filling missing columns with nulls."""
    return silver.union_feeds(open_bank(spark, data_dir).history(tables.TRANSACTIONS))


def conform_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every valid customer version: parsed dates, and digit-only phones and postcodes."""
    return open_bank(spark, data_dir).versions(tables.CUSTOMERS)


def conform_contas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every valid account version: numbers, decimal amounts, codes and overdraft flag."""
    return open_bank(spark, data_dir).versions(tables.ACCOUNTS)


def conform_cartoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every valid card version: codes, decimal limits and month-end expiry dates."""
    return open_bank(spark, data_dir).versions(tables.CARDS)


def conform_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every valid transfer and purchase record, including redelivered duplicates."""
    return open_bank(spark, data_dir).versions(tables.TRANSACTIONS)


def surviving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and source file of the version retained for each key of each silver table."""
    bank = open_bank(spark, data_dir)
    return frames.union_by_name(
        silver.get_row_lineage(table, bank.versions(table)) for table in tables.ALL
    )


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active accounts and cards, each with its parent customer or account id."""
    bank = open_bank(spark, data_dir)
    entities = (
        (feeds.ACCOUNTS, bank.accounts, "id_cliente"),
        (feeds.CARDS, bank.cards, "id_conta"),
    )
    return frames.union_by_name(
        silver.active(df).selectExpr(
            f"'{feed.name}' AS entidade",
            f"{feed.key} AS record_id",
            f"{parent_key} AS parent_id",
        )
        for feed, df, parent_key in entities
    )


def account_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's owner and contact details, keeping accounts that have no owner."""
    bank = open_bank(spark, data_dir)
    return parties.join_account_owners(bank.accounts, bank.customers)


def resolve_pix_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current PIX key of each transfer's payee."""
    bank = open_bank(spark, data_dir)
    return parties.resolve_pix_keys(
        bank.transfers, parties.join_account_owners(bank.accounts, bank.customers)
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validity periods of each account's owner, type, overdraft and status (SCD 2)."""
    return history.build_account_periods(
        open_bank(spark, data_dir).versions(tables.ACCOUNTS)
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that a load changed in a customer's record, with its old and new values."""
    return history.get_customer_changes(
        open_bank(spark, data_dir).versions(tables.CUSTOMERS)
    )


def card_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's state as of each purchase, and flag approvals on unusable cards."""
    bank = open_bank(spark, data_dir)
    return history.join_cards_as_of_purchase(
        bank.purchases, bank.versions(tables.CARDS)
    )


def facts_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to the account and customer on record as of its timestamp."""
    bank = open_bank(spark, data_dir)
    cards = bank.versions(tables.CARDS)
    accounts = bank.versions(tables.ACCOUNTS)
    return history.join_payers_as_of_transaction(bank.transactions, cards, accounts)


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the approved transactions by day and channel."""
    return gold.daily_summary(
        open_bank(spark, data_dir).payments(*gold.SUMMARY_INPUT_COLUMNS)
    )
