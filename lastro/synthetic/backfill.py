"""Generate a complete synthetic bank dataset and write it as landing files."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions.draws import DEFAULT_SEED
from lastro.lakehouse import Lakehouse
from lastro.layers import parties, silver
from lastro.model import feeds, labels
from lastro.model.feeds import FOREIGN_KEYS, Feed
from lastro.operators.foreign_keys import Parents
from lastro.operators.joins import lookup_join
from lastro.sources import frames, landing
from lastro.synthetic import entities, vocabulary

# SQL predicates selecting the landing records that a foreign key may reference.
_VALID_RECORD_CONDITIONS = {
    feeds.CUSTOMERS: "true",
    feeds.ACCOUNTS: f"status = '{labels.ACCOUNT_STATUSES[labels.STATUS_ACTIVE - 1]}'",
    feeds.CARDS: f"status = '{labels.CARD_STATUSES[labels.STATUS_ACTIVE - 1]}'",
}


def generate_bank_records(
    spark: SparkSession,
    n_customers: int,
    today: date,
    days: int = 1,
    seed: int = DEFAULT_SEED,
) -> dict[Feed, DataFrame]:
    """Generate records for all five feeds, with ``days`` days of transactions ending on ``today``.

    Each day's transactions depend only on the seed and dataset size, not on which other days are
    generated in the same run.
    """
    n_accounts = int(n_customers * vocabulary.ACCOUNTS_PER_CUSTOMER)
    n_cards = int(n_customers * vocabulary.CARDS_PER_CUSTOMER)
    n_transfers = int(n_customers * vocabulary.TRANSFERS_PER_CUSTOMER)
    n_purchases = int(n_customers * vocabulary.PURCHASES_PER_CUSTOMER)

    customers_df = entities.customers(spark, n_customers, today, seed)
    owners = Parents.of(customers_df.select("id_cliente"), "id_cliente", "customers")
    accounts_df = entities.accounts(owners, n_accounts, today, seed)
    account_owners_df = parties.join_account_owners(
        accounts_df.where(_VALID_RECORD_CONDITIONS[feeds.ACCOUNTS]),
        customers_df.withColumnRenamed("nome", "nome_cliente"),
    )
    active_accounts = Parents.of(account_owners_df, "id_conta", "active accounts")
    cards_df = entities.cards(active_accounts, n_cards, today, seed)
    active_cards_df = cards_df.where(_VALID_RECORD_CONDITIONS[feeds.CARDS]).select(
        "id_cartao"
    )
    active_cards = Parents.of(active_cards_df, "id_cartao", "active cards")
    return {
        feeds.CUSTOMERS: customers_df,
        feeds.ACCOUNTS: accounts_df,
        feeds.CARDS: cards_df,
        feeds.TRANSFERS: entities.transfers(
            active_accounts, n_transfers, today, days, seed
        ),
        feeds.PURCHASES: entities.purchases(
            active_cards, n_purchases, today, days, seed
        ),
    }


def generate(
    lake: Lakehouse,
    n_customers: int,
    today: date,
    days: int = 1,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write a synthetic bank dataset to the lakehouse's landing folders under new file names."""
    feed_dfs = generate_bank_records(lake.spark, n_customers, today, days, seed)
    landing_root = lake.landing_root
    runtime.map_concurrently(
        lake.spark,
        lambda feed: landing.write_records(feed_dfs[feed], landing_root, feed),
        feed_dfs,
    )


def summarize_data_quality(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count landing records, distinct keys, invalid records and orphans per feed and day."""

    def select_quality_columns(feed: Feed) -> DataFrame:
        date_expr = (
            "data_processamento" if "data_processamento" in feed.columns else "NULL"
        )
        return runtime.materialize(
            feed_dfs[feed].selectExpr(
                f"'{feed.name}' AS entidade",
                f"try_cast({date_expr} AS date) AS data",
                f"{feed.key} AS key",
                f"{silver.is_invalid(feed)} AS invalid",
                f"{_VALID_RECORD_CONDITIONS.get(feed, 'false')} AS usable",
                *FOREIGN_KEYS.get(feed, ()),
            )
        )

    spark = feed_dfs[feeds.CUSTOMERS].sparkSession
    quality_dfs = dict(
        zip(feed_dfs, runtime.map_concurrently(spark, select_quality_columns, feed_dfs))
    )
    checked_dfs = []
    for feed, df in quality_dfs.items():
        df = df.withColumn("orphan", F.lit(False))
        for foreign_key, parent_feed in FOREIGN_KEYS.get(feed, {}).items():
            parent_keys_df = (
                quality_dfs[parent_feed]
                .where("usable")
                .selectExpr(f"key AS {foreign_key}", "true AS found")
            )
            df = lookup_join(df, parent_keys_df.distinct(), foreign_key)
            df = df.withColumn("orphan", F.expr("orphan OR found IS NULL")).drop(
                "found"
            )
        checked_dfs.append(df)
    return (
        frames.union_by_name(checked_dfs)
        .groupBy("entidade", "data")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("key").alias("n_keys"),
            F.count_if("invalid").alias("n_invalid"),
            F.count_if("orphan").alias("n_orphans"),
        )
    )
