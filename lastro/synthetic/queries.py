"""Generate synthetic data scaled to an existing bank and referencing its customers and accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import Bank, open_bank
from lastro.functions.draws import DEFAULT_SEED, SeededRandom
from lastro.lakehouse import Lakehouse
from lastro.layers import parties, silver
from lastro.model import feeds
from lastro.operators.foreign_keys import Parents
from lastro.sources import landing
from lastro.synthetic import backfill, entities
from lastro.synthetic.vocabulary import (
    ACCOUNTS_PER_CUSTOMER,
    CARDS_PER_CUSTOMER,
    PURCHASES_PER_CUSTOMER,
    TRANSFERS_PER_CUSTOMER,
)
from lastro.timeline import SYNTHETIC_TODAY


def _count_distinct_customer_ids(bank: Bank) -> int:
    return bank.bronze(feeds.CUSTOMERS).select("id_cliente").dropna().distinct().count()


def _get_active_accounts(bank: Bank) -> Parents:
    active_accounts_df = silver.active(bank.accounts).select("id_conta")
    return Parents.of(active_accounts_df, "id_conta", "active accounts")


def gen_clientes(
    spark: SparkSession,
    data_dir: str,
    today: date = SYNTHETIC_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate as many customers as there are distinct customer IDs in bronze."""
    return entities.customers(
        spark, _count_distinct_customer_ids(open_bank(spark, data_dir)), today, seed
    )


def gen_contas(
    spark: SparkSession,
    data_dir: str,
    today: date = SYNTHETIC_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate six accounts per five silver customers, each owned by one of those customers."""
    customers_df = open_bank(spark, data_dir).customers
    owners = Parents.of(customers_df.select("id_cliente"), "id_cliente", "customers")
    return entities.accounts(
        owners, int(owners.size * ACCOUNTS_PER_CUSTOMER), today, seed
    )


def gen_cartoes(
    spark: SparkSession,
    data_dir: str,
    today: date = SYNTHETIC_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate seven cards per six silver accounts, each linked to an active account."""
    bank = open_bank(spark, data_dir)
    n_cards = int(bank.accounts.count() * CARDS_PER_CUSTOMER / ACCOUNTS_PER_CUSTOMER)
    return entities.cards(_get_active_accounts(bank), n_cards, today, seed)


def gen_transacoes_pix(
    spark: SparkSession,
    data_dir: str,
    today: date = SYNTHETIC_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one day of transfers between active silver accounts, using the payee's PIX key."""
    bank = open_bank(spark, data_dir)
    n_transfers = int(
        bank.accounts.count() * TRANSFERS_PER_CUSTOMER / ACCOUNTS_PER_CUSTOMER
    )
    account_owners_df = parties.join_account_owners(
        silver.active(bank.accounts), bank.customers
    )
    return entities.transfers(
        Parents.of(account_owners_df, "id_conta", "active accounts"),
        n_transfers,
        today,
        seed=seed,
    )


def gen_transacoes_cartao(
    spark: SparkSession,
    data_dir: str,
    today: date = SYNTHETIC_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one day of purchases on active silver cards."""
    cards_df = open_bank(spark, data_dir).cards
    n_purchases = int(cards_df.count() * PURCHASES_PER_CUSTOMER / CARDS_PER_CUSTOMER)
    active_cards = Parents.of(
        silver.active(cards_df).select("id_cartao"), "id_cartao", "active cards"
    )
    return entities.purchases(active_cards, n_purchases, today, seed=seed)


def gen_backfill(
    spark: SparkSession, data_dir: str, today: date = SYNTHETIC_TODAY, days: int = 30
) -> DataFrame:
    """Backfill all landing feeds with ``days`` days of transactions and summarize data quality."""
    lake = Lakehouse.scratch(spark)
    backfill.generate(
        lake, _count_distinct_customer_ids(open_bank(spark, data_dir)), today, days
    )
    landing_dfs = {
        feed: landing.read_records(spark, lake.landing(feed), feed)
        for feed in feeds.ALL_FEEDS
    }
    return backfill.summarize_data_quality(landing_dfs)


def sample_foreign_keys(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample two distinct active accounts for each existing transfer, for use as test data."""
    bank = open_bank(spark, data_dir)
    return _get_active_accounts(bank).draw_two(
        bank.transfers.select("id_transacao"),
        SeededRandom(seed, "resampled transfer", ("id_transacao",)),
        first=["id_conta AS drawn_origem"],
        second=["id_conta AS drawn_destino"],
    )
