"""Tests for silver type conversions, validation and deduplication, using hand-written rows."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.layers import integrity, silver
from lastro.model import feeds, star, tables
from lastro.sources import frames
from tests.records import create_bronze_df, row

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def history(spark, table, *rows):
    """Return a bronze DataFrame for each of the table's feeds, grouping rows by `origem_arquivo`."""

    def filter_by_feed(feed):
        return [
            bronze_row
            for bronze_row in rows
            if bronze_row["origem_arquivo"].startswith(feed.name)
        ]

    return {
        feed: create_bronze_df(spark, feed, filter_by_feed(feed))
        for feed in table.feeds
    }


def collect_current_records(spark, table, *rows):
    versions = silver.versions(table, history(spark, table, *rows))
    return silver.get_current_rows(table, versions).orderBy(table.key).collect()


def test_customer_fields_are_normalized_to_digits_and_dates(spark):
    (customer,) = collect_current_records(
        spark, tables.CUSTOMERS, row(feeds.CUSTOMERS, nome=" Zoë ")
    )
    assert customer.nome_cliente == " Zoë "
    assert customer.telefone == "5511987654321"
    assert customer.cep == 1310100
    assert customer.data_nascimento == date(1990, 5, 17)


def test_account_labels_map_to_codes_and_money_rounds_half_up(spark):
    no_overdraft_row = row(
        feeds.ACCOUNTS, id_conta="CONTA0000002", limite_cheque_especial=None
    )
    rounding_tie_row = row(feeds.ACCOUNTS, saldo_inicial=1.00005)
    first, second = collect_current_records(
        spark, tables.ACCOUNTS, rounding_tie_row, no_overdraft_row
    )
    assert (first.agencia_conta, first.numero_conta) == (42, 1234567)
    assert (first.tipo_conta, first.status) == (2, 1)
    assert first.saldo_inicial == Decimal("1.0001")
    assert (first.cheque_especial_status, second.cheque_especial_status) == (1, 0)


def test_card_expires_on_last_day_of_month(spark):
    (card,) = collect_current_records(spark, tables.CARDS, row(feeds.CARDS))
    assert (card.data_expiracao, card.bandeira, card.modalidade) == (
        date(2028, 2, 29),
        3,
        3,
    )


def test_transfers_and_purchases_are_unioned_into_one_table(spark):
    rows = (row(feeds.TRANSFERS), row(feeds.PURCHASES))
    purchase, transfer = collect_current_records(spark, tables.TRANSACTIONS, *rows)
    assert list(purchase.asDict()) == list(tables.TRANSACTIONS.columns)
    assert (purchase.id_conta_origem, transfer.id_cartao) == (None, None)
    assert purchase.estabelecimento == "Armazém Exemplo Ltda."
    assert purchase.timestamp_transacao == datetime(2024, 1, 10, 12, 30, 0, 250_000)
    assert transfer.timestamp_transacao == datetime(2024, 1, 10, 12)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejected_rows_list_every_invalid_column(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    invalid_cases = {
        "data_expiracao": {"data_expiracao": "13/2028"},
        "bandeira": {"bandeira": "Amex"},
        "id_cartao": {"id_cartao": "  "},
        "limite_disponivel": {"limite_disponivel": math.nan},
        "data_emissao,id_cartao,limite_total": {
            "id_cartao": None,
            "limite_total": 10**15,
            "data_emissao": "2023-02-30",
        },
    }
    rows = [row(feeds.CARDS, **overrides) for overrides in invalid_cases.values()]
    bronze_df = create_bronze_df(
        session, feeds.CARDS, [*rows, row(feeds.CARDS, bandeira=None)]
    )
    assert [
        r.bad_columns for r in silver.rejected(bronze_df, feeds.CARDS).collect()
    ] == list(invalid_cases)
    assert silver.filter_valid(bronze_df, feeds.CARDS).count() == 1


def test_latest_valid_version_replaces_entire_row(spark):
    (customer,) = collect_current_records(
        spark,
        tables.CUSTOMERS,
        row(feeds.CUSTOMERS, JANUARY),
        row(feeds.CUSTOMERS, FEBRUARY, email=None),
        row(feeds.CUSTOMERS, MARCH, cep="desconhecido"),
    )
    assert (customer.email, customer.timestamp_ingestao) == (None, FEBRUARY)


def test_transaction_keeps_its_first_valid_version(spark):
    (transfer,) = collect_current_records(
        spark,
        tables.TRANSACTIONS,
        row(feeds.TRANSFERS, JANUARY, valor=None),
        row(feeds.TRANSFERS, FEBRUARY, status="pendente"),
        row(feeds.TRANSFERS, MARCH, status="aprovada"),
    )
    assert (transfer.status, transfer.timestamp_ingestao) == (3, FEBRUARY)


@pytest.mark.parametrize(
    "shared_id", ["PIX20240110000009", "CARD20240110000009", "other"]
)
@pytest.mark.parametrize(
    "first", [feeds.TRANSFERS, feeds.PURCHASES], ids=lambda feed: feed.name
)
def test_duplicate_id_across_feeds_keeps_earliest_record(spark, shared_id, first):
    transaction_feeds = tables.TRANSACTIONS.feeds
    rows = (
        row(feed, JANUARY if feed is first else MARCH, id_transacao=shared_id)
        for feed in transaction_feeds
    )
    bronze_dfs = history(spark, tables.TRANSACTIONS, *rows)
    counts = {
        feed: silver.get_current_rows_for_feed(bronze_dfs, feed).count()
        for feed in transaction_feeds
    }
    assert counts == {feed: int(feed is first) for feed in transaction_feeds}


def test_instalments_round_half_away_from_zero(spark):
    cases = [("100.00", 3), ("5.01", 2), ("-5.01", 2), ("9.00", 0), ("9.00", None)]
    df = spark.createDataFrame(cases, "amount string, n int")
    df = df.withColumn("amount", F.col("amount").cast(money.AMOUNT_TYPE))
    instalments = [
        amount
        for (amount,) in df.select(money.instalment_amount("amount", "n")).collect()
    ]
    assert instalments == [
        Decimal("33.33"),
        Decimal("2.51"),
        Decimal("-2.51"),
        None,
        None,
    ]


def test_integrity_checks_report_each_injected_violation(spark):
    day = date(2024, 1, 10)
    other_day = date(2024, 1, 11)
    amount = Decimal(10)

    def create_gold_df(gold_table, *rows):
        padded_rows = [
            (*values, *[None] * (len(gold_table.columns) - len(values)))
            for values in rows
        ]
        return spark.createDataFrame(padded_rows, frames.to_ddl(gold_table.columns))

    gold_dfs = {
        star.FACTS: create_gold_df(
            star.FACTS,
            ("t1", "pix", "a1", "c1", day, 1, amount),
            ("t1", "pix", "gone", "gone", day, 1, amount),
            (None, "cartao", None, None, other_day, 1, amount),
        ),
        star.CUSTOMERS: create_gold_df(
            star.CUSTOMERS, ("c1",), ("c1",), ("c1",), (None,), (None,)
        ),
        star.ACCOUNTS: create_gold_df(
            star.ACCOUNTS, ("a1", "c1"), ("a2", "gone"), ("a3", None)
        ),
        star.CALENDAR: create_gold_df(star.CALENDAR, (day,)),
    }
    transactions_df = spark.createDataFrame(
        [(day, Decimal(20)), (other_day, amount), (date(2024, 1, 12), Decimal(0))],
        f"data_processamento date, valor_total_transacao {money.AMOUNT_TYPE}",
    )
    report = dict(integrity.count_violations(gold_dfs, transactions_df).collect())
    assert len(report) == 16
    assert {check: n for check, n in report.items() if n} == {
        "duplicate_key:fct_transacoes": 1,
        "null_key:fct_transacoes": 1,
        "duplicate_key:dim_cliente": 1,
        "null_key:dim_cliente": 2,
        "fact_null_conta": 1,
        "fact_null_cliente": 1,
        "fact_orphan_conta": 1,
        "fact_orphan_cliente": 1,
        "fact_orphan_data": 1,
        "conta_orphan_cliente": 1,
        "count_drift": 2,
        "total_drift": 1,
    }
