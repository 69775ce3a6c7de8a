"""Tests for synthetic data: formats, ranges, distributions, foreign keys and determinism."""

import math
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from lastro.functions.draws import SeededRandom
from lastro.model import feeds, labels
from lastro.operators.foreign_keys import Parents, TooFewParentsError
from lastro.synthetic import backfill, entities, queries, vocabulary
from tests.compare import SqlOracle, collect_sorted_rows
from tests.records import create_bronze_df, row

TODAY = date(2024, 3, 31)
N_CUSTOMERS = 3000
TRANSFER_ACCOUNT_COLUMNS = ["id_conta_origem", "id_conta_destino"]
UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
TIMESTAMP_PATTERN = r"2024-03-3[01]T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def collect_generated_records(spark, days: int) -> dict:
    dfs_by_feed = backfill.generate_bank_records(spark, N_CUSTOMERS, TODAY, days)
    return {
        feed: sorted(df.collect(), key=lambda r: r[0])
        for feed, df in dfs_by_feed.items()
    }


@pytest.fixture(scope="module")
def bank(spark) -> dict:
    return collect_generated_records(spark, days=2)


def name_of(value):
    return value.name if isinstance(value, feeds.Feed) else None


def test_tables_have_expected_row_counts_and_sequential_ids(bank):
    ids = {feed: [record[0] for record in records] for feed, records in bank.items()}
    assert ids == {
        feeds.CUSTOMERS: [f"CLI{n:06d}" for n in range(1, 3001)],
        feeds.ACCOUNTS: [f"CONTA{n:07d}" for n in range(1, 3601)],
        feeds.CARDS: [f"CARD{n:07d}" for n in range(1, 4201)],
        feeds.TRANSFERS: [
            f"PIX202403{day}{n:06d}" for day in (30, 31) for n in range(1, 1801)
        ],
        feeds.PURCHASES: [
            f"CARD202403{day}{n:06d}" for day in (30, 31) for n in range(1, 2401)
        ],
    }
    records = (record.asDict() for records in bank.values() for record in records)
    assert {name for record in records for name in record if record[name] is None} == {
        "descricao"
    }


@pytest.mark.parametrize(
    ("feed", "column", "pattern"),
    [
        (feeds.CUSTOMERS, "cpf", r"\d{3}\.\d{3}\.\d{3}-\d\d"),
        (feeds.CUSTOMERS, "email", r"\w+@\w+\.example"),
        (feeds.CUSTOMERS, "telefone", r"\+55 \(\d\d\) 9\d{4}-\d{4}"),
        (feeds.CUSTOMERS, "cep", r"\d{5}-\d{3}"),
        (feeds.ACCOUNTS, "agencia", r"(?!0000)\d{4}"),
        (feeds.ACCOUNTS, "numero_conta", r"[1-9]\d{5}-\d"),
        (feeds.ACCOUNTS, "saldo_inicial", r"\d+\.\d\d?"),
        (feeds.CARDS, "ultimos_4_digitos", r"[1-9]\d{3}"),
        (feeds.CARDS, "data_expiracao", r"(0[1-9]|1[0-2])/202[4-9]"),
        (feeds.TRANSFERS, "timestamp", TIMESTAMP_PATTERN),
        (feeds.PURCHASES, "timestamp", TIMESTAMP_PATTERN),
    ],
    ids=name_of,
)
def test_values_match_expected_format(bank, feed, column, pattern):
    assert all(re.fullmatch(pattern, str(record[column])) for record in bank[feed])


@pytest.mark.parametrize(
    ("feed", "column", "low", "high"),
    [
        (feeds.CUSTOMERS, "data_nascimento", "1943-04-01", "2006-03-31"),
        (feeds.CUSTOMERS, "data_cadastro", "2019-03-31", "2024-03-31"),
        (feeds.CUSTOMERS, "score_credito", 300, 1000),
        (feeds.ACCOUNTS, "saldo_inicial", 0, 50_000),
        (feeds.ACCOUNTS, "data_abertura", "2019-03-31", "2024-03-31"),
        (feeds.CARDS, "data_emissao", "2020-03-31", "2024-03-31"),
        (feeds.TRANSFERS, "valor", 1, 5000),
        (feeds.PURCHASES, "valor_total", 5, 3000),
    ],
    ids=name_of,
)
def test_values_are_within_expected_range(bank, feed, column, low, high):
    assert all(low <= record[column] <= high for record in bank[feed])


@pytest.mark.parametrize(
    ("feed", "column", "weights"),
    [
        (feeds.ACCOUNTS, "status", {"ativa": 85, "inativa": 10, "encerrada": 5}),
        (feeds.ACCOUNTS, "tipo_conta", Counter(labels.ACCOUNT_TYPES)),
        (
            feeds.ACCOUNTS,
            "limite_cheque_especial",
            Counter(vocabulary.OVERDRAFT_LIMITS),
        ),
        (feeds.CARDS, "status", {"ativo": 80, "bloqueado": 15, "cancelado": 5}),
        (feeds.CARDS, "bandeira", Counter(labels.CARD_NETWORKS)),
        (feeds.CARDS, "limite_total", Counter(vocabulary.CARD_LIMITS)),
        (feeds.TRANSFERS, "status", {"aprovada": 88, "recusada": 8, "pendente": 4}),
        (feeds.TRANSFERS, "descricao", Counter([*labels.PIX_DESCRIPTIONS, None])),
        (feeds.PURCHASES, "status", vocabulary.PURCHASE_STATUS_WEIGHTS),
        (feeds.PURCHASES, "parcelas", {1: 50, 2: 15, 3: 15, 6: 10, 12: 10}),
        (feeds.PURCHASES, "categoria", Counter(labels.MERCHANT_CATEGORIES)),
    ],
    ids=name_of,
)
def test_value_frequencies_are_within_five_standard_errors(bank, feed, column, weights):
    counts = Counter(record[column] for record in bank[feed])
    n = len(bank[feed])
    assert set(counts) == set(weights)
    for label, weight in weights.items():
        probability = weight / sum(weights.values())
        assert abs(counts[label] - n * probability) <= 5 * math.sqrt(
            n * probability * (1 - probability)
        )


def test_transfers_use_distinct_active_accounts_and_payee_pix_key(bank):
    customers = {customer.id_cliente: customer for customer in bank[feeds.CUSTOMERS]}
    active_accounts = (
        account for account in bank[feeds.ACCOUNTS] if account.status == "ativa"
    )
    owners = {
        account.id_conta: customers[account.id_cliente] for account in active_accounts
    }
    for transfer in bank[feeds.TRANSFERS]:
        assert transfer.id_conta_origem in owners.keys() - {transfer.id_conta_destino}
        payee = owners[transfer.id_conta_destino]
        if transfer.tipo_chave == labels.RANDOM_PIX_KEY_TYPE:
            assert re.fullmatch(UUID_PATTERN, transfer.chave_pix_destino)
        else:
            assert transfer.chave_pix_destino == payee[transfer.tipo_chave.lower()]


def test_purchases_use_active_cards_and_equal_instalments(bank):
    cards = bank[feeds.CARDS]
    assert all(
        c.limite_total / 10 <= c.limite_disponivel <= c.limite_total for c in cards
    )
    active_card_ids = {card.id_cartao for card in cards if card.status == "ativo"}
    for purchase in bank[feeds.PURCHASES]:
        instalment = Decimal(str(purchase.valor_total)) / purchase.parcelas
        assert purchase.valor_parcela == float(
            instalment.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert purchase.id_cartao in active_card_ids


def test_daily_output_is_independent_of_backfill_length_and_partitioning(spark, bank):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for feed, records in collect_generated_records(session, days=1).items():
        assert records == bank[feed][-len(records) :]


def test_different_seed_generates_different_customers(spark, bank):
    reseeded_customers = entities.customers(spark, 100, TODAY, seed=7).collect()
    assert not set(reseeded_customers) & set(bank[feeds.CUSTOMERS])


@pytest.mark.parametrize(
    ("make", "n_parents"),
    [(entities.cards, 0), (entities.transfers, 1), (entities.purchases, 0)],
)
def test_too_few_parents_raises_descriptive_error(spark, make, n_parents):
    parents = Parents.of(spark.range(n_parents), "id", "active parents")
    with pytest.raises(TooFewParentsError, match=f"from {n_parents} active parents"):
        make(parents, 5, TODAY)


def test_every_ordered_pair_of_parents_is_equally_likely(spark):
    parents = Parents.of(spark.range(4).toDF("parent"), "parent", "parents")
    rng = SeededRandom(1, "test", ("id",))
    pairs_df = parents.draw_two(
        spark.range(12_000), rng, ["parent AS a"], ["parent AS b"]
    )
    counts = collect_sorted_rows(pairs_df.groupBy("a", "b").count())
    assert len(counts) == 12 and all(
        a != b and abs(n - 1000) < 150 for a, b, n in counts
    )


def test_data_quality_report_counts_duplicate_invalid_and_orphaned_records(spark):
    rows = {feed: [row(feed)] for feed in feeds.ALL_FEEDS}
    rows[feeds.CARDS] += [
        row(feeds.CARDS, bandeira="Amex"),
        row(feeds.CARDS, id_conta="unknown"),
    ]
    report_df = backfill.summarize_data_quality(
        {feed: create_bronze_df(spark, feed, rows[feed]) for feed in rows}
    )
    counts = {report_row[0]: report_row[2:] for report_row in report_df.collect()}
    assert counts["cartoes"] == (3, 1, 1, 1)
    assert counts["transacoes_cartao"] == (1, 1, 0, 0)
    assert counts["transacoes_pix"] == (1, 1, 0, 1)


def test_backfill_generates_valid_data_scaled_to_source_customer_count(
    spark, awkward_export
):
    count_sql = "SELECT count(DISTINCT id_cliente) FROM clientes"
    [(n,)] = SqlOracle(awkward_export).connection.sql(count_sql).fetchall()
    row_counts = [
        ("cartoes", None, 7 * n // 5),
        ("clientes", None, n),
        ("contas", None, 6 * n // 5),
    ]
    for feed, rows_per_day in (
        ("transacoes_cartao", 4 * n // 5),
        ("transacoes_pix", 3 * n // 5),
    ):
        row_counts += [(feed, date(2024, 3, day), rows_per_day) for day in range(2, 32)]
    expected = [(feed, day, count, count, 0, 0) for feed, day, count in row_counts]
    assert collect_sorted_rows(queries.gen_backfill(spark, awkward_export)) == expected
    assert queries.gen_clientes(spark, awkward_export).count() == n


@pytest.mark.parametrize(
    ("query", "parents", "columns", "ratio"),
    [
        (queries.gen_contas, "silver_clientes", ["id_cliente"], "6/5"),
        (queries.gen_cartoes, "silver_contas", ["id_conta"], "7/6"),
        (queries.gen_transacoes_pix, "silver_contas", TRANSFER_ACCOUNT_COLUMNS, "1/2"),
        (queries.gen_transacoes_cartao, "silver_cartoes", ["id_cartao"], "4/7"),
    ],
)
def test_foreign_keys_reference_existing_active_parents(
    spark, awkward_export, query, parents, columns, ratio
):
    parent_rows = (
        SqlOracle(awkward_export).relation(parents).to_arrow_table().to_pylist()
    )
    active_ids = {
        next(iter(p.values()))
        for p in parent_rows
        if p.get("status", 1) == labels.STATUS_ACTIVE
    }
    child_rows = query(spark, awkward_export).select(columns).collect()
    assert len(child_rows) == int(len(parent_rows) * Fraction(ratio))
    assert {parent_id for child in child_rows for parent_id in child} <= active_ids
