"""Boundary tests for the report and fraud rules, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from lastro.fraud import queries as fraud
from lastro.model import feeds
from lastro.reports import queries as reports
from tests.compare import collect_sorted_rows
from tests.records import row, write_export

# The cases cross an hour boundary, where rules split a card's or account's rows into time buckets.
START = datetime(2024, 1, 10, 11, 59)
TICK = timedelta(microseconds=1)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, rows_by_feed, *columns):
        return collect_sorted_rows(
            query(spark, write_export(tmp_path, rows_by_feed)).select(*columns)
        )

    return run_query


def make_purchase(transaction_id, card_id, offset, **overrides):
    return row(
        feeds.PURCHASES,
        id_transacao=transaction_id,
        id_cartao=card_id,
        at=START + offset,
        **overrides,
    )


def make_transfer(transaction_id, payer, payee, offset, amount=100.0, **overrides):
    parties = {"id_conta_origem": payer, "id_conta_destino": payee}
    overrides |= {"id_transacao": transaction_id, "at": START + offset, "valor": amount}
    return row(feeds.TRANSFERS, **parties, **overrides)


def test_velocity_alert_includes_fifth_attempt_at_exactly_ten_minutes(result):
    window = timedelta(seconds=600)
    attempts = [
        make_purchase(
            f"{card_id}{n}",
            card_id,
            offset,
            status="recusada" if n == 1 else "aprovada",
        )
        for card_id, last_offset in (("in", window), ("out", window + TICK))
        for n, offset in enumerate(
            [*(timedelta(seconds=s) for s in (0, 1, 2, 3)), last_offset]
        )
    ]
    columns = ("id_transacao", "n_attempts", "n_declined", "valor_total")
    actual = result(fraud.card_velocity_alerts, {feeds.PURCHASES: attempts}, *columns)
    assert actual == [("in4", 5, 1, 500)]


def test_duplicate_charge_requires_same_amount_within_two_minutes(result):
    window = timedelta(seconds=120)
    charges = [
        make_purchase(f"first {card_id}", card_id, timedelta()) for card_id in "abc"
    ]
    charges += [
        make_purchase("in time", "a", window),
        make_purchase("too late", "b", window + TICK),
        make_purchase("a cent more", "c", TICK, valor_total=100.01),
    ]
    columns = ("id_transacao", "previous_id", "gap_micros")
    actual = result(fraud.duplicate_charges, {feeds.PURCHASES: charges}, *columns)
    assert actual == [("in time", "first a", 120_000_000)]


def test_pass_through_requires_at_least_ninety_percent_within_one_hour(result):
    hour = timedelta(seconds=3600)
    outgoing = {
        "edge": (hour, 90.0),
        "all": (TICK, 100.0),
        "too late": (hour + TICK, 90.0),
        "too little": (hour, 89.99),
        "too much": (hour, 100.01),
        "same instant": (timedelta(), 95.0),
    }
    transfers = [
        make_transfer(f"to {name}", "payer", name, timedelta()) for name in outgoing
    ]
    transfers += [
        make_transfer(name, name, "payee", *args) for name, args in outgoing.items()
    ]
    actual = result(fraud.pix_pass_through, {feeds.TRANSFERS: transfers}, "id_conta")
    assert actual == [("all",), ("edge",)]


def test_account_becomes_dormant_at_exactly_thirty_idle_days(result):
    account_ids = ("today", "29 days", "30 days", "declined", "never")
    rows_by_feed = {
        feeds.ACCOUNTS: [
            row(feeds.ACCOUNTS, id_conta=account_id) for account_id in account_ids
        ],
        feeds.TRANSFERS: [
            make_transfer("a", "today", "other", timedelta(days=30)),
            make_transfer("b", "other", "29 days", timedelta(days=1)),
            make_transfer("c", "30 days", "other", timedelta()),
            make_transfer(
                "d", "declined", "other", timedelta(days=30), status="recusada"
            ),
        ],
    }
    assert result(
        reports.dormant_accounts, rows_by_feed, "id_conta", "last_activity", "idle_days"
    ) == [
        ("30 days", date(2024, 1, 10), 30),
        ("declined", None, None),
        ("never", None, None),
    ]


def test_amount_is_an_outlier_only_beyond_three_interquartile_ranges(result):
    # Q1 is 10 and Q3 is 20, so the upper fence (Q3 + 3 * IQR) is 50.
    baseline = [10.0] * 4 + [20.0] * 5
    amounts_by_card = {
        "on": [*baseline, 50.0],
        "over": [*baseline, 50.01],
        "few": [*baseline[1:], 9000.0],
    }
    purchases = [
        make_purchase(f"{card_id}{n}", card_id, timedelta(days=n), valor_total=amount)
        for card_id, amounts in amounts_by_card.items()
        for n, amount in enumerate(amounts)
    ]
    columns = ("id_transacao", "q1", "q3")
    assert result(
        fraud.card_amount_outliers, {feeds.PURCHASES: purchases}, *columns
    ) == [("over9", 10, 20)]
