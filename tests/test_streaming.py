"""Tests for streaming jobs, covering restarts, replayed batches and late-arriving data."""

from datetime import datetime, timedelta

import pytest

from lastro.model import feeds, labels, tables
from lastro.plans import compaction, ingest, merge
from lastro.streaming import jobs, views
from lastro.streaming import queries as rehearsals
from lastro.streaming.views.refunds import REFUND_WINDOW
from tests.compare import SqlOracle, collect_sorted_rows
from tests.records import (
    write_landing_file,
    load,
    list_file_names,
    record,
    row,
    write_export,
)
from tests.stops import stopped_at

NOON = datetime(2024, 1, 10, 12)


def merge_transactions(lake, *live_views):
    jobs.await_streams(
        [
            jobs.start_silver_merge(
                lake, tables.TRANSACTIONS, every=None, views=live_views
            )
        ]
    )


def test_streaming_ingests_each_valid_record_into_bronze_once(spark, awkward_export):
    bronze_df = rehearsals.stream_landing_to_bronze(spark, awkward_export)
    ingestion_times = (
        bronze_df.select("filename", "timestamp_ingestao_bronze").distinct().collect()
    )
    assert len(ingestion_times) == len(dict(ingestion_times)) and all(
        ts for _, ts in ingestion_times
    )
    SqlOracle(awkward_export).check(
        bronze_df.drop("timestamp_ingestao_bronze"),
        "landed_transacoes_cartao",
        "SELECT * EXCLUDE (timestamp_ingestao_bronze) FROM result",
    )


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_ingestion_processes_each_file_exactly_once(lake, committed):
    feed = feeds.CARDS

    def run_ingestion():
        jobs.await_streams([jobs.start_ingestion(lake, feed, every=None, max_files=1)])

    for name in "ab":
        write_landing_file(lake, feed, f"{name}.json", [record(feed, id_cartao=name)])
    with stopped_at("bronze/cartoes", committed):
        run_ingestion()
    write_landing_file(lake, feed, "c.json", [record(feed, id_cartao="c")])
    write_landing_file(lake, feed, "cut.json", "[{")
    run_ingestion()
    assert collect_sorted_rows(lake.bronze(feed).rows().select("id_cartao")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert list_file_names(lake.archive(feed)) == ["a.json", "b.json", "c.json"]
    assert list_file_names(lake.corrupt_files(feed)) == ["cut.json"]
    assert list_file_names(lake.landing(feed)) == []


def test_drain_landing_ingests_reused_and_hidden_file_names(lake):
    feed = feeds.CARDS
    for name in ("daily.json", "daily.json", "_hidden.json"):
        write_landing_file(lake, feed, name, [record(feed)])
        jobs.drain_landing(lake, [feed])
    assert lake.bronze(feed).rows().count() == 3
    assert list_file_names(lake.landing(feed)) == []


def test_running_stream_picks_up_files_as_they_arrive(lake):
    feed = feeds.ACCOUNTS
    stream = jobs.start_ingestion(lake, feed, every="100 milliseconds")
    try:
        for name in ("a", "a", "_late", "pix2024-03-25T10:00:00", "odd [*] {name}"):
            temp_path = write_landing_file(
                lake, feed, f"{name}.json.tmp", [record(feed)]
            )
            temp_path.rename(temp_path.with_suffix(""))
            stream.processAllAvailable()
            # The first call may return after a trigger that listed files before this one arrived.
            stream.processAllAvailable()
            assert list_file_names(lake.landing(feed)) == []
    finally:
        stream.stop()
    assert lake.bronze(feed).rows().count() == 5


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "table", ["silver/transacoes_cred_debt_pix", "views/daily_summary"]
)
def test_batch_replay_is_idempotent(lake, table, committed):
    feed = feeds.TRANSFERS
    load(lake, feed, row(feed), row(feed, valor=None))
    with stopped_at(table, committed):
        merge_transactions(lake, views.DAILY_SUMMARY)
    merge_transactions(lake, views.DAILY_SUMMARY)
    assert lake.silver_rows(tables.TRANSACTIONS).count() == 1
    assert lake.rejects(feed).rows().count() == 1
    assert collect_sorted_rows(views.DAILY_SUMMARY.rows(lake)) == [
        (NOON.date(), "pix", 1, 25)
    ]


def test_late_rows_merge_sessions_and_complete_refund_pairs(lake):
    def make_purchase(offset_minutes):
        event_time = NOON + timedelta(minutes=offset_minutes)
        return row(feeds.PURCHASES, id_transacao=f"CARD{offset_minutes}", at=event_time)

    refund_fields = {
        "id_conta_origem": "CONTA0000002",
        "id_conta_destino": "CONTA0000001",
    }
    refund_fields |= {
        "descricao": labels.REFUND_DESCRIPTION,
        "at": NOON + REFUND_WINDOW,
    }
    refund = row(feeds.TRANSFERS, id_transacao="back", **refund_fields)
    live_views = (views.SESSIONS, views.REFUND_PAIRS)

    load(
        lake,
        feeds.PURCHASES,
        make_purchase(0),
        make_purchase(60),
        make_purchase(60 * 24 * 40),
    )
    load(lake, feeds.TRANSFERS, refund)
    merge_transactions(lake, *live_views)
    assert views.SESSIONS.rows(lake).count() == 3
    assert views.REFUND_PAIRS.rows(lake).isEmpty()

    load(lake, feeds.PURCHASES, make_purchase(30), make_purchase(60))
    load(lake, feeds.TRANSFERS, row(feeds.TRANSFERS, id_transacao="paid", at=NOON))
    merge_transactions(lake, *live_views)
    merged_session, _ = collect_sorted_rows(views.SESSIONS.rows(lake))
    assert merged_session == ("CARD0000001", NOON, NOON + timedelta(hours=1), 3, 300)
    assert collect_sorted_rows(views.REFUND_PAIRS.rows(lake)) == [
        ("back", "paid", 25, 168 * 3600 * 10**6)
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_silver_merges_interrupted_load_only_if_committed_to_bronze(lake, committed):
    feed = feeds.TRANSFERS
    load(lake, feed, row(feed, id_transacao="finished"))
    with stopped_at("bronze/transacoes_pix", committed):
        load(lake, feed, row(feed, id_transacao="stopped"))
    merge_transactions(lake)
    silver_rows = collect_sorted_rows(
        lake.silver_rows(tables.TRANSACTIONS).select("id_transacao")
    )
    assert silver_rows == [("finished",), ("stopped",)][: 1 + committed]


def test_streaming_and_batch_merges_can_alternate_on_imported_history(lake, tmp_path):
    feed = feeds.TRANSFERS
    history = {feed: [row(feed, status="pendente"), row(feed, valor=None)]}
    ingest.import_history(lake, feed, write_export(tmp_path / "export", history))
    later = datetime(2024, 2, 1)
    load(lake, feed, row(feed, later), row(feed, later, status=None))
    merge_transactions(lake)
    load(lake, feed, row(feed, later, id_transacao="streamed"))
    merge_transactions(lake)
    load(lake, feed, row(feed, later, id_transacao="scheduled"))
    merge.update_table(lake, tables.TRANSACTIONS)
    merge.update_quarantine(lake, feed)
    compaction.compact_lakehouse(lake)
    merge_transactions(lake, views.DAILY_SUMMARY)

    silver_rows = collect_sorted_rows(
        lake.silver_rows(tables.TRANSACTIONS).select("id_transacao", "status")
    )
    assert silver_rows == [("PIX20240110000001", 3), ("scheduled", 1), ("streamed", 1)]
    assert lake.rejects(feed).rows().count() == 2
    assert collect_sorted_rows(views.DAILY_SUMMARY.rows(lake)) == [
        (NOON.date(), "pix", 2, 50)
    ]


def test_purchase_affects_balance_once_its_card_is_loaded(lake):
    def refresh_balances():
        for table in (tables.ACCOUNTS, tables.CARDS, tables.TRANSACTIONS):
            merge.update_table(lake, table)
        return collect_sorted_rows(views.BALANCES.update(lake).rows())

    load(lake, feeds.ACCOUNTS, row(feeds.ACCOUNTS))
    debit = row(feeds.PURCHASES, modalidade=labels.DEBIT, valor_total=30.0, at=NOON)
    load(lake, feeds.PURCHASES, debit)
    assert refresh_balances() == [("CONTA0000001", 100, 0, None)]
    load(lake, feeds.CARDS, row(feeds.CARDS))
    assert refresh_balances() == [("CONTA0000001", 70, 1, NOON)]


def test_late_purchase_rewrites_only_affected_session_partitions(lake):
    def update_sessions(*event_times):
        feed = feeds.PURCHASES
        load(
            lake, feed, *(row(feed, id_transacao=str(ts), at=ts) for ts in event_times)
        )
        merge.update_table(lake, tables.TRANSACTIONS)
        return views.SESSIONS.update(lake)

    long_session_times = [
        NOON + timedelta(days=30, minutes=30 * step) for step in range(145)
    ]
    before = update_sessions(
        *(NOON + timedelta(days=days) for days in range(20)), *long_session_times
    )
    after = update_sessions(NOON + timedelta(minutes=5), datetime(1999, 1, 1))
    assert len(set(before.folders) - set(after.folders)) == 1
    assert after.rows().count() == 22
    longest_df = (
        update_sessions(long_session_times[0] - timedelta(minutes=30))
        .rows()
        .where("n_transacoes > 2")
    )
    assert collect_sorted_rows(longest_df.select("n_transacoes", "session_end")) == [
        (146, long_session_times[-1])
    ]


def test_purchase_or_card_reassignment_rewrites_only_affected_balance_partitions(lake):
    def refresh_balances():
        merge.merge_pending_loads(lake)
        return views.BALANCES.update(lake)

    load(
        lake,
        feeds.ACCOUNTS,
        *(row(feeds.ACCOUNTS, id_conta=f"c{n}") for n in range(100)),
    )
    load(lake, feeds.CARDS, row(feeds.CARDS, id_conta="c1"))
    before = refresh_balances()
    load(lake, feeds.PURCHASES, row(feeds.PURCHASES, modalidade=labels.DEBIT))
    assert len(refresh_balances().changed_partitions(before)) == 1
    load(lake, feeds.CARDS, row(feeds.CARDS, datetime(2024, 2, 1), id_conta="c2"))
    after = refresh_balances()
    assert len(after.changed_partitions(before)) <= 2 and after.rows().count() == 100
    assert [
        account[:2] for account in after.rows().where("balance <> 100").collect()
    ] == [("c2", 0)]
