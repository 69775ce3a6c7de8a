"""Tests for the scheduled jobs, focusing on recovery after an interrupted run."""

import json
import os
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from lastro import runtime
from lastro.bank import ExportedBank
from lastro.layers import integrity, silver
from lastro.layers import queries as layers
from lastro.model import feeds, star, tables
from lastro.plans import catalog, ingest, merge, publish, runs
from lastro.plans import queries as rehearsals
from lastro.plans.replay import merge_history
from lastro.sources import landing
from lastro.sources.table import ConcurrentWriteError, partition_of
from tests.compare import SqlOracle, collect_sorted_rows
from tests.records import (
    create_bronze_df,
    write_landing_file,
    write_landing_file_per_feed,
    load,
    local,
    list_file_names,
    record,
    row,
    write_export,
)
from tests.stops import stopped_at

DAY = date(2024, 1, 10)
MONDAY = datetime(2024, 4, 1)
TUESDAY = datetime(2024, 4, 2)


def update_silver(lake):
    for table in tables.ALL:
        merge.update_table(lake, table)


def test_ingest_moves_exactly_the_files_it_read(lake):
    feed = feeds.CARDS
    write_landing_file(lake, feed, "sound.json", [record(feed)] * 2)
    write_landing_file(lake, feed, "no-records.json", "[]")
    write_landing_file(lake, feed, "cut.json", '[{"id_cartao":')
    write_landing_file(lake, feed, "unfinished.json.tmp", [record(feed)])

    assert ingest.ingest_all(lake, MONDAY) == {
        other: 2 * (other is feed) for other in feeds.ALL_FEEDS
    }
    assert list_file_names(lake.archive(feed)) == ["no-records.json", "sound.json"]
    assert list_file_names(lake.corrupt_files(feed)) == ["cut.json"]
    assert list_file_names(lake.landing(feed)) == ["unfinished.json.tmp"]
    assert ingest.ingest(lake, feed, TUESDAY) == 0
    bronze_rows = [r.asDict() for r in lake.bronze(feed).rows().collect()]
    assert bronze_rows == [row(feed, MONDAY, "sound")] * 2


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_ingest_loads_each_file_exactly_once(lake, committed):
    feed = feeds.CARDS
    write_landing_file(lake, feed, "before.json", [record(feed, id_cartao="before")])
    with stopped_at("bronze/cartoes", committed):
        ingest.ingest(lake, feed)
    write_landing_file(
        lake, feed, "meanwhile.json", [record(feed, id_cartao="meanwhile")]
    )
    ingest.ingest(lake, feed)
    assert collect_sorted_rows(lake.bronze(feed).rows().select("id_cartao")) == [
        ("before",),
        ("meanwhile",),
    ]
    assert list_file_names(lake.archive(feed)) == ["before.json", "meanwhile.json"]


def test_concurrent_ingests_cannot_load_the_same_file(spark, lake):
    feed = feeds.CARDS
    write_landing_file(lake, feed, "a.json", [record(feed)])
    table = ingest.recover_bronze_table(lake, feed)
    stale_batch_df = runtime.materialize(
        landing.read_files(spark, lake.landing(feed), feed)
    )
    ingest.ingest(lake, feed)
    with pytest.raises(ConcurrentWriteError):
        ingest.load(lake, feed, table, stale_batch_df)
    assert lake.bronze(feed).rows().count() == 1


def test_file_with_reused_name_is_loaded_and_archived(lake):
    feed = feeds.CARDS
    first_file = write_landing_file(
        lake, feed, "daily.json", [record(feed, id_cartao="first")]
    )
    os.utime(first_file, (MONDAY.timestamp(),) * 2)
    ingest.ingest(lake, feed)
    write_landing_file(lake, feed, "daily.json", [record(feed, id_cartao="second")])
    ingest.ingest(lake, feed)
    assert collect_sorted_rows(lake.bronze(feed).rows().select("id_cartao")) == [
        ("first",),
        ("second",),
    ]
    archived = (
        json.loads(path.read_bytes()) for path in local(lake.archive(feed)).iterdir()
    )
    assert sorted(records[0]["id_cartao"] for records in archived) == [
        "first",
        "second",
    ]


def test_ingest_rescues_values_that_do_not_match_bronze_schema(lake):
    feed = feeds.TRANSFERS
    nested = {"s": ['q"\\', 1.5, None, {"é": "s"}]}
    drifted = record(feed, id_transacao="a", valor="R$ 12,50", extra=nested, Valor=None)
    duplicate_keys_json = '{"valor": "N/D", "valor": 1, "x": 1, "x": "[b]"}'
    valid_json = json.dumps(record(feed, valor="12.5"))
    records = ", ".join(
        [valid_json, json.dumps(drifted), duplicate_keys_json, '{"valor": true}']
    )
    write_landing_file(lake, feed, "a.json", f"[{records}]")
    write_landing_file(lake, feed, "cut.json", json.dumps([drifted])[:-1])
    ingest.ingest(lake, feed, MONDAY)
    rescued = lake.rescued(feed).rows().orderBy("record_number", "field_name").collect()
    assert [(*r[1:6], json.loads(r.json_value), r.text_value) for r in rescued] == [
        (2, "a", "Valor", "unknown_field", "null", None, None),
        (2, "a", "extra", "unknown_field", "object", nested, None),
        (2, "a", "valor", "unparsable", "string", "R$ 12,50", "R$ 12,50"),
        (3, None, "x", "unknown_field", "string", "[b]", "[b]"),
        (4, None, "valor", "unparsable", "boolean", True, None),
    ]
    assert {(r[0], r[-1]) for r in rescued} == {
        ("data/landing/transacoes_pix/a.json", MONDAY)
    }


def test_rescued_values_of_export_match_python_reference(spark, awkward_export):
    schemas = {feed.name: feed.columns for feed in feeds.ALL_FEEDS}
    expected = Counter()
    landed_records = SqlOracle(awkward_export).rows(
        "landed_records", "SELECT entidade, record FROM result"
    )
    for feed_name, record_json in landed_records:
        for field, value in json.loads(record_json).items():
            is_non_numeric_string = isinstance(value, str) and not re.fullmatch(
                r"-?[\d.]+", value
            )
            if field not in schemas[feed_name] or (
                schemas[feed_name][field] != "string" and is_non_numeric_string
            ):
                expected[feed_name, field, json.dumps(value)] += 1
    rescued = rehearsals.bronze_rescued_values(spark, awkward_export).collect()
    actual = (
        (r.entidade, r.field_name, json.dumps(json.loads(r.json_value)))
        for r in rescued
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize("table", ["bronze/cartoes", "rescued/cartoes"])
def test_interrupted_ingest_rescues_each_value_exactly_once(lake, table, committed):
    write_landing_file(lake, feeds.CARDS, "a.json", [record(feeds.CARDS, extra=1)])
    with stopped_at(table, committed):
        ingest.ingest(lake, feeds.CARDS)
    ingest.ingest(lake, feeds.CARDS)
    assert (
        lake.rescued(feeds.CARDS).rows().count()
        == lake.bronze(feeds.CARDS).rows().count()
        == 1
    )


def test_merging_history_twice_does_not_duplicate_quarantined_rows(
    spark, lake, tmp_path
):
    history = {feeds.CARDS: [row(feeds.CARDS, status="perdido")] * 2}
    bank = ExportedBank(spark, write_export(tmp_path / "export", history))
    for _ in range(2):
        merge_history(lake, bank, tables.CARDS)
    assert lake.rejects(feeds.CARDS).rows().count() == 2


def test_upserts_are_order_independent_and_idempotent(spark, lake):
    feed, table = feeds.CARDS, tables.CARDS
    old_rows = [row(feed, MONDAY), row(feed, MONDAY, id_cartao="left out later")]
    new_rows = [
        row(feed, TUESDAY, status="bloqueado"),
        row(feed, TUESDAY, id_cartao="added"),
    ]
    for rows in (new_rows, old_rows, new_rows):
        incoming_df = silver.versions(
            table, {feed: create_bronze_df(spark, feed, rows)}
        )
        merge.merge(lake.silver(table), table, incoming_df)
    silver_rows = collect_sorted_rows(
        lake.silver_rows(table).select("id_cartao", "status")
    )
    assert silver_rows == [("CARD0000001", 2), ("added", 1), ("left out later", 1)]


def test_id_resent_with_different_date_is_not_duplicated(lake):
    feed, table = feeds.TRANSFERS, tables.TRANSACTIONS
    load(lake, feed, row(feed, MONDAY, status="pendente"))
    merge.update_table(lake, table)
    late_row = row(
        feed, TUESDAY, id_transacao="PIX20231201000001", at=datetime(2023, 12, 1)
    )
    load(lake, feed, row(feed, TUESDAY, data_processamento="2024-02-02"), late_row)
    merge.update_table(lake, table)
    silver_rows = collect_sorted_rows(
        lake.silver_rows(table).select("data_processamento", "status")
    )
    assert silver_rows == [(date(2023, 12, 1), 1), (DAY, 3)]


def test_silver_is_not_updated_until_every_feed_has_delivered(lake):
    for feed in feeds.ALL_FEEDS[1:]:
        write_landing_file(lake, feed, "a.json", [record(feed)])
    assert not runs.run_to_silver(lake)
    assert list_file_names(lake.landing(feeds.CARDS)) == ["a.json"]
    assert not runs.run_to_gold(lake)
    assert lake.bronze(feeds.CARDS).rows().count() == 1
    assert lake.silver_rows(tables.CARDS).isEmpty()


def test_run_to_silver_resumes_after_landing_files_are_archived(lake):
    write_landing_file_per_feed(lake)
    write_landing_file(
        lake, feeds.CARDS, "bad.json", [record(feeds.CARDS, bandeira="Amex")]
    )
    with stopped_at("silver/cartoes_cred_debt"):
        runs.run_to_silver(lake, MONDAY)
    assert runs.run_to_silver(lake, TUESDAY)
    assert not runs.run_to_silver(lake, TUESDAY)
    assert collect_sorted_rows(merge.reconcile_row_counts(lake)) == [
        ("cartoes_cred_debt", 2, 1, 0, 1, MONDAY),
        ("clientes_cadastrados", 1, 0, 0, 1, MONDAY),
        ("contas_clientes", 1, 0, 0, 1, MONDAY),
        ("transacoes_cred_debt_pix", 2, 0, 0, 2, MONDAY),
    ]
    (rejected,) = lake.rejects(feeds.CARDS).rows().collect()
    assert (rejected.bandeira, rejected.bad_columns) == ("Amex", "bandeira")


def test_readers_see_previous_gold_until_run_completes(spark, lake):
    def get_published_totals():
        catalog_df = spark.table(f"{lake.database}.fct_transacoes")
        fact_dfs = (catalog_df, lake.published_gold()[star.FACTS].rows())
        return {df.selectExpr("sum(valor)").first()[0] for df in fact_dfs}

    write_landing_file_per_feed(lake)
    runs.run_to_gold(lake, MONDAY)
    write_landing_file(
        lake,
        feeds.TRANSFERS,
        "late.json",
        [record(feeds.TRANSFERS, id_transacao="late")],
    )
    with stopped_at("gold/integrity_report"):
        runs.run_to_gold(lake, TUESDAY)
    assert get_published_totals() == {125}
    runs.run_to_gold(lake, TUESDAY)
    assert get_published_totals() == {150}
    assert lake.integrity_report().rows().where("n_violations > 0").isEmpty()
    assert collect_sorted_rows(layers.gold_daily_summary(spark, lake.root)) == [
        (DAY, "cartao", 1, Decimal(100)),
        (DAY, "pix", 2, Decimal(50)),
    ]


def test_gold_refresh_rewrites_only_stale_partitions_and_matches_full_rebuild(lake):
    def build_pix_row(day, source_account):
        at = datetime(2024, 1, day)
        return row(
            feeds.TRANSFERS,
            id_transacao=f"{day}{source_account}",
            at=at,
            id_conta_origem=source_account,
        )

    def refresh_and_get_facts(rebuild=False):
        update_silver(lake)
        publish.refresh_gold(lake, rebuild)
        return lake.gold(star.FACTS)

    load(
        lake,
        feeds.ACCOUNTS,
        *(row(feeds.ACCOUNTS, id_conta=account_id) for account_id in ("same", "sold")),
    )
    load(
        lake,
        feeds.TRANSFERS,
        build_pix_row(1, "same"),
        build_pix_row(2, "sold"),
        build_pix_row(3, "same"),
    )
    before = refresh_and_get_facts()
    load(
        lake,
        feeds.ACCOUNTS,
        row(feeds.ACCOUNTS, TUESDAY, id_conta="sold", id_cliente="buyer"),
    )
    load(lake, feeds.TRANSFERS, build_pix_row(3, "late"))
    after = refresh_and_get_facts()

    unchanged_folders = set(before.folders) & set(after.folders)
    assert [partition_of(folder) for folder in unchanged_folders] == ["2024-01-01"]
    changes_df = publish.summarize_fact_changes(before, after).drop("valor_total")
    assert collect_sorted_rows(changes_df) == [
        (date(2024, 1, 2), 0, 1, 1),
        (date(2024, 1, 3), 1, 0, 2),
    ]
    assert refresh_and_get_facts().folders == after.folders
    assert collect_sorted_rows(
        refresh_and_get_facts(rebuild=True).rows()
    ) == collect_sorted_rows(after.rows())


def test_integrity_checks_read_only_changed_partitions_and_match_full_check(
    lake, monkeypatch
):
    checked_row_counts = []
    original_findings = integrity.findings

    def spy_on_findings(gold, *args):
        checked_row_counts.append(gold[star.FACTS].count())
        return original_findings(gold, *args)

    def refresh_and_get_report():
        update_silver(lake)
        publish.refresh_gold(lake)
        return dict(lake.integrity_report().rows().collect())

    monkeypatch.setattr(integrity, "findings", spy_on_findings)
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    load(lake, feeds.ACCOUNTS, row(feeds.ACCOUNTS))
    load(
        lake,
        feeds.TRANSFERS,
        *(row(feeds.TRANSFERS, id_transacao=str(at), at=at) for at in days),
    )
    assert (
        refresh_and_get_report()["fact_orphan_cliente"]
        == refresh_and_get_report()["fact_orphan_cliente"]
        == 3
    )
    load(
        lake,
        feeds.TRANSFERS,
        row(feeds.TRANSFERS, at=days[0], id_conta_origem="unknown"),
    )
    assert refresh_and_get_report()["fact_orphan_cliente"] == 3
    load(lake, feeds.CUSTOMERS, row(feeds.CUSTOMERS))
    report = refresh_and_get_report()
    assert checked_row_counts == [3, 2, 0]
    assert (report["fact_orphan_cliente"], report["fact_orphan_conta"]) == (0, 1)
    assert report == dict(publish.validate_gold_folders(lake).collect())


def test_create_table_fails_when_existing_schema_differs(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.sql(f"CREATE TABLE {lake.database}.contas_clientes (other int) USING parquet")
    with pytest.raises(ValueError, match="other columns"):
        catalog.create_silver_tables(lake)


@pytest.fixture(scope="module")
def after_landing(awkward_export, tmp_path_factory):
    """Return a SQL oracle for the edge-case export with its pending landing files added to bronze."""
    base_oracle = SqlOracle(awkward_export)
    landed_relations = {
        feed: base_oracle.relation(f"landed_{feed.name}") for feed in feeds.ALL_FEEDS
    }
    rows_by_feed = {
        feed: relation.to_arrow_table().to_pylist()
        for feed, relation in landed_relations.items()
    }
    return SqlOracle(
        write_export(
            tmp_path_factory.mktemp("landed"), rows_by_feed, on_top_of=awkward_export
        )
    )
