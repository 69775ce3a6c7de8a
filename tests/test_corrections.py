"""Tests for quarantine release, rollback and erasure, each interrupted and then retried."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lastro.corrections import erasure, queries, release, rollback
from lastro.model import feeds, star, tables
from lastro.plans import ingest, merge, publish
from lastro.quality.queries import quarantine_triage
from lastro.streaming import views
from tests.compare import collect_sorted_rows
from tests.records import (
    write_landing_file,
    load,
    local,
    read_raw_parquet_rows,
    record,
    row,
    get_table_versions,
)
from tests.stops import stopped_at

FIRST, SECOND, THIRD = (datetime(2024, 3, day) for day in (1, 2, 3))


@pytest.mark.parametrize(
    ("table", "committed"),
    [("quarantine/cartoes", True), ("silver/cartoes_cred_debt", False)],
)
def test_release_merges_recoverable_rows_once_and_keeps_the_rest_quarantined(
    lake, table, committed
):
    def build_card_row(card_id, loaded_at, **overrides):
        return row(feeds.CARDS, loaded_at, id_cartao=card_id, **overrides)

    unrecoverable = build_card_row("lost", SECOND, status="Ativo", bandeira="Amex")
    recoverable = [build_card_row("new", SECOND, data_emissao="31/01/2023")] * 2
    recoverable += [
        build_card_row("later", THIRD, status=" BLOQUEADO"),
        build_card_row("earlier", FIRST, status="Cancelado"),
    ]
    load(
        lake,
        feeds.CARDS,
        build_card_row("later", SECOND),
        build_card_row("earlier", SECOND),
        unrecoverable,
        *recoverable
    )
    resent = row(feeds.TRANSFERS, FIRST, status="PENDENTE")
    load(lake, feeds.TRANSFERS, row(feeds.TRANSFERS, SECOND), resent)
    merge.merge_pending_loads(lake)
    before = {
        silver_table: lake.silver(silver_table)
        for silver_table in (tables.CARDS, tables.TRANSACTIONS)
    }

    with stopped_at(table, committed):
        release.release_quarantined(lake)
    release.release_quarantined(lake)
    outcomes = [
        r[1:]
        for pair in before.items()
        for r in collect_sorted_rows(release.get_release_outcomes(lake, *pair))
    ]
    assert outcomes == [
        ("earlier", 1, "kept", 1, date(2023, 2, 1), SECOND),
        ("later", 1, "updated", 2, date(2023, 2, 1), THIRD),
        ("new", 2, "inserted", 1, date(2023, 1, 31), SECOND),
        ("PIX20240110000001", 1, "kept", 1, date(2024, 1, 10), SECOND),
    ]
    (still_quarantined,) = lake.rejects(feeds.CARDS).rows().collect()
    assert still_quarantined.asDict() == unrecoverable | {
        "bad_columns": "bandeira,status"
    }
    released_row = (
        lake.released(feeds.CARDS).rows().where("id_cartao = 'later'").first()
    )
    assert (released_row.raw.status, released_row.status) == (" BLOQUEADO", "bloqueado")
    versions_before_rerun = get_table_versions(lake)
    release.release_quarantined(lake)
    assert get_table_versions(lake) == versions_before_rerun


def test_released_count_matches_triage_recoverable_count(spark, awkward_export):
    released_df = queries.quarantine_replay(spark, awkward_export).selectExpr(
        "sum(n_released)"
    )
    recoverable_df = quarantine_triage(spark, awkward_export).selectExpr(
        "sum(n_recoverable)"
    )
    assert released_df.first()[0] == recoverable_df.first()[0] > 0


@pytest.mark.parametrize(
    "table", ["withdrawn/transacoes_pix", "rollbacks/transacoes_cred_debt_pix"]
)
def test_rollback_reverts_loads_in_every_layer(lake, table):
    def build_pix_row(transaction_id, loaded_at, day, **overrides):
        return row(
            feeds.TRANSFERS,
            loaded_at,
            id_transacao=transaction_id,
            at=datetime(2024, 1, day),
            **overrides
        )

    load(lake, feeds.CUSTOMERS, row(feeds.CUSTOMERS, SECOND))
    load(
        lake,
        feeds.ACCOUNTS,
        row(feeds.ACCOUNTS, FIRST),
        row(feeds.ACCOUNTS, SECOND, status=None),
    )
    bad_rows = [
        build_pix_row("only", SECOND, 2),
        build_pix_row("PIX20240103000001", SECOND, 3, status="pendente"),
    ]
    bad_rows.append(build_pix_row("invalid", SECOND, 2, valor=None))
    good_rows = [
        build_pix_row("before", FIRST, 1),
        build_pix_row("PIX20240103000001", THIRD, 4),
    ]
    load(lake, feeds.TRANSFERS, *bad_rows, *good_rows)
    merge.merge_pending_loads(lake)
    publish.refresh_gold(lake)
    views.DAILY_SUMMARY.update(lake)

    with stopped_at(table):
        rollback.roll_back(lake, SECOND, THIRD)
    rollback.roll_back(lake, SECOND, THIRD)
    assert [
        outcome[1:]
        for outcome in collect_sorted_rows(rollback.get_rollback_outcomes(lake))
    ] == [
        ("CLI000001", "removed", None, SECOND, None, None),
        ("CONTA0000001", "replaced", None, SECOND, 1, FIRST),
        ("PIX20240103000001", "replaced", 3, SECOND, 1, THIRD),
        ("only", "removed", 1, SECOND, None, None),
    ]
    assert lake.withdrawn(feeds.TRANSFERS).rows().count() == 3
    assert (
        len(
            read_raw_parquet_rows(lake.bronze(feeds.TRANSFERS).public, ["id_transacao"])
        )
        == 2
    )
    assert lake.rejects(feeds.TRANSFERS).rows().isEmpty()
    expected_dates = [(date(2024, 1, 1),), (date(2024, 1, 4),)]
    assert (
        sorted(read_raw_parquet_rows(lake.gold_folder(star.FACTS), ["data"]))
        == expected_dates
    )
    assert (
        collect_sorted_rows(views.DAILY_SUMMARY.update(lake).rows().select("data"))
        == expected_dates
    )
    assert dict(lake.integrity_report().rows().collect())["fact_orphan_cliente"] == 2

    versions_before_rerun = get_table_versions(lake)
    rollback.roll_back(lake, SECOND, THIRD)
    assert get_table_versions(lake) == versions_before_rerun
    load(lake, feeds.TRANSFERS, *good_rows)
    assert merge.update_table(lake, tables.TRANSACTIONS).rows().count() == 2


@pytest.mark.parametrize(
    ("table", "committed"), [("bronze/clientes", True), ("gold/dim_cliente", False)]
)
def test_erased_values_remain_only_in_stale_folders(spark, lake, table, committed):
    # The marker is a synthetic value for this test.
    marker = "to-be-erased"
    customers = feeds.CUSTOMERS
    transfers = feeds.TRANSFERS
    subject_records = [
        record(customers, nome=marker, **overrides)
        for overrides in ({"alias": marker}, {"cep": "?"})
    ]
    subject_records.append(record(customers, nome=marker, data_cadastro="15/01/2023"))
    write_landing_file(
        lake,
        customers,
        "a.json",
        [*subject_records, record(customers, id_cliente="other")],
    )
    inbound_transfer = record(
        transfers, id_conta_destino="CONTA0000001", chave_pix_destino=marker
    )
    write_landing_file(
        lake,
        transfers,
        "a.json",
        [inbound_transfer | {"id_transacao": "in"}, record(transfers)],
    )
    write_landing_file(lake, feeds.ACCOUNTS, "a.json", [record(feeds.ACCOUNTS)])
    ingest.ingest_all(lake, FIRST)
    release.release_quarantined(lake)
    publish.refresh_gold(lake)

    customer_ids_df = spark.createDataFrame(
        [("CLI000001",), ("CLI000001",), (None,)], ["id_cliente"]
    )
    with stopped_at(table, committed):
        erasure.erase(lake, customer_ids_df)
    erasure.erase(lake, customer_ids_df)
    counts = {
        layer: tuple(rest)
        for _, layer, *rest in erasure.build_erasure_report(
            lake, customer_ids_df
        ).collect()
    }
    assert counts == {
        "bronze": (4, 31),
        "quarantine": (1, 10),
        "silver": (2, 11),
        "gold": (1, 6),
    }
    names = read_raw_parquet_rows(
        lake.gold_folder(star.CUSTOMERS), ["id_cliente", "nome_cliente"]
    )
    assert dict(names) == {"CLI000001": None, "other": "Conceição Exemplo"}
    amounts_df = lake.silver_rows(tables.TRANSACTIONS).select("valor_total_transacao")
    assert collect_sorted_rows(amounts_df) == [(25,), (25,)]

    stale_folders = [local(path) for path in erasure.list_stale_folders(lake)]
    current_folders = {
        local(lake_table.path(folder))
        for lake_table in lake.all_tables()
        for folder in lake_table.folders
    }
    assert not any(
        folder.is_relative_to(stale)
        for folder in current_folders
        for stale in stale_folders
    )
    for path in local(lake.root).rglob("*.parquet"):
        if not any(path.is_relative_to(stale) for stale in stale_folders):
            assert marker not in str(pq.ParquetFile(path).read().to_pylist()), path
    versions_before_rerun = get_table_versions(lake)
    erasure.erase(lake, customer_ids_df)
    release.release_quarantined(lake)
    assert get_table_versions(lake) == versions_before_rerun
