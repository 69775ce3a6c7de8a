"""Tests that external readers can query bronze and gold as plain Parquet or through the catalog."""

from datetime import datetime
from itertools import count

from lastro.model import feeds, star, tables
from lastro.plans import catalog, compaction, ingest, merge, publish
from lastro.sources import files
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import (
    write_landing_file,
    load,
    local,
    list_file_names,
    read_raw_parquet_rows,
    record,
    row,
)
from tests.stops import stopped_at, inject_failure_after_call

FEED = feeds.TRANSFERS


def make_transfer(transaction_id, day):
    return row(FEED, id_transacao=transaction_id, at=datetime(2024, 1, day))


def assert_gold_folders_match_tables(lake):
    for table, stored in lake.published_gold().items():
        assert_same_rows(
            read_raw_parquet_rows(lake.gold_folder(table), table.columns),
            collect_sorted_rows(stored.rows()),
        )


def assert_bronze_folder_row_count(lake, n_rows):
    bronze = lake.bronze(FEED)
    assert_same_rows(
        read_raw_parquet_rows(bronze.public, FEED.bronze_columns),
        collect_sorted_rows(bronze.rows()),
    )
    assert lake.spark.read.parquet(bronze.public).count() == n_rows


def test_gold_folders_match_tables_across_refreshes_and_rebuilds(lake):
    for feed in (feeds.CUSTOMERS, feeds.ACCOUNTS):
        load(lake, feed, row(feed))
    load(lake, FEED, make_transfer("a", 1), make_transfer("b", 2))
    merge.merge_pending_loads(lake)
    for rebuild in (False, True, True):
        publish.refresh_gold(lake, rebuild)
        assert_gold_folders_match_tables(lake)
    unchanged_partition = f"{lake.gold_folder(star.FACTS)}/data=2024-01-01"
    files_before = list_file_names(unchanged_partition)

    load(lake, FEED, make_transfer("c", 2), make_transfer("d", 5))
    merge.merge_pending_loads(lake)
    with stopped_at("gold/integrity_report"):
        publish.refresh_gold(lake)
    assert_gold_folders_match_tables(lake)
    for call_number in count(1):
        interrupted = inject_failure_after_call(
            call_number, files, "exchange", lambda: publish.refresh_gold(lake)
        )
        facts = read_raw_parquet_rows(lake.gold_folder(star.FACTS), ["id_transacao"])
        visible_ids = "".join(sorted(key for (key,) in facts))
        assert visible_ids in ("abc", "abcd")
        if not interrupted:
            break
    assert_gold_folders_match_tables(lake)
    assert list_file_names(unchanged_partition) == files_before


def test_exchange_falls_back_to_moves_without_atomic_swap(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_exchange_at_once", lambda *_: False)
    for name in "ab":
        files.create_atomically(str(tmp_path / name / name), b"")
    files.exchange(str(tmp_path / "a"), str(tmp_path / "b"))
    assert [list_file_names(str(tmp_path / name)) for name in "ab"] == [["b"], ["a"]]


def test_catalog_sync_never_exposes_missing_or_duplicate_partitions(
    spark, lake, monkeypatch
):
    def sync_catalog():
        catalog.sync_silver_table(lake, tables.TRANSACTIONS)
        catalog.create_gold_tables(lake)

    for ids in ("ab", "cd"):
        load(lake, FEED, make_transfer(ids[0], 1), make_transfer(ids[1], 2))
        merge.merge_pending_loads(lake)
    catalog.create_silver_tables(lake)
    publish.refresh_gold(lake)
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "create_gold_tables", lambda _: None)
        compaction.compact(lake.silver(tables.TRANSACTIONS))
        publish.refresh_gold(lake, rebuild=True)

    def run_sql_and_check(statement):
        result = original_sql(statement)
        for table in (tables.TRANSACTIONS, star.FACTS):
            visible_df = spark.table(f"{lake.database}.{table.name}").select(
                "id_transacao"
            )
            assert collect_sorted_rows(visible_df) == [
                (key,) for key in "abcd"
            ], statement
        return result

    original_sql = spark.sql
    monkeypatch.setattr(spark, "sql", run_sql_and_check)
    sync_catalog()
    paths_df = spark.table(f"{lake.database}.fct_transacoes").selectExpr(
        "input_file_name()"
    )
    assert {path for (path,) in paths_df.collect()} == set(
        lake.gold(star.FACTS).rows().inputFiles()
    )


def test_bronze_is_partitioned_by_load_date_and_readable_after_interrupted_compaction(
    lake,
):
    for i, day in enumerate((1, 2, 2, 2)):
        write_landing_file(lake, FEED, f"{i}.json", [record(FEED, id_transacao=str(i))])
        ingest.ingest(lake, FEED, datetime(2024, 4, day, i))
    bronze = lake.bronze(FEED)
    first_day_files = list_file_names(f"{bronze.public}/date=2024-04-01")
    assert read_raw_parquet_rows(
        f"{bronze.public}/date=2024-04-01", ["id_transacao"]
    ) == [("0",)]
    assert_bronze_folder_row_count(lake, 4)

    assert inject_failure_after_call(
        2, files, "move", lambda: compaction.compact(bronze)
    )
    assert_bronze_folder_row_count(lake, 4)
    assert (
        len([path for path in local(bronze.public).rglob("*") if path.is_file()]) == 2
    )
    assert list_file_names(f"{bronze.public}/date=2024-04-01") == first_day_files
    assert bronze.rows().count() == 4
