"""Tests for landing files, date-partitioned storage and versioned tables."""

import json
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lastro import runtime
from lastro.model import feeds
from lastro.plans import compaction, ingest
from lastro.sources import dated, files, landing
from lastro.sources.table import ConcurrentWriteError, TableLayout, Table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import (
    create_bronze_df,
    write_landing_file,
    local,
    list_file_names,
    record,
    row,
)

UNPARTITIONED_LAYOUT = TableLayout({"id": "bigint"})
PARTITIONED_LAYOUT = TableLayout(
    {"id": "bigint", "parity": "bigint"}, partition_by="parity"
)


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=2).withColumn(
        "parity", F.col("id") % 2
    )


def tomorrow():
    return datetime.now(UTC) + timedelta(days=1)


def ids(table):
    return sorted(value for (value,) in table.rows().select("id").collect())


def test_corrupt_files_are_skipped_without_affecting_valid_files(spark, lake):
    valid_json = json.dumps([record(feeds.ACCOUNTS)])
    # Synthetic, deliberately corrupted file contents.
    corrupt_contents = [
        "",
        " ",
        valid_json[:-5],
        valid_json + "]",
        valid_json + "\n" + valid_json,
        "{}",
        "[1]",
        "[[]]",
        "null",
    ]
    corrupt_contents += [valid_json.replace('"', "'"), b'[{"id_conta": "\xff"}]']
    for i, content in enumerate(corrupt_contents):
        write_landing_file(lake, feeds.ACCOUNTS, f"corrupt{i}.json", content)
    write_landing_file(
        lake, feeds.ACCOUNTS, "sound.json", [record(feeds.ACCOUNTS, status=None)]
    )
    (account,) = landing.read_records(
        spark, lake.landing(feeds.ACCOUNTS), feeds.ACCOUNTS
    ).collect()
    assert account.filename == "data/landing/contas/sound.json"
    assert (account.tipo_conta, account.agencia, account.status) == (
        "poupança",
        "0042",
        None,
    )


def test_invalid_numeric_value_nulls_only_that_field(spark, lake):
    amounts = ["N/D", "R$ 12,50", "12.5", 7, "1d", "", "NaN", "Infinity"]
    write_landing_file(
        lake,
        feeds.TRANSFERS,
        "a.json",
        [record(feeds.TRANSFERS, valor=v) for v in amounts],
    )
    transfers = landing.read_records(
        spark, lake.landing(feeds.TRANSFERS), feeds.TRANSFERS
    ).collect()
    assert [transfer.valor for transfer in transfers] == [
        None,
        None,
        12.5,
        7.0,
        *[None] * 4,
    ]
    assert {transfer.status for transfer in transfers} == {"aprovada"}


def test_schema_inference_renames_colliding_fields_and_puts_rare_fields_in_map(
    spark, lake, tmp_path
):
    feed = feeds.CARDS
    write_landing_file(
        lake,
        feed,
        "a.json",
        [{"filename": "x", "id": 1, "ID": 2, "rare": 3}, {"id": 4}],
    )
    files_df = landing.read_files(spark, lake.landing(feed), feed)
    inferred_df = landing.parse_with_inferred_schema(files_df, max_columns=3)
    inferred_df.write.parquet(str(tmp_path / "inferred"))
    assert inferred_df.first().asDict() == {
        "ID_": 2,
        "filename_": "x",
        "id": 1,
        "other_fields": {"rare": "3"},
        "filename": "data/landing/cartoes/a.json",
    }


def test_missing_and_empty_folders_have_no_records(spark, lake):
    write_landing_file(lake, feeds.CARDS, "unfinished.json.tmp", [record(feeds.CARDS)])
    for feed in (feeds.CARDS, feeds.ACCOUNTS):
        df = landing.read_records(spark, lake.landing(feed), feed)
        assert df.dtypes == [*feed.columns.items(), ("filename", "string")]
        assert df.isEmpty()


def test_readiness_counts_files_regardless_of_content(lake):
    for feed in feeds.ALL_FEEDS[:-1]:
        write_landing_file(lake, feed, "a.json", "" if feed is feeds.CARDS else "[]")
    report = {
        r.entidade: r[1:] for r in ingest.report_landing_readiness(lake).collect()
    }
    assert report["contas"] == (1, 2, True, False)
    assert report["cartoes"] == (1, 0, True, False)
    assert report["transacoes_cartao"] == (0, 0, False, False)


def test_exported_json_arrays_respect_max_records_and_round_trip(spark, lake):
    feed = feeds.TRANSFERS
    texts = ['poupança "😀"\n\r\\', "", " ", None, " \x00"]
    amounts = [0.1 + 0.2, 1e15, -0.0, None, math.inf]
    rows = [
        row(feed, descricao=text, valor=amount) for text in texts for amount in amounts
    ]
    source_df = create_bronze_df(spark, feed, rows).select(*feed.columns)
    for _ in range(2):
        landing.write_records(source_df, lake.landing_root, feed, max_records=2)

    file_contents = [
        path.read_text("utf-8") for path in local(lake.landing(feed)).iterdir()
    ]
    arrays = [json.loads(text) for text in file_contents]
    file_names = list_file_names(lake.landing(feed))
    assert all(
        name.startswith(feed.name) and name.endswith(".json") for name in file_names
    )
    assert {len(array) for array in arrays} <= {1, 2}
    assert all(list(item) == list(feed.columns) for array in arrays for item in array)
    assert any("poupança" in text for text in file_contents)
    actual_df = landing.read_records(
        spark, lake.landing(feed), feed, special_numbers=True
    )
    actual_df = actual_df.drop("filename")
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, source_df.collect() * 2)
    )


def test_landing_write_rejects_path_traversal(spark, lake):
    traversal_df = spark.sql(
        "SELECT '..' entidade, 'a.json' nome_arquivo, '[]' conteudo"
    )
    with pytest.raises(PySparkException, match="outside the landing folder"):
        landing.write_landing_files(traversal_df, lake.landing_root)


@pytest.mark.parametrize("file_format", dated.FORMAT_OPTIONS)
def test_date_partitioned_write_overwrites_only_affected_partitions(
    spark, tmp_path, file_format
):
    columns = {"day": "date", "at": "timestamp_ntz"}
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    microsecond_ts = datetime(2024, 3, 10, 2, 30, 0, 123_456)

    def write(*rows):
        df = spark.createDataFrame(rows, "day date, at timestamp_ntz")
        dated.write_date_partitioned(df, str(tmp_path), "day", file_format)

    write((first_day, microsecond_ts), (second_day, microsecond_ts))
    files_before = list_file_names(f"{tmp_path}/date={first_day}")
    write((second_day, None))
    assert list_file_names(f"{tmp_path}/date={first_day}") == files_before
    stored_df = dated.read_date_partitioned(spark, str(tmp_path), columns, file_format)
    assert collect_sorted_rows(stored_df) == [
        (first_day, microsecond_ts, first_day),
        (second_day, None, second_day),
    ]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table(UNPARTITIONED_LAYOUT, "t").append(
        numbers(spark, 0, 3), {"source": 1}
    )
    failing_df = numbers(spark, 0, 100).where("assert_true(id < 90) IS NULL")
    with pytest.raises(Exception, match="id < 90"):
        table.overwrite(failing_df, {"source": 2})
    reopened = lake.table(UNPARTITIONED_LAYOUT, "t")
    assert (ids(reopened), reopened.marks) == ([0, 1, 2], {"source": 1})


def test_table_supports_self_overwrite_and_time_travel(spark, lake):
    first = lake.table(UNPARTITIONED_LAYOUT, "t").append(numbers(spark, 0, 3))
    second = first.overwrite(first.rows().selectExpr("id + 10 AS id"))
    assert (ids(second), ids(second.at(first.version))) == ([10, 11, 12], [0, 1, 2])
    assert second.retired(tomorrow()) == [
        first.path(folder) for folder in first.folders
    ]


def test_recent_versions_and_uncommitted_writes_are_not_expired(spark, lake):
    first = lake.table(UNPARTITIONED_LAYOUT, "t").overwrite(numbers(spark, 0, 1))
    second = first.overwrite(numbers(spark, 1, 2))
    cutoff = datetime.now(UTC)
    third = second.overwrite(numbers(spark, 2, 3))
    third.stage(numbers(spark, 3, 4))
    assert third.retired(cutoff) == [first.path(*first.folders)]
    assert third.retired(tomorrow()) == [
        table.path(*table.folders) for table in (first, second)
    ]


def test_latest_version_is_found_for_any_version_count(lake):
    for version in range(1, 20):
        assert lake.table(UNPARTITIONED_LAYOUT, "t").mark({}).version == version


@pytest.mark.parametrize(
    ("path", "default", "expected"),
    [
        ("/data/bank/", "file:///", "file:///data/bank"),
        ("/data/bank", "hdfs://cluster:8020", "hdfs://cluster:8020/data/bank"),
        ("s3a://bucket/bank/", "hdfs://cluster:8020", "s3a://bucket/bank"),
    ],
)
def test_path_without_scheme_uses_default_file_system(path, default, expected):
    assert files.qualify_path(path, default) == expected


def test_stale_writer_raises_concurrent_write_error(spark, lake):
    table = lake.table(UNPARTITIONED_LAYOUT, "t")
    table.append(numbers(spark, 0, 1))
    with pytest.raises(ConcurrentWriteError):
        table.append(numbers(spark, 1, 2))
    assert ids(lake.table(UNPARTITIONED_LAYOUT, "t")) == [0]


def test_exactly_one_concurrent_commit_succeeds(lake):
    barrier = threading.Barrier(4)

    def commit(table: Table, writer_id: int) -> int:
        barrier.wait()
        return table.mark({"writer": writer_id}).marks["writer"]

    with ThreadPoolExecutor(4) as pool:
        for _ in range(300):
            table = lake.table(UNPARTITIONED_LAYOUT, "t")
            futures = [pool.submit(commit, table, writer_id) for writer_id in range(4)]
            (winner,) = (
                f
                for f in futures
                if not isinstance(f.exception(), ConcurrentWriteError)
            )
            assert winner.result() == table.latest().marks["writer"]


def test_hadoop_rename_does_not_overwrite_existing_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "EXCLUSIVE_RENAME_SCHEMES", ("file:",))
    for name in "ab":
        (tmp_path / name).write_text(name)
    first, second, target = (files.qualify_path(tmp_path / name) for name in "abc")
    runtime.move_exclusively(spark, first, target)
    with pytest.raises(FileExistsError):
        runtime.move_exclusively(spark, second, target)
    assert (tmp_path / "c").read_text() == "a"


def test_replace_partitions_preserves_files_of_other_partitions(spark, lake):
    table = lake.table(PARTITIONED_LAYOUT, "t").append(numbers(spark, 0, 4))
    replaced = table.replace_partitions([1], numbers(spark, 7, 8))
    assert ids(replaced) == [0, 2, 7]
    assert [folder[-8:] for folder in set(table.folders) & set(replaced.folders)] == [
        "parity=0"
    ]


@pytest.mark.parametrize(
    ("layout", "n_files"), [(UNPARTITIONED_LAYOUT, 1), (PARTITIONED_LAYOUT, 2)]
)
def test_compaction_preserves_rows_and_reduces_file_count(spark, lake, layout, n_files):
    table = lake.table(layout, "t")
    for _ in range(3):
        table = table.append(numbers(spark, 0, 4))
    compacted = compaction.compact(table)
    assert_same_rows(
        collect_sorted_rows(compacted.rows()), collect_sorted_rows(table.rows())
    )
    data_files = compacted.rows().inputFiles()
    assert len(data_files) == n_files
    assert (
        pq.read_metadata(local(data_files[0])).row_group(0).column(0).compression
        == "ZSTD"
    )
    assert compaction.compact(compacted).version == compacted.version


def test_compaction_that_loses_rows_is_not_committed(spark, lake, monkeypatch):
    table = lake.table(UNPARTITIONED_LAYOUT, "t").append(numbers(spark, 0, 4))
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda self, rows: original_stage(self, rows.where("id > 0"))
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(table)
    assert ids(lake.table(UNPARTITIONED_LAYOUT, "t")) == [0, 1, 2, 3]


def test_auto_compaction_triggers_at_append_threshold(spark, lake, monkeypatch):
    monkeypatch.setattr(compaction, "APPENDS_PER_COMPACTION", 3)
    table = lake.table(UNPARTITIONED_LAYOUT, "t")
    for i in range(7):
        table = compaction.compact_if_needed(table.append(numbers(spark, i, i + 1)))
        assert len(table.folders) < 3
    assert ids(table) == list(range(7))


def test_incremental_read_returns_each_append_once_across_compaction(spark, lake):
    source = lake.table(UNPARTITIONED_LAYOUT, "source").append(numbers(spark, 0, 2))
    consumer = lake.table(UNPARTITIONED_LAYOUT, "follower").mark(
        {"seen": source.version}
    )
    source = compaction.compact(source.append(numbers(spark, 2, 4))).append(
        numbers(spark, 4, 5)
    )
    assert collect_sorted_rows(source.scan(consumer.unread(source, "seen"))) == [
        (2,),
        (3,),
        (4,),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    # Clusters set the checkpoint directory at startup; setting it at runtime requires this flag.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = runtime.materialize(numbers(session, 0, 4))
    assert all(
        local(path).is_relative_to(tmp_path) for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 4
