"""Tests for behavior that matters at scale: scan pruning, skew handling and task retries."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lastro import registry
from lastro.bank import ExportedBank
from lastro.layers import silver
from lastro.model import feeds, tables
from lastro.operators import joins, pagerank
from lastro.operators.frequent import frequent_items
from lastro.operators.versions import deduplicate_by_key
from lastro.plans import merge
from lastro.runtime import apply_default_config
from lastro.sources import buckets, landing
from tests.compare import collect_sorted_rows
from tests.records import create_bronze_df, load, row, write_export

N_ROWS = 600_000


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_handles_skew_when_table_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    # Scale Spark's size thresholds down to match the test data.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    apply_default_config(session)
    lookup_df = create_skewed_df(session).groupBy("key").agg(F.max("id").alias("value"))
    joined_df = joins.lookup_join(create_skewed_df(session), lookup_df, "key")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count(F.expr("id + value"))
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == N_ROWS and max(sizes) < N_ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", [0, 10**9], ids=["salted", "broadcast"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, monkeypatch, limit, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = create_skewed_df(session).withColumn(
        "key", F.expr("if(id % 4 = 0, NULL, key)")
    )
    lookup_df = session.range(0, N_ROWS, 5).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.skew_aware_join(df, lookup_df, "key", "id", how)

    checksum_aggs = (F.count("*"), F.bit_xor(F.xxhash64("id", "key", "value")))
    assert (
        joined_df.agg(*checksum_aggs).first()
        == df.join(lookup_df, "key", how).agg(*checksum_aggs).first()
    )
    sizes = [
        n
        for _, n, _ in joined_df.groupBy(F.spark_partition_id())
        .agg(*checksum_aggs)
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 10


def get_max_partition_share(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def wide(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_pagerank_distributes_hot_source_edges_across_partitions(wide):
    edges_df = create_skewed_df(wide).selectExpr(
        "key AS src", "id AS dst", "1 AS weight"
    )
    assert (
        get_max_partition_share(
            pagerank.prepare_transition_edges(
                edges_df, joins.find_hot_keys(edges_df, ["src"]), N_ROWS
            )
        )
        < 0.1
    )


def test_tiled_join_matches_plain_join_and_balances_partitions(wide):
    left_df, right_df = (
        create_skewed_df(wide).where("id < 9000").toDF(name, "key") for name in "ab"
    )
    joined_df = joins.tiled_join(left_df, right_df.where("b % 7 > 0"), "key")
    checksum_aggs = (F.count("*"), F.bit_xor(F.xxhash64("key", "a", "b")))
    expected_df = left_df.join(right_df.where("b % 7 > 0"), "key")
    assert (
        joined_df.agg(*checksum_aggs).first() == expected_df.agg(*checksum_aggs).first()
    )
    assert get_max_partition_share(joined_df) < 0.1


def test_deduplication_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(deduplicate_by_key(create_skewed_df(spark), ["key"], ["id"], "last"))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_projected_deduplication_breaks_ties_on_unselected_columns(spark, tmp_path):
    feed = feeds.TRANSFERS
    tied_rows = [
        row(feed, descricao="a", valor=9.0),
        row(feed, descricao="b", valor=1.0),
    ]
    tied_rows += [
        row(feed, file=f, id_transacao="x", valor=v)
        for f, v in (("a", 7.0), ("b", 2.0))
    ]
    duplicate_rows = [row(feed, id_transacao="y")] * 2
    bank = ExportedBank(
        spark, write_export(tmp_path, {feed: tied_rows + duplicate_rows})
    )
    assert collect_sorted_rows(bank.payments("valor")) == [(7,), (9,), (25,)]


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = create_skewed_df(spark).selectExpr(
        "'all' AS source", "string(if(id % 100 = 1, 1, key)) AS item"
    )
    frequent_rows = collect_sorted_rows(
        frequent_items(items_df, "source", "item", min_share=0.005, max_error=0.0005)
    )
    estimates = {item: n for _, item, n, _ in frequent_rows}
    assert estimates == pytest.approx({"0": 198_000, "1": 6_000}, abs=0.0005 * N_ROWS)


def test_report_on_stored_silver_prunes_columns_and_pushes_down_filters(
    spark, lake, plan_of
):
    load(lake, feeds.TRANSFERS, row(feeds.TRANSFERS))
    merge.update_table(lake, tables.TRANSACTIONS)
    plan = plan_of(registry.get_all_queries()["gold_daily_summary"](spark, lake.root))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "id_cartao",
        "valor_total_transacao",
        "status",
    ]
    assert "EqualTo(status,1)" in plan and len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_merge_skips_existing_keys_regardless_of_batch_size(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", limit)
    table = tables.TRANSACTIONS
    for suffixes in ("ace", "bcd", ""):
        rows = {
            f: [row(f, id_transacao=f.id_prefix + suffix) for suffix in suffixes]
            for f in table.feeds
        }
        bronze_dfs = {feed: create_bronze_df(spark, feed, rows[feed]) for feed in rows}
        merge.merge(lake.silver(table), table, silver.versions(table, bronze_dfs))
    stored_ids = collect_sorted_rows(lake.silver_rows(table).select("id_transacao"))
    assert stored_ids == [
        (prefix + suffix,) for prefix in ("CARD", "PIX") for suffix in "abcde"
    ]


def test_merge_with_late_row_scans_only_partitions_referenced_by_batch(spark, lake):
    feed, table = feeds.TRANSFERS, tables.TRANSACTIONS
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(41)]
    mismatched_date_row = row(feed, id_transacao="PIX20240101000002", at=days[7])
    load(
        lake,
        feed,
        mismatched_date_row,
        *(row(feed, id_transacao=f"PIX{d:%Y%m%d}000001", at=d) for d in days),
    )
    batch = [
        ("PIX20240101000001",),
        ("PIX20240101000002",),
        ("PIX20240210000009",),
        ("odd",),
    ]
    keys_df = spark.createDataFrame(batch, [table.key])
    stored = merge.update_table(lake, table)
    existing_df = merge.find_existing_keys(
        stored, keys_df, [days[0].date(), days[40].date()], len(batch)
    )
    assert collect_sorted_rows(existing_df) == batch[:2]
    scanned_dates = {
        re.search("data_processamento=(.*)/", path)[1]
        for path in existing_df.inputFiles()
    }
    assert scanned_dates == {"2024-01-01", "2024-01-08", "2024-02-10"}


def test_small_upsert_rewrites_one_bucket_and_full_buckets_are_split(lake, monkeypatch):
    feed, table = feeds.CARDS, tables.CARDS

    def upsert(day, card_ids):
        load(
            lake,
            feed,
            *(row(feed, datetime(2024, 1, day), id_cartao=str(n)) for n in card_ids),
        )
        return merge.update_table(lake, table)

    before = upsert(1, range(300))
    assert len(upsert(2, [5]).changed_partitions(before)) == 1
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "MAX_BUCKET_BYTES", 3_000)
        assert len(upsert(3, [6]).folders) > len(before.folders)
    load_days_df = (
        upsert(4, [5]).rows().selectExpr("id_cartao", "day(timestamp_ingestao)")
    )
    assert dict(load_days_df.collect()) == {
        str(n): {5: 4, 6: 3}.get(n, 1) for n in range(300)
    }
    assert lake.silver_rows(table).count() == 300


def test_retried_tasks_write_each_record_exactly_once(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, as the test pretends")

    feed = feeds.ACCOUNTS
    column_exprs = (
        f"CAST(id AS {data_type}) AS {name}" for name, data_type in feed.columns.items()
    )
    records_df = spark.range(60_000, numPartitions=2).selectExpr(*column_exprs)
    landing.write_records(
        records_df.mapInArrow(fail_first_attempt, records_df.schema),
        lake.landing_root,
        feed,
    )
    written_df = landing.read_records(spark, lake.landing(feed), feed)
    assert written_df.selectExpr("count(*)", "count(DISTINCT id_conta)").first() == (
        60_000,
        60_000,
    )
