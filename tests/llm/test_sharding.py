"""Tests for sharding: size balance, sort order and lossless round trips."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lastro.llm import sharding
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_prose,
)


@pytest.fixture
def documents(spark, chance):
    """Return a skewed corpus in which a third of the rows share the same text."""
    random_texts = [generate_prose(chance, chance.randrange(20)) for _ in range(4_000)]
    return create_documents_df(
        spark,
        assign_random_ids(
            [None, "", *random_texts, *[generate_prose(chance, 10)] * 2_000]
        ),
    )


@pytest.mark.parametrize("key", [sharding.shuffled_order, sharding.copies_together])
def test_shards_have_balanced_sizes_and_contiguous_slots(documents, key):
    rows = sharding.assign_shards(documents, 7, key(), tolerance=0.005).collect()
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    target_size = sum(row.size for row in rows) / 7
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            target_size, rel=0.01
        )


def test_shards_and_slots_follow_sort_key_with_single_shuffle(documents, plan_of):
    sharded_df = sharding.assign_shards(documents, 3, F.col("doc_id") + 1_000)
    ids = [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]
    assert ids == sorted(row.doc_id for row in documents.collect())
    assert re.findall("Exchange|Python|Arrow|Pandas", plan_of(sharded_df)) == [
        "Exchange"
    ]


def test_shard_assignment_is_independent_of_partitioning(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents"))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "29")
    repartitioned_df = other_session.read.parquet(
        str(tmp_path / "documents")
    ).repartition(5)
    expected, actual = (
        collect_sorted_rows(sharding.assign_shards(df, 4))
        for df in (documents, repartitioned_df)
    )
    assert expected == actual


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
    ]
    sharding.write_shards(
        sharding.assign_shards(create_documents_df(spark, rows), 24),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(
        map(tuple, written_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assert written_df.select("shard", "slot").distinct().count() == len(rows)
