"""Tests that the initial transactions load sorts a bounded number of rows per task."""

import re

import pytest
from pyspark.sql import functions as F

from lastro.model import feeds, tables
from lastro.operators import versions
from lastro.plans import merge
from tests.records import load, row
from tests.writes import written_plans


@pytest.fixture
def deliveries(spark):
    """Return rows skewed toward one date, with a fifth of the keys duplicated, some across dates."""
    day_expr = "DATE'2024-01-01' + int(if(id % 3 = 0, id % 7, 0)) AS day"
    return spark.range(12_000).selectExpr(
        "nullif(id % 10000, 5) AS key", "id % 11 AS at", day_expr
    )


@pytest.mark.parametrize(("rows", "keys"), [(500, 10_000), (500, 0), (1, 10_000)])
def test_date_clustered_deduplication_keeps_first_row_per_key(
    deliveries, monkeypatch, rows, keys
):
    monkeypatch.setattr(versions, "MAX_ROWS_PER_TASK", rows)
    monkeypatch.setattr(versions, "MAX_WANDERING_KEYS", keys)
    actual = versions.first_rows_gathered(deliveries, "key", ["at"], "day").collect()
    expected = versions.deduplicate_by_key(
        deliveries, ["key"], ["at"], "first"
    ).collect()
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_skewed_date_is_split_across_tasks(deliveries, monkeypatch):
    monkeypatch.setattr(versions, "MAX_ROWS_PER_TASK", 500)
    deduplicated_df = versions.first_rows_gathered(deliveries, "key", ["at"], "day")
    partition_stats_df = deduplicated_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.collect_set("day")
    )
    _, row_counts, date_sets = zip(*partition_stats_df.collect())
    assert max(row_counts) < 600 and sum(map(len, date_sets)) <= 12_000 / 500 + 7


def test_initial_load_shuffles_full_rows_once(lake):
    load(lake, feeds.TRANSFERS, row(feeds.TRANSFERS))
    with written_plans() as plans:
        merge.update_table(lake, tables.TRANSACTIONS)
    (plan,) = plans("/silver/")
    plan_before_broadcast, _, _ = plan.partition("BroadcastExchange")
    assert len(re.findall(r"\bExchange", plan_before_broadcast)) == 1
