"""Tests that aggregations over all keys of a table process a bounded number of keys per task."""

from pyspark.sql import functions as F

from lastro.layers import integrity
from lastro.model import star
from lastro.operators import versions
from lastro.sources import frames
from tests.writes import written_plans


def test_gold_keys_are_checked_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_KEYS_PER_TASK", 500, raising=False)
    key_expr = "string(nullif(id % 6000, 7)) AS id_transacao"
    facts_df = spark.range(12_000).selectExpr(
        key_expr, "DATE'2024-01-01' + int(id DIV 6000) AS data"
    )
    violations_df = integrity._find_key_violations(star.FACTS, facts_df)
    totals = violations_df.groupBy("check_name", F.day("data")).sum("n").collect()
    assert sorted(totals) == [
        (f"duplicate_key:{star.FACTS.name}", 1, 5_999),
        (f"null_key:{star.FACTS.name}", 1, 1),
        (f"null_key:{star.FACTS.name}", 2, 1),
    ]
    assert (
        max(
            n
            for _, n in violations_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 500
    )


def test_batch_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_KEYS_PER_TASK", 500, raising=False)
    df = spark.range(12_000).selectExpr(
        "id AS key", "id % 3 AS at", "DATE'2024-01-01' AS day"
    )
    with written_plans() as plans:
        assert versions.first_rows_gathered(df, "key", ["at"], "day").count() == 12_000
    (key_count_plan,) = plans("/step-")
    assert ", 24), REPARTITION_BY_NUM" in key_count_plan
