"""Tests for the shuffles, file counts and output size of date-partitioned writes."""

import pytest

from lastro import runtime
from lastro.sources import dated
from tests.writes import SHUFFLE_PLAN_NODE, written_plans

COLUMNS = {"id": "bigint", "day": "date"}


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 1000", False), ("id % 4", True)]
)
def test_json_write_is_compressed_and_shuffles_only_unclustered_dates(
    spark, tmp_path, day, is_shuffled
):
    df = spark.range(4000, numPartitions=4).selectExpr(
        "id", f"DATE'2024-01-01' + int({day}) day"
    )
    with written_plans() as plans:
        dated.write_date_partitioned(df, str(tmp_path), "day", "json")
    assert [SHUFFLE_PLAN_NODE in plan for plan in plans(tmp_path.name)] == [is_shuffled]
    file_sizes = [path.stat().st_size for path in tmp_path.glob("date=*/part-*")]
    assert len(file_sizes) == 4 and sum(file_sizes) < 5 * 4000
    stored_df = dated.read_date_partitioned(
        spark, str(tmp_path), COLUMNS, "json"
    ).where("day = date")
    assert sorted(stored_df.drop("date").collect()) == df.collect()


def test_max_partition_bytes_default_applies_only_when_unset(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "1g")
    for session in (default_session, configured_session):
        runtime.apply_default_config(session)
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == ("16m", "1g")
