"""DataFrame helpers. Schemas are declared as mappings from column name to SQL type."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_TASK = 128 * 1024 * 1024
# A write may produce one file per partition, plus one extra file per this many rows.
ROWS_PER_EXTRA_FILE = 20_000
# Maximum grouping keys per task after `repartition_for_grouping`, regardless of input size.
MAX_KEYS_PER_TASK = 400_000


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan that uses it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def in_ranges(column: str, ranges: Iterable[tuple[str, str]]) -> Column:
    """Build a predicate that tests whether a string column falls in any of the inclusive ranges.

    The predicate supports Parquet filter pushdown. Its comparisons form a binary search, so only
    a few are evaluated per row.
    """
    value = F.col(column)
    sorted_ranges = sorted(ranges)

    def max_upper_bound(subranges: Sequence[tuple[str, str]]) -> str:
        return max(high for _, high in subranges)

    def exclude_gaps(subranges: Sequence[tuple[str, str]]) -> Column:
        if len(subranges) == 1:
            return F.lit(True)
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        in_lower = (value <= max_upper_bound(lower)) & exclude_gaps(lower)
        return in_lower | ((value >= upper[0][0]) & exclude_gaps(upper))

    if not sorted_ranges:
        return F.lit(False)
    return value.between(
        sorted_ranges[0][0], max_upper_bound(sorted_ranges)
    ) & exclude_gaps(sorted_ranges)


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame of expensive rows, such as file names, across all cores.

    Uses hash partitioning on ``key`` rather than round-robin, so a row stays in the same partition
    even if a retry sees fewer rows.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def repartition_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition narrow rows for grouping by nearly unique ``keys``. Triggers a count.

    Spark sizes partitions by compressed bytes, which could put millions of keys in one task. Small
    inputs are returned unchanged.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / MAX_KEYS_PER_TASK)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return df
    return df.repartition(n_tasks, *keys)


def coalesce_small_files(df: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce a scan of small files totaling ``n_bytes``, but not below one task per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, math.ceil(n_bytes / BYTES_PER_TASK)))


def is_clustered_by(df: DataFrame, partition_column: str) -> bool:
    """Check whether a partitioned write can skip the shuffle without creating many small files.

    This scans ``partition_column`` an extra time, so use it on data read from files with no
    intervening shuffle.
    """
    tasks_df = df.select(F.spark_partition_id().alias("_task"), partition_column)
    file_sizes_df = tasks_df.groupBy("_task", partition_column).count()
    max_files = (
        F.count_distinct(partition_column) + F.sum("count") / ROWS_PER_EXTRA_FILE
    )
    return bool(file_sizes_df.select(F.count("*") <= max_files).first()[0])


def for_each_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Run a file operation for each row on the executors. ``action`` must be idempotent."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
            yield pa.record_batch({"n_done": [batch.num_rows]})

    df.mapInArrow(process_batches, "n_done long").write.format("noop").mode(
        "append"
    ).save()
