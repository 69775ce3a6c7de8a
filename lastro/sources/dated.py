"""Parquet or gzipped JSON Lines datasets in ``date=YYYY-MM-DD`` partitions, for external use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import runtime
from lastro.sources import files, frames

# The default JSON timestamp format truncates to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "compression": "gzip",
    },
}


def write_date_partitioned(
    df: DataFrame, path: str, date_column: str, file_format: str
) -> None:
    """Write ``df`` partitioned by date, overwriting only the dates it contains.

    The date column is scanned first, and the data is shuffled only if it is not already clustered
    by date. Because of this extra scan, materialize ``df`` if it is expensive to compute.
    """
    df = df.withColumn("date", F.col(date_column))
    if not frames.is_clustered_by(df, "date"):
        df = df.hint("rebalance", "date")
    (
        df.write.format(file_format)
        .options(partitionOverwriteMode="dynamic", **FORMAT_OPTIONS[file_format])
        .partitionBy("date")
        .mode("overwrite")
        .save(runtime.to_uri(df.sparkSession, path))
    )


def read_date_partitioned(
    spark: SparkSession, path: str, columns: Mapping[str, str], file_format: str
) -> DataFrame:
    """Read the given columns, followed by the ``date`` partition column."""
    columns = {**columns, "date": "date"}
    path = runtime.to_uri(spark, path)
    if not files.exists(path):
        return frames.empty(spark, columns)
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    return reader.schema(frames.to_ddl(columns)).load(path)
