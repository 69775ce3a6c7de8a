"""Read exports: one Parquet table of bronze history per feed, plus one of pending landing files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lastro.sources import files, frames

LANDING_FILES_TABLE = "arquivos_landing"


def locate(data_dir: str, table_name: str) -> str | None:
    """Return the URI of an exported table, or None if the export does not contain it."""
    export_uri = files.qualify_path(data_dir)
    if not files.exists(export_uri):
        raise FileNotFoundError(f"no such folder: {data_dir}")
    path = f"{export_uri}/{table_name}.parquet"
    return path if files.exists(path) else None


def read(
    spark: SparkSession, data_dir: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read an exported table, returning an empty DataFrame if it is missing."""
    path = locate(data_dir, table_name)
    if path is None:
        return frames.empty(spark, columns)
    return spark.read.schema(frames.to_ddl(columns)).parquet(path)
