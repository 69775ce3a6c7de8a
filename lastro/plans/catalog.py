"""Catalog tables that expose the silver and gold layers to SQL users.

No statement leaves a partition missing or duplicated, so a job can safely stop after any of them.
The only exception is the rare case where a master table's bucket count increases.
"""

import zlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.model import tables
from lastro.model.tables import SilverTable
from lastro.sources import files, frames
from lastro.sources.buckets import BUCKET
from lastro.sources.table import WRITE_COLUMN, Table, partition_of

# Table property that records which version of a stored table is published in the catalog.
_SHOWN = "lastro.version"


def create_silver_tables(lake: Lakehouse) -> None:
    """Create the database and silver tables if missing, and publish their latest versions.

    This is idempotent: rerunning it changes neither schemas nor rows. Any failure is raised.
    """
    _create_database(lake)
    runtime.map_concurrently(lake.spark, partial(_publish_silver, lake), tables.ALL)


def sync_silver_table(lake: Lakehouse, table: SilverTable) -> None:
    """Publish a silver table's latest version, if the table already exists in the catalog."""
    if lake.spark.catalog.tableExists(_qualified_name(lake, table.name)):
        _publish_silver(lake, table)


def create_gold_tables(lake: Lakehouse) -> None:
    """Create the database and published gold tables if missing, and sync their latest versions."""
    _create_database(lake)
    for table, stored in lake.published_gold().items():
        publish = _publish_atomically if table.partition_by else _publish_by_location
        publish(lake, table.name, table.comment, table.columns, stored)


def describe_silver_columns(lake: Lakehouse) -> DataFrame:
    """Return the catalog metadata and non-null count of each silver column."""

    def describe_table(table: SilverTable) -> DataFrame:
        name = _qualified_name(lake, table.name)
        df = lake.spark.table(name).drop(BUCKET)
        stack_args = ", ".join(
            f"'{field}', '{dtype}', count({field})" for field, dtype in df.dtypes
        )
        has_comment = bool(lake.spark.catalog.getTable(name).description)
        return df.selectExpr(
            f"'{table.name}' AS tabela",
            f"stack({len(df.dtypes)}, {stack_args}) AS (column_name, data_type, n_filled)",
        ).selectExpr("* EXCEPT (n_filled)", f"{has_comment} AS has_comment", "n_filled")

    return frames.union_by_name(describe_table(table) for table in tables.ALL)


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _qualified_name(lake: Lakehouse, *names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in (lake.database, *names))


def _create_database(lake: Lakehouse) -> None:
    # The database location contains no data, so dropping the database cannot cause data loss.
    location = _sql_string_literal(lake.folder("catalog"))
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_qualified_name(lake)} LOCATION {location}"
    )


def _publish_silver(lake: Lakehouse, table: SilverTable) -> None:
    publish = _publish_atomically if table.insert_only else _publish_by_location
    publish(lake, table.name, table.comment, table.types, lake.silver(table))


def _create_external_table(
    lake: Lakehouse,
    name: str,
    comment: str,
    columns: Mapping[str, str],
    partition_cols: dict[str, str],
) -> str:
    """Create an empty external table if it does not exist, and return its qualified name."""
    spark = lake.spark
    table = _qualified_name(lake, name)
    columns = {**columns, **partition_cols}
    if not spark.catalog.tableExists(table):
        location = lake.folder("catalog", name)
        files.make_folder(location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({frames.to_ddl(columns)}) USING parquet {partition_clause}"
            f" COMMENT {_sql_string_literal(comment)} LOCATION {_sql_string_literal(location)}"
        )
    elif dict(spark.table(table).dtypes) != columns:
        raise ValueError(f"{table} already exists with other columns")
    return table


def _publish_by_location(
    lake: Lakehouse, name: str, comment: str, columns: Mapping[str, str], stored: Table
) -> None:
    """Publish a table stored as one folder, or one per bucket, by updating catalog locations."""
    sql = lake.spark.sql
    has_buckets = stored.layout.partition_by == BUCKET
    table = _create_external_table(
        lake, name, comment, columns, {BUCKET: "bigint"} if has_buckets else {}
    )
    if not has_buckets:
        for folder in stored.folders:
            sql(
                f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(stored.path(folder))}"
            )
        return
    published = _shown(lake, name, stored)
    if published.version == stored.version:
        return
    registered = _list_partitions(lake, table)
    desired = {f"{BUCKET}={partition_of(folder)}": folder for folder in stored.folders}
    _add_partitions(
        lake,
        table,
        {part: stored.path(desired[part]) for part in desired.keys() - registered},
    )
    for part in registered & desired.keys():
        if desired[part] not in published.folders:
            location = _sql_string_literal(stored.path(desired[part]))
            sql(
                f"ALTER TABLE {table} PARTITION ({_format_partition_spec(part, ', ')}) SET LOCATION {location}"
            )
    _drop_partitions(lake, table, registered - desired.keys())
    sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_SHOWN}' = '{_label(stored)}')")


def _publish_atomically(
    lake: Lakehouse, name: str, comment: str, columns: Mapping[str, str], stored: Table
) -> None:
    """Publish a multi-folder table, switching all folders atomically in one statement.

    The table ``<name>_writes`` has one partition per folder, and ``name`` is a view over it.
    While folders are being replaced, the view excludes the new ones first and then the old ones.
    """
    date_col = stored.layout.partition_by
    partition_cols = {WRITE_COLUMN: "string", date_col: columns[date_col]}
    table = _create_external_table(
        lake, f"{name}_writes", comment, columns, partition_cols
    )
    registered = _list_partitions(lake, table)
    desired = set(stored.folders)

    def replace_view(snapshot: Table) -> None:
        excluded = sorted((registered | desired) - set(snapshot.folders))
        is_excluded = (
            " OR ".join(_format_partition_spec(folder, " AND ") for folder in excluded)
            or "false"
        )
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {_qualified_name(lake, name)} COMMENT {_sql_string_literal(comment)}"
            f" TBLPROPERTIES ('{_SHOWN}' = '{_label(snapshot)}')"
            f" AS SELECT {', '.join(columns)} FROM {table} WHERE NOT ({is_excluded})"
        )

    published = _shown(lake, name, stored)
    if (
        published.version
        and published.version == stored.version
        and registered == desired
    ):
        return
    if registered - desired:
        replace_view(published)
    _add_partitions(
        lake, table, {folder: stored.path(folder) for folder in desired - registered}
    )
    replace_view(stored)
    _drop_partitions(lake, table, registered - desired)


def _label(stored: Table) -> str:
    return f"{stored.version}-{zlib.crc32(' '.join(stored.folders).encode())}"


def _shown(lake: Lakehouse, name: str, stored: Table) -> Table:
    """Return the published snapshot, or version 0 if there is none or it is another lakehouse's."""
    table = _qualified_name(lake, name)
    properties = {}
    if lake.spark.catalog.tableExists(table):
        properties = dict(lake.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    label = properties.get(_SHOWN, "0")
    published = stored.at(min(int(label.partition("-")[0]), stored.version))
    return published if _label(published) == label else stored.at(0)


def _list_partitions(lake: Lakehouse, table: str) -> set[str]:
    return {
        row.partition for row in lake.spark.sql(f"SHOW PARTITIONS {table}").collect()
    }


def _format_partition_spec(partition: str, separator: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    return separator.join(
        f"{column} = {_sql_string_literal(value)}" for column, value in pairs
    )


def _add_partitions(lake: Lakehouse, table: str, locations: Mapping[str, str]) -> None:
    if locations:
        clauses = (
            f"PARTITION ({_format_partition_spec(partition, ', ')}) LOCATION {_sql_string_literal(location)}"
            for partition, location in locations.items()
        )
        lake.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")


def _drop_partitions(lake: Lakehouse, table: str, partitions: set[str]) -> None:
    if partitions:
        clauses = (
            f"PARTITION ({_format_partition_spec(partition, ', ')})"
            for partition in partitions
        )
        lake.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")
