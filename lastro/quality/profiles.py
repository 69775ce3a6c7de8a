"""Profiling of the raw feeds: schema drift, column statistics, load audits and heavy hitters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.json_arrays import json_type
from lastro.layers.bronze import LOADED_AT
from lastro.model import feeds
from lastro.model.feeds import Feed
from lastro.operators.frequent import frequent_items
from lastro.sources import frames, landing

# Columns where a single frequent value can skew joins or matter for fraud detection.
HEAVY_HITTER_COLUMNS = {
    feeds.PURCHASES: ("id_cartao", "estabelecimento"),
    feeds.TRANSFERS: ("id_conta_destino",),
}

# One value field per data type, so columns can be unpivoted into one table without casting.
_VALUE_FIELD_BY_TYPE = {"string": "text", "bigint": "whole", "double": "real"}


def detect_schema_drift(file_rows: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types in each feed's loadable files, flagging known fields.

    Records are first counted by schema. A file has few distinct schemas, and only those are exploded.
    """
    record_schema_expr = f"map_entries(transform_values(record, (name, value) -> {json_type('value')})) AS shape"
    known_field_cases = " ".join(
        f"WHEN '{feed.name}' THEN field_name IN {tuple(feed.columns)}"
        for feed in feeds.ALL_FEEDS
    )
    return (
        landing.parse_tagged_records(
            landing.filter_loadable_files(file_rows, *feeds.ALL_FEEDS)
        )
        .groupBy("entidade", "nome_arquivo", "recebido_em", F.expr(record_schema_expr))
        .agg(F.count("*").alias("n_records"))
        .selectExpr("*", "inline(array_distinct(shape)) AS (tagged_name, json_type)")
        .groupBy(
            "entidade", F.expr("substr(tagged_name, 2) AS field_name"), "json_type"
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("nome_arquivo").alias("n_files"),
            F.min("recebido_em").alias("first_seen"),
        )
        .selectExpr("*", f"CASE entidade {known_field_cases} END AS is_known")
    )


def profile_columns(history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute exact null, blank and distinct counts for every business column in a single scan."""

    def unpivot_columns(feed: Feed, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', "
            + ", ".join(
                (
                    f"`{name}`"
                    if field_type == column_type
                    else f"CAST(NULL AS {field_type})"
                )
                for field_type in _VALUE_FIELD_BY_TYPE
            )
            for name, column_type in feed.columns.items()
        )
        # A zero-weight placeholder row keeps the columns of an empty table in the profile.
        placeholder_row = df.sparkSession.sql("SELECT 0 AS weight")
        return frames.union_by_name(
            [df.selectExpr("*", "1 AS weight"), placeholder_row]
        ).selectExpr(
            f"'{feed.name}' AS entidade",
            f"stack({len(feed.columns)}, {stack_args}) AS (column_name, {', '.join(_VALUE_FIELD_BY_TYPE.values())})",
            "weight",
        )

    return (
        frames.union_by_name(unpivot_columns(feed, df) for feed, df in history.items())
        .groupBy("entidade", "column_name", *_VALUE_FIELD_BY_TYPE.values())
        .agg(F.sum("weight").alias("n"))
        .selectExpr("*", "text IS NULL AND whole IS NULL AND real IS NULL AS is_null")
        .groupBy("entidade", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(is_null, n, 0)) AS n_null"),
            F.expr("sum(if(trim(text) = '', n, 0)) AS n_blank"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
            F.expr("max(length(text)) AS max_length"),
        )
    )


def audit_loads(history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows, files, reloaded rows and files, and new keys in each load of each feed."""
    lineage = frames.union_by_name(
        df.selectExpr(
            f"'{feed.name}' AS entidade", f"{feed.key} AS key", "filename", LOADED_AT
        )
        for feed, df in history.items()
    )
    first_loaded_at = F.min(LOADED_AT).over(Window.partitionBy("entidade", "filename"))
    loaded_files = (
        lineage.groupBy("entidade", "filename", LOADED_AT)
        .agg(F.count("*").alias("n"))
        .withColumn("again", F.col(LOADED_AT) > first_loaded_at)
    )
    new_keys = lineage.groupBy("entidade", "key").agg(F.min(LOADED_AT).alias(LOADED_AT))
    return (
        frames.union_by_name([loaded_files, new_keys])
        .groupBy("entidade", LOADED_AT)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(n) AS n_files"),
            F.expr("count_if(again) AS n_reloaded_files"),
            F.expr("sum(if(again, n, 0)) AS n_reloaded_rows"),
            F.expr("count(key) AS n_new_keys"),
        )
    )


def find_heavy_hitters(
    history: Mapping[Feed, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find values whose approximate share of a monitored column is at least ``min_share``."""

    def unpivot_columns(feed: Feed, columns: tuple[str, ...]) -> DataFrame:
        return history[feed].unpivot([], list(columns), "column_name", "item")

    column_values = frames.union_by_name(
        unpivot_columns(feed, columns) for feed, columns in HEAVY_HITTER_COLUMNS.items()
    )
    return frequent_items(
        column_values, "column_name", "item", min_share, max_error=min_share / 10
    )
