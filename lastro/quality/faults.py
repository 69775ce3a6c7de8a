"""Reports on silver validation errors and on late-arriving master data that affects gold joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.layers import silver
from lastro.layers.bronze import LOADED_AT
from lastro.model import tables
from lastro.model.feeds import FOREIGN_KEYS, Feed
from lastro.model.tables import SilverTable
from lastro.operators.joins import lookup_join
from lastro.sources import frames


def summarize_validation_errors(history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count validation errors by feed, load date and column, and how many are only format errors.

    ``n_recoverable`` counts the rows that would pass all silver checks once format errors are fixed.
    """

    def build_load_day_exprs(feed: Feed) -> tuple[str, str]:
        return f"'{feed.name}' AS entidade", f"date({LOADED_AT}) AS load_day"

    def revalidate_rejected_rows(feed: Feed) -> DataFrame:
        return silver.tidied(silver.rejected(history[feed], feed), feed).selectExpr(
            *build_load_day_exprs(feed),
            "bad_columns",
            f"{silver.bad_columns(feed)} AS still_bad",
        )

    loaded_rows = frames.union_by_name(
        df.selectExpr(*build_load_day_exprs(feed)) for feed, df in history.items()
    )
    return (
        frames.union_by_name(map(revalidate_rejected_rows, history))
        .withColumn("column_name", F.explode(F.split("bad_columns", ",")))
        .groupBy("entidade", "load_day", "column_name")
        .agg(
            F.count("*").alias("n_faults"),
            F.expr(
                "count_if(find_in_set(column_name, still_bad) = 0) AS n_format_slips"
            ),
            F.expr("count_if(still_bad = '') AS n_recoverable"),
        )
        .join(
            loaded_rows.groupBy("entidade", "load_day").count(),
            ["entidade", "load_day"],
        )
        .selectExpr("* EXCEPT (count)", "n_faults / count AS fault_rate")
    )


def find_late_master_data(versions: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Find customers, accounts and cards referenced by valid rows before their own first valid row.

    ``arrived`` is null for records that are still missing. References are counted per load before
    the join to avoid skew, so a high-volume card contributes only one row per load.
    """

    def extract_references(table: SilverTable) -> DataFrame:
        foreign_keys = (
            foreign_key
            for feed in table.feeds
            for foreign_key in FOREIGN_KEYS[feed].items()
        )
        stack_args = [f"'{parent.name}', {column}" for column, parent in foreign_keys]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (entidade, record_id)"
        return versions[table].selectExpr(stack_expr, "timestamp_ingestao")

    def get_first_arrivals(table: SilverTable) -> DataFrame:
        key_columns = (
            F.lit(table.feeds[0].name).alias("entidade"),
            F.col(table.key).alias("record_id"),
        )
        return (
            versions[table]
            .groupBy(*key_columns)
            .agg(F.min("timestamp_ingestao").alias("arrived"))
        )

    parent_key = ["entidade", "record_id"]
    references_per_load = (
        frames.union_by_name(
            map(
                extract_references, (tables.ACCOUNTS, tables.CARDS, tables.TRANSACTIONS)
            )
        )
        .where("record_id IS NOT NULL")
        .groupBy(*parent_key, "timestamp_ingestao")
        .count()
    )
    return (
        lookup_join(
            references_per_load,
            frames.union_by_name(map(get_first_arrivals, tables.MASTER_DATA)),
            parent_key,
        )
        .where("arrived IS NULL OR arrived > timestamp_ingestao")
        .groupBy(parent_key)
        .agg(
            F.sum("count").alias("n_early_rows"),
            F.min("timestamp_ingestao").alias("first_named"),
            F.min("arrived").alias("arrived"),
        )
    )
