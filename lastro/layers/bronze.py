"""Bronze layer: the full history of raw ingested records, with lineage metadata."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.clock import instant
from lastro.model.feeds import Feed
from lastro.sources import frames

LOADED_AT = "timestamp_ingestao_bronze"

# Schema for values that do not fit bronze: source record, reason, and the value as JSON and text.
RESCUED_COLUMNS = {
    "filename": "string",
    "record_number": "bigint",
    "record_id": "string",
    "field_name": "string",
    "reason": "string",
    "json_type": "string",
    "json_value": "string",
    "text_value": "string",
    LOADED_AT: "timestamp_ntz",
}


def with_lineage(
    records: DataFrame, feed: Feed, load_time: datetime | None = None
) -> DataFrame:
    """Add the source system and ingestion timestamp, which defaults to the session's local time."""
    loaded_at = F.localtimestamp() if load_time is None else instant(load_time)
    source_system = F.lit(f"{feed.name}_bank_crm")
    return records.withColumns({LOADED_AT: loaded_at, "origem_arquivo": source_system})


def row_counts(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows in each feed's table."""
    return frames.union_by_name(
        df.selectExpr(f"'{feed.name}' AS entidade", "count(*) AS n_rows")
        for feed, df in bronze_dfs.items()
    )


def check_nonempty(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Check whether each feed's table has any rows, without a full count."""
    capped_counts = row_counts({feed: df.limit(1) for feed, df in bronze_dfs.items()})
    return capped_counts.selectExpr("entidade", "n_rows > 0 AS has_rows")


def with_overall_flag(report: DataFrame, flag_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` to a per-feed report, true if ``flag_col`` is true for every feed."""
    aggregated = report.selectExpr(
        "collect_list(struct(*)) AS feeds", f"bool_and({flag_col}) {output_col}"
    )
    return aggregated.selectExpr("inline(feeds)", output_col)


def check_readiness(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each feed's row count and ``all_ok``, true if no feed is empty and silver may load."""
    counts = row_counts(bronze_dfs).selectExpr("*", "n_rows > 0 AS has_rows")
    return with_overall_flag(counts, "has_rows", "all_ok")
