"""Silver layer: validate, rename, cast and deduplicate bronze rows to one version per key.

Validation runs before deduplication, so an invalid version never supersedes a valid one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.conversions import Conversion
from lastro.layers.bronze import LOADED_AT
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.labels import STATUS_ACTIVE, APPROVED
from lastro.model.tables import SilverTable
from lastro.operators.versions import deduplicate_by_key
from lastro.sources import frames

# Versions of a key are ordered by load time, then filename, with column values as the tiebreaker.
ARRIVAL_ORDER = ("timestamp_ingestao", "filename")


def _get_conversion(feed: Feed, column: str) -> Conversion:
    table = tables.get_table_for_feed(feed)
    return table.columns[table.renamed.get(column, column)]


def _invalid_conditions(feed: Feed) -> dict[str, str]:
    """Map each validated feed column to a SQL predicate that is true when its value is invalid."""
    columns = sorted(feed.columns.items())
    conditions = {
        name: _get_conversion(feed, name).fault(name, raw_type)
        for name, raw_type in columns
    }
    return {name: condition for name, condition in conditions.items() if condition}


def bad_columns(feed: Feed) -> str:
    """Return SQL for the sorted, comma-separated names of a record's invalid columns."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _invalid_conditions(feed).items()
    )
    return f"concat_ws(',', {name_exprs})"


def is_invalid(feed: Feed) -> str:
    """Return a SQL predicate, never null, that is true for records that fail silver validation."""
    return " OR ".join(
        f"({condition})" for condition in _invalid_conditions(feed).values()
    )


def filter_valid(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the bronze rows that have all required values and convert without loss."""
    return df.where(f"NOT ({is_invalid(feed)})")


def rejected(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid bronze rows, with the failing column names in ``bad_columns``."""
    return df.where(is_invalid(feed)).selectExpr(
        "*", f"{bad_columns(feed)} AS bad_columns"
    )


def tidied(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the formatting of bronze rows: padding, case, accents and day-first dates."""
    return df.withColumns(
        {c: F.expr(_get_conversion(feed, c).tidy(c)) for c in feed.columns}
    )


def to_silver_names(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename bronze columns to their silver names, without casting them."""
    column_mapping = tables.get_table_for_feed(feed).renamed
    business_columns = (
        f"`{name}` AS `{column_mapping.get(name, name)}`" for name in feed.columns
    )
    return df.selectExpr(
        *business_columns, f"{LOADED_AT} AS timestamp_ingestao", "filename"
    )


def union_feeds(history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union a table's feeds under their silver column names, filling missing columns with nulls."""
    return frames.union_by_name(
        to_silver_names(df, feed) for feed, df in history.items()
    )


def conform(df: DataFrame, table: SilverTable) -> DataFrame:
    """Cast validated, renamed rows to the table's schema, with ``filename`` as the last column."""
    columns = (
        f"{conversion.convert(table.derived.get(name, name))} AS `{name}`"
        for name, conversion in table.columns.items()
    )
    return df.selectExpr(*columns, "filename")


def versions(table: SilverTable, history: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return every valid bronze row of a table's feeds as a typed version, including duplicates."""
    return conform(
        union_feeds({feed: filter_valid(df, feed) for feed, df in history.items()}),
        table,
    )


def get_version_metadata(
    table: SilverTable, history: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the key, load time and partition date of a partitioned table's :func:`versions`.

    No other column is read or validated, so the result may include some invalid rows but is cheap
    enough to use for merge planning.
    """
    metadata = conform(union_feeds(history), table).select(
        table.key, ARRIVAL_ORDER[0], table.partition_by
    )
    invalid_key_sql = table.columns[table.key].fault(table.key, "string")
    return metadata.where(
        f"NOT ({invalid_key_sql}) AND {table.partition_by} IS NOT NULL"
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the bronze rows whose key is in ``keys``."""
    # Inlining a one-element array stops the optimizer from pushing validation below the join.
    return df.join(keys, keys.columns, "left_semi").selectExpr(
        "inline(array(struct(*)))"
    )


def deduplicate_versions(table: SilverTable, all_versions: DataFrame) -> DataFrame:
    """Keep each key's first version if the table is insert-only, otherwise its latest."""
    keep = "first" if table.insert_only else "last"
    return deduplicate_by_key(all_versions, [table.key], ARRIVAL_ORDER, keep)


def get_current_rows(table: SilverTable, all_versions: DataFrame) -> DataFrame:
    """Return the table's deduplicated rows, without the ``filename`` lineage column."""
    return deduplicate_versions(table, all_versions).drop("filename")


def get_row_lineage(table: SilverTable, all_versions: DataFrame) -> DataFrame:
    """Return the load time and source file of each of the table's current rows."""
    return deduplicate_versions(
        table, all_versions.select(table.key, *ARRIVAL_ORDER)
    ).selectExpr(
        f"'{table.name}' AS tabela", f"{table.key} AS record_id", *ARRIVAL_ORDER
    )


def get_latest_per_load(table: SilverTable, all_versions: DataFrame) -> DataFrame:
    """Return the latest version of each key within each load of an upserted table."""
    keys = [table.key, "timestamp_ingestao"]
    return deduplicate_by_key(all_versions, keys, ["filename"], "last").drop("filename")


def filter_by_feed(transactions: DataFrame, feed: Feed) -> DataFrame:
    """Filter silver transactions to transfers or purchases. Only purchases have a card."""
    return transactions.where(
        f"id_cartao IS {'NULL' if feed is feeds.TRANSFERS else 'NOT NULL'}"
    )


def get_current_rows_for_feed(
    history: Mapping[Feed, DataFrame], feed: Feed
) -> DataFrame:
    """Return the silver transactions of one feed, without shuffling the other feed.

    The other feed can still win deduplication by delivering the same id first. Load time, filename
    and ``id_cartao`` fully resolve such collisions, so its rows need no other non-key columns.
    """
    table = tables.TRANSACTIONS
    dedup_columns = (table.key, "id_cartao", *ARRIVAL_ORDER)
    (other_feed,) = (source for source in table.feeds if source is not feed)
    feed_df = to_silver_names(filter_valid(history[feed], feed), feed)
    candidates = to_silver_names(
        filter_valid(
            _find_id_collision_candidates(
                history[other_feed], other_feed, history[feed]
            ),
            other_feed,
        ),
        other_feed,
    )
    combined = frames.union_by_name(
        [
            feed_df,
            candidates.select(*(c for c in dedup_columns if c in candidates.columns)),
        ]
    )
    null_columns = (
        f"NULL AS {name}" for name in table.columns if name not in combined.columns
    )
    return filter_by_feed(
        get_current_rows(
            table, conform(combined.selectExpr("*", *null_columns), table)
        ),
        feed,
    )


def _find_id_collision_candidates(
    df: DataFrame, feed: Feed, other_df: DataFrame
) -> DataFrame:
    """Return a superset of the feed's rows whose id also occurs in ``other_df``; normally empty.

    Each feed has its own id prefix, so a shared id has the wrong prefix in one of the two.
    """
    key = F.col(feed.key)
    has_feed_prefix = key.startswith(feed.id_prefix)
    wrong_prefix_df = other_df.where(has_feed_prefix)
    min_id, max_id = (
        wrong_prefix_df.select(agg_fn(key)).scalar() for agg_fn in (F.min, F.max)
    )
    return df.where(~has_feed_prefix | key.between(min_id, max_id))


def status_code_sql(table: SilverTable) -> str:
    """Return SQL that casts a row's status to a type common to all tables; null for customers."""
    return f"CAST({'status' if 'status' in table.columns else 'NULL'} AS smallint)"


def active(df: DataFrame) -> DataFrame:
    """Return the active silver accounts or cards."""
    return df.where(f"status = {STATUS_ACTIVE}")


def filter_approved(transactions: DataFrame) -> DataFrame:
    """Return the approved silver transactions."""
    return transactions.where(f"status = {APPROVED}")
