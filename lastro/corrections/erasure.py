"""Erase customers' PII and PIX keys from every table, preserving all rows and amounts."""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.corrections import release
from lastro.corrections.revision import AuditedTable, partition
from lastro.lakehouse import Lakehouse
from lastro.model import feeds, star, tables
from lastro.model.labels import ACCOUNT_CLOSED
from lastro.operators.joins import broadcast_if_small
from lastro.plans import catalog, ingest, publish
from lastro.sources import frames
from lastro.sources.table import TableLayout, Table

LAYERS = ("bronze", "quarantine", "silver", "gold")

_COUNTS_LAYOUT = TableLayout(
    {"id_cliente": "string", "n_rows": "bigint", "n_values": "bigint"}
)
_PAYEE_COLUMN = "id_conta_destino"


class _ErasureTarget(NamedTuple):
    """A table with PII in ``fields``; ``subject`` names its customer or account id column."""

    layer: str
    table: Callable[[], Table]
    subject: str
    fields: Sequence[str]


def find_former_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``id_cliente`` of silver customers with at least one account, all closed."""
    owners = accounts.groupBy("id_cliente").agg(
        F.expr(f"every(status <=> {ACCOUNT_CLOSED}) gone")
    )
    return customers.join(owners.where("gone"), "id_cliente", "left_semi").select(
        "id_cliente"
    )


def erase(lake: Lakehouse, customers: DataFrame) -> None:
    """Null out the PII of each ``id_cliente`` and the PIX keys of transfers to their accounts.

    Only affected partitions are rewritten, and each table is re-read to verify the erasure. The
    job is safe to interrupt and rerun. The values remain in old files until an operator deletes
    the paths returned by :func:`list_stale_folders` and :func:`find_source_files`.
    """
    release.recover_interrupted_jobs(lake)
    with runtime.temporary_scratch(lake.spark) as scratch_dir:
        subjects = (
            runtime.materialize(ids, scratch_dir)
            for ids in _resolve_subjects(lake, customers)
        )
        customer_ids, account_ids = map(broadcast_if_small, subjects)

        def erase_pii(target: _ErasureTarget) -> None:
            _erase_target(
                lake,
                target,
                account_ids if target.subject == _PAYEE_COLUMN else customer_ids,
                scratch_dir,
            )

        runtime.map_concurrently(lake.spark, erase_pii, _iter_erasure_targets(lake))
    catalog.create_silver_tables(lake)
    publish.refresh_gold(lake)


def build_erasure_report(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Count the affected rows and erased values per customer for each layer in ``LAYERS``."""
    customer_layers = customers.select(
        "id_cliente", F.explode(F.lit(list(LAYERS))).alias("layer")
    )
    counts = frames.union_by_name(
        _record(lake, target).rows().withColumn("layer", F.lit(target.layer))
        for target in _iter_erasure_targets(lake)
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("n_rows", "n_values")
    )
    keys = ["id_cliente", "layer"]
    return (
        customer_layers.dropna()
        .distinct()
        .join(counts, keys, "left")
        .groupBy(keys)
        .agg(*totals)
    )


def list_stale_folders(lake: Lakehouse) -> list[str]:
    """List the superseded data folders and imported exports of tables that contain PII.

    Refresh any live views before deleting these paths.
    """
    paths = []
    for table in (target.table() for target in _iter_erasure_targets(lake)):
        paths += table.retired(datetime.now(UTC))
        paths += sorted(set(ingest.get_imported_paths(table)) - set(table.folders))
    return paths


def find_source_files(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Return the ``filename`` of each archived landing file with rows for these customers."""
    customer_ids, account_ids = _resolve_subjects(lake, customers)
    sources = (
        (feeds.CUSTOMERS, "id_cliente", customer_ids),
        (feeds.TRANSFERS, _PAYEE_COLUMN, account_ids),
    )
    matched_dfs = (
        lake.bronze(feed)
        .rows()
        .join(ids, F.col(subject_col) == F.col("_subject"), "left_semi")
        for feed, subject_col, ids in sources
    )
    return frames.union_by_name(matched_dfs).select("filename").distinct()


def _resolve_subjects(
    lake: Lakehouse, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return customer ids and account ids, each as ``_subject`` with its owning ``_customer``."""
    ids = customers.select("id_cliente").dropna().distinct()
    accounts = lake.silver_rows(tables.ACCOUNTS).join(ids, "id_cliente", "left_semi")
    return (
        ids.selectExpr("id_cliente AS _subject", "id_cliente AS _customer"),
        accounts.selectExpr("id_conta AS _subject", "id_cliente AS _customer"),
    )


def _iter_erasure_targets(lake: Lakehouse) -> Iterator[_ErasureTarget]:
    def get_pii_columns(columns: Sequence[str]) -> list[str]:
        return [
            name for name in columns if name not in ("id_cliente", "timestamp_ingestao")
        ]

    pii_by_feed = {
        feeds.CUSTOMERS: ("id_cliente", get_pii_columns(feeds.CUSTOMERS.columns)),
        feeds.TRANSFERS: (_PAYEE_COLUMN, ["chave_pix_destino"]),
    }
    for feed, (subject_col, fields) in pii_by_feed.items():
        table, raw_fields = tables.get_table_for_feed(feed), [
            f"raw.{name}" for name in fields
        ]
        silver_fields = [table.renamed.get(name, name) for name in fields]
        yield _ErasureTarget("bronze", partial(lake.bronze, feed), subject_col, fields)
        yield _ErasureTarget(
            "quarantine", partial(lake.rejects, feed), subject_col, fields
        )
        yield _ErasureTarget(
            "silver", partial(lake.silver, table), subject_col, silver_fields
        )
        yield _ErasureTarget(
            "withdrawn", partial(lake.withdrawn, feed), subject_col, fields
        )
        yield _ErasureTarget(
            "released", partial(lake.released, feed), subject_col, fields + raw_fields
        )
    open_rescued = partial(lake.rescued, feeds.CUSTOMERS)
    yield _ErasureTarget(
        "rescued", open_rescued, "record_id", ["json_value", "text_value"]
    )
    open_dimension = partial(lake.gold, star.CUSTOMERS)
    yield _ErasureTarget(
        "gold", open_dimension, "id_cliente", get_pii_columns(star.CUSTOMERS.columns)
    )


def _record(lake: Lakehouse, target: _ErasureTarget) -> Table:
    return lake.table(_COUNTS_LAYOUT, "erasures", target.layer, target.subject)


def _erase_target(
    lake: Lakehouse, target: _ErasureTarget, subjects: DataFrame, scratch_dir: str
) -> None:
    audited = AuditedTable(target.table(), _record(lake, target), "erased")
    join_condition = F.col(target.subject) == F.col("_subject")
    n_non_null = sum(F.col(field).isNotNull().cast("int") for field in target.fields)

    def find_remaining_pii() -> DataFrame:
        matched_df = (
            audited.table.rows().where(n_non_null > 0).join(subjects, join_condition)
        )
        return matched_df.select(
            "_customer", n_non_null.alias("n"), partition(audited.table)
        )

    def nullify_pii(df: DataFrame) -> DataFrame:
        columns = {}
        for field in target.fields:
            redacted = F.when(F.isnull("_customer"), F.col(field))
            name, _, subfield = field.partition(".")
            columns[name] = (
                columns.get(name, F.col(name)).withField(subfield, redacted)
                if subfield
                else redacted
            )
        return df.join(subjects, join_condition, "left").withColumns(columns)

    affected_df, (partitions,) = runtime.materialize_and_measure(
        find_remaining_pii(), F.collect_set("partition"), within=scratch_dir
    )
    counts = (
        affected_df.groupBy("_customer")
        .agg(F.count("*"), F.sum("n"))
        .toDF(*_COUNTS_LAYOUT.columns)
    )
    audited.revise(partitions, nullify_pii, counts)
    if partitions and not find_remaining_pii().isEmpty():
        raise RuntimeError(
            f"{audited.table.root} still holds values that were to be erased"
        )
