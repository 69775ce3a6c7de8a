"""Hash-bucketed tables with one row per key, where an update rewrites only affected buckets."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.sources.table import TableLayout, CommitMetadata, Table

BUCKET = "bucket"
# Initial bucket count. It increases when a bucket exceeds MAX_BUCKET_BYTES.
FIRST_BUCKETS = 8
MAX_BUCKET_BYTES = 32 * 1024 * 1024

_N_BUCKETS = "n_buckets"


def layout(columns: Mapping[str, str], key: str) -> TableLayout:
    """Return a bucketed table's layout. The bucket count is stored in the commit metadata."""
    return TableLayout(columns, BUCKET, (key,))


def with_bucket_layout(table: Table, n_buckets: int | None = None) -> Table:
    """Return the table with a layout that hashes into ``n_buckets`` (default: current count)."""
    (key,) = table.layout.sort_by
    bucket_expr = f"pmod(xxhash64({key}), {n_buckets or table.marks.get(_N_BUCKETS, FIRST_BUCKETS)})"
    return replace(table, layout=replace(table.layout, partition_as=bucket_expr))


def rewrite(
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    marks: CommitMetadata | None = None,
) -> Table:
    """Overwrite the buckets affected by the batch with ``merge_fn(existing_df, batch_df)``."""
    n_current = table.marks.get(_N_BUCKETS, FIRST_BUCKETS)
    n_buckets = n_current * _bucket_growth_factor(table)
    table = with_bucket_layout(table, n_buckets)
    marks = {**(marks or {}), _N_BUCKETS: n_buckets}
    if n_buckets > n_current or not table.folders:
        return table.overwrite(merge_fn(table.rows(), batch_df), marks)
    with runtime.temporary_scratch(table.spark) as scratch_dir:
        batch_df, (bucket_ids,) = runtime.materialize_and_measure(
            batch_df,
            F.collect_set(F.expr(table.layout.partition_as)),
            within=scratch_dir,
        )
        return table.replace_partitions(
            bucket_ids, merge_fn(table.partitions(bucket_ids), batch_df), marks
        )


def _bucket_growth_factor(table: Table) -> int:
    """Return the bucket count multiplier that shrinks buckets to about half the size limit.

    The most recently written bucket serves as the sample. If it is within the limit, return 1.
    """
    listings = table.files_of(table.folders[-1:]).values()
    n_bytes = sum(entry.size for listing in listings for entry in listing.values())
    return 2 * n_bytes // MAX_BUCKET_BYTES if n_bytes > MAX_BUCKET_BYTES else 1
