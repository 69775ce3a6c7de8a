"""Compaction of the small files produced by frequent loads."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.model import feeds, tables
from lastro.plans import catalog
from lastro.sources.table import Table, partition_of, get_write_versions

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Data too small for one full file per core is still split across cores, down to this file size.
MIN_FILE_BYTES = 2 * 1024 * 1024
# A partition is compacted whenever its folder count reaches a multiple of this number.
APPENDS_PER_COMPACTION = 16


class CompactionError(RuntimeError):
    """Raised when the compacted files and the original files have different row counts."""


def compact_lakehouse(lake: Lakehouse) -> None:
    """Compact the append-only tables: bronze, its side tables and the silver transactions."""
    append_only_tables = [lake.silver(tables.TRANSACTIONS)]
    for feed in feeds.ALL_FEEDS:
        append_only_tables += [
            lake.bronze(feed),
            lake.rescued(feed),
            lake.rejects(feed),
        ]
    runtime.map_concurrently(lake.spark, compact, append_only_tables)
    catalog.create_silver_tables(lake)


def compact_if_needed(table: Table) -> Table:
    """Compact the appended partitions that have reached the threshold. Call after an append."""
    folder_counts = Counter(map(partition_of, table.folders))
    appended_partitions = set(map(partition_of, table.added))
    due_partitions = {
        value
        for value in appended_partitions
        if folder_counts[value] % APPENDS_PER_COMPACTION == 0
    }
    return compact(table, only=due_partitions) if due_partitions else table


def compact_closed_day(bronze: Table) -> Table:
    """Compact the third most recent date partition. Call when bronze gets a new date partition.

    Compaction relocates bronze files, so it skips partitions that a merge may still be reading.
    """
    return compact(bronze, only=sorted(bronze.partition_values)[-3:-2])


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    only: Collection[str | None] | None = None,
) -> Table:
    """Rewrite small files as fewer, larger ones, optionally limited to the partitions in ``only``.

    Folders whose files are large enough are skipped, so the cost scales with recent loads rather
    than table size. The new files are committed atomically after the row counts are validated.
    Old files are retained for readers of earlier versions; :meth:`Table.retired` lists them.
    """
    managed_folders = [
        f
        for f in table.folders
        if get_write_versions([f]) and (only is None or partition_of(f) in only)
    ]
    listings = table.files_of(managed_folders).items()
    sizes_by_folder = {
        folder: [entry.size for entry in entries.values()]
        for folder, entries in listings
    }
    candidates = defaultdict(list)
    for folder, file_sizes in sizes_by_folder.items():
        if sum(file_sizes) <= len(file_sizes) * target_bytes / 2:
            candidates[partition_of(folder)].append(folder)

    def get_target_file_count(folders: list[str]) -> int:
        n_bytes = sum(sum(sizes_by_folder[folder]) for folder in folders)
        parallelism = min(
            table.spark.sparkContext.defaultParallelism, n_bytes // MIN_FILE_BYTES
        )
        return max(1, parallelism, math.ceil(n_bytes / target_bytes))

    source_folders = [
        folder
        for group in candidates.values()
        if sum(len(sizes_by_folder[folder]) for folder in group)
        > get_target_file_count(group)
        for folder in group
    ]
    if not source_folders:
        return table

    df = table.scan(source_folders)
    staged_folders = table.stage(
        df
        if table.layout.partition_by
        else df.coalesce(get_target_file_count(source_folders))
    )
    n_read, n_written = runtime.run_concurrently(
        table.spark, df.count, table.scan(staged_folders).count
    )
    if n_read != n_written:
        raise CompactionError(f"{table.root}: read {n_read} rows but wrote {n_written}")
    return table.commit(
        [*sorted(set(table.folders) - set(source_folders)), *staged_folders]
    )
