"""Mirror a snapshot of a frequently rewritten table to a plain directory for other engines.

The table's own files are never moved, so its readers are unaffected. Changed data is staged by
copying, or hard-linking where possible, and then swapped in one whole directory at a time.
"""

import posixpath
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lastro.sources import files, frames
from lastro.sources.table import WRITE_COLUMN, Table


class Mirror(NamedTuple):
    """A ``public`` directory that mirrors ``table`` and was last synced at version ``shown``."""

    public: str
    table: Table
    shown: int = 0

    def outdated(self) -> list[str]:
        """Return the stale partition directories, or ``[""]`` if a full refresh is needed."""
        table = self.table
        previous = self.table.at(self.shown)
        if not set(table.folders) & set(previous.folders) or not files.exists(
            self.public
        ):
            return [""]
        mirrored_values = {
            name.partition("=")[2] for name in files.list_subfolders(self.public)
        }
        stale_values = table.changed_partitions(previous) | (
            mirrored_values ^ table.partition_values
        )
        return [
            f"/{table.layout.partition_by}={value}" for value in sorted(stale_values)
        ]


def update(spark: SparkSession, mirrors: Sequence[Mirror]) -> None:
    """Sync the mirrors with their tables, staging all new files before any mirror is changed.

    Replaced copies are left with the table's other obsolete directories.
    """
    copies, swaps = [], []
    for mirror in mirrors:
        table, stale_partitions = mirror.table, mirror.outdated()
        staging_dir = table.path(files.unique_name(f"{WRITE_COLUMN}={table.version}"))
        swaps += [
            (staging_dir + partition, mirror.public + partition)
            for partition in stale_partitions
        ]
        if stale_partitions:
            files.make_folder(staging_dir)
            files.make_folder(posixpath.dirname(mirror.public))
        source_folders = [
            folder
            for folder in table.folders
            if folder.endswith(tuple(stale_partitions))
        ]
        for folder, listing in table.files_of(source_folders).items():
            target_dir = "/".join([staging_dir, *folder.split("/")[1:]])
            files.make_folder(target_dir)
            copies += [
                (path, f"{target_dir}/{entry.base_name}")
                for path, entry in listing.items()
            ]
    if copies:
        copies_df = spark.createDataFrame(
            pa.table(list(zip(*copies)), names=["source", "target"])
        )
        frames.for_each_row(
            frames.repartition_across_cores(copies_df, "source"),
            lambda row: files.duplicate(**row),
        )
    for staging_dir, public_dir in swaps:
        files.exchange(staging_dir, public_dir)


def read(spark: SparkSession, public_dir: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the mirror as plain Parquet, bypassing the table's commit log."""
    if not files.exists(public_dir):
        return frames.empty(spark, columns)
    return frames.cast_to_schema(
        spark.read.schema(frames.to_ddl(columns)).parquet(public_dir), columns
    )
