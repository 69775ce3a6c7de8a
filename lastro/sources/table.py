"""Versioned Parquet tables with atomic commits.

Spark cannot safely overwrite a folder that it is reading, and an interrupted append leaves partial
output. Each write therefore goes to its own folder, and a small commit file then lists the
folders that make up the table::

    <root>/commits/000000000007.json
    <root>/write=7-<id>/[<partition column>=<value>/]part-*.parquet

A commit also stores metadata (``marks``), such as the last source version processed. Data and
metadata are committed atomically, so a rerun can resume where the last run stopped. Concurrency
control is optimistic: if two writers start from the same version, only one can commit.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any, Literal, Self

from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import runtime
from lastro.sources import files, frames

CommitMetadata = Mapping[str, Any]
# When a write shuffles by partition column. "if scattered" checks `frames.is_clustered_by` first.
ShuffleMode = Literal["always", "if scattered", "never"]

WRITE_COLUMN = "write"
# Metadata key for the last version that updated or deleted rows in an otherwise append-only table.
REVISED_KEY = "revised"

_WRITE_FOLDER_PATTERN = re.compile(rf"{WRITE_COLUMN}=(?P<version>\d+)-\w+")


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one opened it."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition column (a non-null date or number) and in-file sort order.

    ``partition_by`` is either a schema column or an alias for the SQL in ``partition_as``.
    """

    columns: Mapping[str, str]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    partition_as: str | None = None


def partition_of(folder: str) -> str | None:
    """Return a folder's partition value as a string, or None if it may contain any partition."""
    _, _, leaf = folder.partition("/")
    return (
        leaf.partition("=")[2] if leaf and _WRITE_FOLDER_PATTERN.match(folder) else None
    )


def get_write_versions(folders: Iterable[str]) -> dict[str, int]:
    """Map the top-level write folder of each given folder to the version it was staged for."""
    matches = filter(None, map(_WRITE_FOLDER_PATTERN.match, folders))
    return {match[0]: int(match["version"]) for match in matches}


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Writes return the next version and leave this one readable."""

    spark: SparkSession
    root: str
    layout: TableLayout
    version: int = 0
    folders: Sequence[str] = ()
    added: Sequence[str] = ()
    marks: CommitMetadata = field(default_factory=dict)

    def latest(self) -> Self:
        """Return the latest snapshot, or the empty version 0 if the table has no commits."""
        return self.at(self._latest_version())

    def at(self, version: int) -> Self:
        """Return the snapshot at ``version``."""
        commit = {"folders": (), "added": (), "marks": {}}
        if version:
            commit = json.loads(files.read(self._commit_file(version)))
        return replace(self, version=version, **commit)

    @property
    def partition_values(self) -> set[str]:
        return {partition_of(folder) for folder in self.folders} - {None}

    def path(self, folder: str) -> str:
        """Return the URI of one of the table's folders."""
        return files.resolve(self.root, folder)

    def files_of(self, folders: Sequence[str]) -> dict[str, dict[str, FileInfo]]:
        """Return each folder's data files, keyed by URI."""
        return dict(
            zip(folders, files.parallel_map(files.data_files, map(self.path, folders)))
        )

    def folders_of(self, values: Iterable[Any]) -> list[str]:
        """Return the folders that may contain rows for the given partition values."""
        target_partitions = {None, *map(str, values)}
        return [
            folder
            for folder in self.folders
            if partition_of(folder) in target_partitions
        ]

    def unread(self, source: "Table", version_key: str) -> list[str]:
        """Return folders added to an append-only ``source`` since the ``version_key`` version."""
        last_processed = self.marks.get(version_key, 0)
        if not last_processed:
            return list(source.folders)
        new_versions = range(last_processed + 1, source.version + 1)
        return [
            folder for version in new_versions for folder in source.at(version).added
        ]

    def missed_revision(self, source: "Table", version_key: str) -> bool:
        """Return whether ``source`` updated or deleted rows after the ``version_key`` version.

        If so, processing only the appended rows is not sufficient.
        """
        return 0 < self.marks.get(version_key, 0) < source.marks.get(REVISED_KEY, 0)

    def changed_partitions(self, other: "Table") -> set[str | None]:
        """Return the partitions whose folders differ between this snapshot and ``other``."""
        return {
            partition_of(folder) for folder in set(self.folders) ^ set(other.folders)
        }

    def changed_rows(
        self, other: "Table", columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return the rows that differ between two snapshots, compared on ``columns``.

        Folders shared by both snapshots are not read.
        """
        self_df = self.scan(sorted(set(self.folders) - set(other.folders))).select(
            *columns
        )
        other_df = self.scan(sorted(set(other.folders) - set(self.folders))).select(
            *columns
        )
        signed_df = self_df.selectExpr("*", "1 AS _side").union(
            other_df.selectExpr("*", "-1")
        )
        net_counts_df = signed_df.groupBy(self_df.columns).agg(
            F.expr("sum(_side) AS _side")
        )
        return net_counts_df.where("_side <> 0").drop("_side")

    def retired(self, cutoff: datetime) -> list[str]:
        """Return the paths of folders that were already superseded or orphaned at ``cutoff``."""

        def is_at_or_after_cutoff(version: int) -> bool:
            return files.stat(self._commit_file(version)).mtime >= cutoff

        snapshot = self.at(
            bisect_left(range(1, self.version + 1), True, key=is_at_or_after_cutoff)
        )
        referenced = {*snapshot.folders, *self.folders}
        unreferenced = []
        active_writes = get_write_versions(referenced)
        for write_folder, version in get_write_versions(
            files.list_subfolders(self.root)
        ).items():
            if version <= snapshot.version and write_folder not in referenced:
                subfolders = (
                    f"{write_folder}/{leaf}"
                    for leaf in files.list_subfolders(self.path(write_folder))
                )
                unreferenced += (
                    set(subfolders) - referenced
                    if write_folder in active_writes
                    else [write_folder]
                )
        return sorted(map(self.path, unreferenced))

    def rows(self) -> DataFrame:
        """Read all rows in this snapshot."""
        return self.scan(self.folders)

    def partitions(self, values: Iterable[Any]) -> DataFrame:
        """Read the folders selected by :meth:`folders_of`, without listing any others."""
        return self.scan(self.folders_of(values))

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given folders."""
        return self._read([self.path(folder) for folder in folders])

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with one row per commit."""
        files.make_folder(self.path("commits"))
        return self.spark.readStream.text(self.path("commits"))

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> Self:
        """Append ``df`` to the table."""
        return self.attach(self.stage(df), marks)

    def attach(
        self, folders: Sequence[str], marks: CommitMetadata | None = None
    ) -> Self:
        """Append existing Parquet folders, staged or at an external URI, without copying them."""
        return self.commit([*self.folders, *folders], marks, added=folders)

    def attach_named(self, owner: "Table", metadata_key: str) -> Self:
        """Idempotently append the staged folders listed under ``metadata_key`` in ``owner``.

        This keeps a side table consistent with its ``owner`` as if they shared a single commit.
        """
        folders = owner.marks.get(metadata_key)
        if not folders or self.marks.get(metadata_key) == folders:
            return self
        return self.attach(folders, {metadata_key: folders})

    def overwrite(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        shuffle: ShuffleMode = "always",
    ) -> Self:
        """Overwrite the table with ``df``, which may be derived from this snapshot."""
        return self.commit(self.stage(df, shuffle), marks)

    def replace_partitions(
        self,
        values: Iterable[Any],
        df: DataFrame,
        marks: CommitMetadata | None = None,
        shuffle: ShuffleMode = "always",
    ) -> Self:
        """Replace the data that :meth:`partitions` reads with ``df``, leaving the rest intact."""
        replaced_folders = set(self.folders_of(values))
        retained_folders = [
            folder for folder in self.folders if folder not in replaced_folders
        ]
        return self.commit([*retained_folders, *self.stage(df, shuffle)], marks)

    def mark(self, marks: CommitMetadata) -> Self:
        """Commit metadata without changing any data."""
        return self.commit(self.folders, marks)

    def new_folder(self) -> str:
        """Return a unique folder name that includes the next version number."""
        return files.unique_name(f"{WRITE_COLUMN}={self.version + 1}")

    def stage(self, df: DataFrame, shuffle: ShuffleMode = "always") -> list[str]:
        """Write ``df`` for a later :meth:`commit` or :meth:`attach`, and return its folders."""
        write_folder = self.new_folder()
        layout = self.layout
        df = frames.cast_to_schema(df, layout.columns)
        partition_col = layout.partition_by
        if partition_col is None:
            df.write.parquet(self.path(write_folder), compression="zstd")
            return [write_folder]
        df = df.withColumn(partition_col, F.expr(layout.partition_as or partition_col))
        if shuffle == "always" or (
            shuffle != "never" and not frames.is_clustered_by(df, partition_col)
        ):
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", partition_col)
        df = df.sortWithinPartitions(partition_col, *layout.sort_by)
        df.write.parquet(
            self.path(write_folder), partitionBy=partition_col, compression="zstd"
        )
        subfolders = files.list_subfolders(self.path(write_folder))
        return [
            f"{write_folder}/{leaf}"
            for leaf in subfolders
            if leaf.startswith(f"{partition_col}=")
        ]

    def stage_partition(self, df: DataFrame, value: Any) -> list[str]:
        """Stage rows that are all known to belong to one partition, without a shuffle."""
        folder = f"{self.new_folder()}/{self.layout.partition_by}={value}"
        frames.cast_to_schema(df, self.layout.columns).write.parquet(
            self.path(folder), compression="zstd"
        )
        return [folder]

    def commit(
        self,
        folders: Sequence[str],
        marks: CommitMetadata | None = None,
        added: Sequence[str] = (),
    ) -> Self:
        """Commit ``folders`` as the next version; ``added`` lists those that contain new rows."""
        commit = {
            "folders": folders,
            "added": added,
            "marks": {**self.marks, **(marks or {})},
        }
        move_if_absent = partial(runtime.move_exclusively, self.spark)
        try:
            files.create_atomically(
                self._commit_file(self.version + 1),
                json.dumps(commit).encode(),
                move_if_absent,
            )
        except FileExistsError as error:
            message = f"{self.root} has moved on from version {self.version}"
            raise ConcurrentWriteError(message) from error
        return replace(self, version=self.version + 1, **commit)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        columns = self.layout.columns
        if not paths:
            return frames.empty(self.spark, columns)
        reader = self.spark.read.schema(frames.to_ddl(columns))
        if self.layout.partition_by not in columns:
            return reader.parquet(*paths, recursiveFileLookup=True)
        return frames.cast_to_schema(
            reader.option("basePath", self.root).parquet(*paths), columns
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing the whole commit log.

        This relies on version numbers being contiguous.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_file(self, version: int) -> str:
        return self.path(f"commits/{version:012d}.json")
