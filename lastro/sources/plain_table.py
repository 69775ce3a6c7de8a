"""Append-mostly tables that keep their current files in Hive-style partition directories::

    <public>/<partition column>=<value>/<write>.part-*.parquet

Files are moved there on commit and back to their original write directory when replaced, so any
Parquet reader can query the table and no data is stored twice. If a job fails between the commit
and these moves, they are completed the next time the table is opened.
"""

import posixpath
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Self

from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame

from lastro.sources import files
from lastro.sources.table import WRITE_COLUMN, CommitMetadata, Table, partition_of


@dataclass(frozen=True, kw_only=True)
class PlainTable(Table):
    """A table partitioned by a derived value, with its current files under ``public``."""

    public: str

    def latest(self) -> Self:
        return super().latest()._settled()

    def commit(
        self,
        folders: Sequence[str],
        marks: CommitMetadata | None = None,
        added: Sequence[str] = (),
    ) -> Self:
        return super().commit(folders, marks, added)._settled()

    def rows(self) -> DataFrame:
        if self.version < self._latest_version():
            return self.scan(self.folders)
        paths = (
            self._shown(f)[0] if partition_of(f) else self.path(f) for f in self.folders
        )
        return self._read(sorted(set(paths)))

    def scan(self, folders: Sequence[str]) -> DataFrame:
        return self._read(
            [path for listing in self.files_of(folders).values() for path in listing]
        )

    def files_of(self, folders: Sequence[str]) -> dict[str, dict[str, FileInfo]]:
        files_by_folder = super().files_of(folders)
        source_folders = {
            self._shown(folder): folder for folder in folders if partition_of(folder)
        }
        for listing in files.parallel_map(
            files.data_files, {public_dir for public_dir, _ in source_folders}
        ):
            for path, entry in listing.items():
                source_folder = source_folders.get(
                    (posixpath.dirname(path), entry.base_name.partition(".")[0])
                )
                if source_folder:
                    files_by_folder[source_folder][path] = entry
        return files_by_folder

    def _shown(self, folder: str) -> tuple[str, str]:
        """Return the public directory and file name prefix for a write's partition."""
        write_dir, _, partition = folder.partition("/")
        return f"{self.public}/{partition}", write_dir.removeprefix(f"{WRITE_COLUMN}=")

    def _settled(self) -> Self:
        """Complete any pending file moves for this version and return the table."""
        marker_path = self.path(f"settled/{self.version:012d}")
        if not self.version or files.exists(marker_path):
            return self
        current = set(self.folders)
        previous = set(self.at(self.version - 1).folders)
        unpublish_moves, publish_moves = [], []
        for folder, listing in self.files_of(
            [f for f in current ^ previous if partition_of(f)]
        ).items():
            (public_dir, write_id), write_dir = self._shown(folder), self.path(folder)
            if folder in current:
                files.make_folder(public_dir)
            for path, entry in listing.items():
                if folder in current and posixpath.dirname(path) == write_dir:
                    publish_moves.append(
                        (path, f"{public_dir}/{write_id}.{entry.base_name}")
                    )
                elif folder in previous and posixpath.dirname(path) == public_dir:
                    unpublish_moves.append((path, f"{write_dir}/{entry.base_name}"))
        for moves in (unpublish_moves, publish_moves):
            files.parallel_map(_move_if_exists, moves)
        if current != previous:
            with suppress(FileExistsError):
                files.create_atomically(marker_path, b"")
        return self


def _move_if_exists(move: tuple[str, str]) -> None:
    """Move a file, ignoring a missing source because a concurrent job may have moved it already."""
    try:
        files.move(*move)
    except OSError:
        if files.exists(move[0]):
            raise
