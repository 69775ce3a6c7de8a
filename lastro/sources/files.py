"""Single-file operations on local disks, HDFS and object stores, usable inside Spark tasks.

Paths are Spark-style URIs. A path without a scheme is treated as local.
"""

import ctypes
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_THREADS = 16
# Linux's AT_FDCWD and RENAME_EXCHANGE.
_CURRENT_FOLDER, _EXCHANGE = -100, 2
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(path: str | os.PathLike, default_fs: str = "file:///") -> str:
    """Convert ``path`` to a URI so that Spark and Arrow resolve it to the same location."""
    path = os.fspath(path)
    if _URI.fullmatch(path):
        return path.rstrip("/")
    return default_fs.removesuffix("/") + os.path.abspath(path)


def resolve(folder: str, path: str) -> str:
    """Resolve ``path`` relative to ``folder``, unless it is already a URI."""
    return path if _URI.fullmatch(path) else f"{folder}/{path}"


def unique_name(prefix: str) -> str:
    """Return a file or directory name that is unique across runs and task attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = _URI.fullmatch(qualify_path(path)).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + uri_path


def stat(path: str) -> fs.FileInfo | None:
    """Return the file metadata for ``path``, or None if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    return None if info.type == fs.FileType.NotFound else info


def exists(path: str) -> bool:
    return stat(path) is not None


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List the direct children of ``folder``, or return an empty list if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def list_subfolders(folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``folder``."""
    return sorted(
        entry.base_name for entry in list_entries(folder) if not entry.is_file
    )


def data_files(path: str) -> dict[str, fs.FileInfo]:
    """Return the file at ``path``, or the files Spark would read directly under it, by URI."""
    info = stat(path)
    if info and info.is_file:
        return {path: info}
    visible_files = (
        e for e in list_entries(path) if e.is_file and e.base_name[0] not in "_."
    )
    return {f"{path}/{entry.base_name}": entry for entry in visible_files}


def parallel_map(operation: Callable, items: Iterable) -> list[Any]:
    """Apply a file operation to each item in a thread pool, since remote storage calls block."""
    with ThreadPoolExecutor(_THREADS) as pool:
        return list(pool.map(operation, items))


def make_folder(folder: str) -> None:
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def read(path: str) -> bytes:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        return stream.read()


def move(source: str, target: str) -> None:
    """Move a file or directory within its filesystem, failing if the target exists."""
    if exists(target):
        raise FileExistsError(target)
    filesystem, source_path = _resolve_filesystem(source)
    filesystem.move(source_path, _resolve_filesystem(target)[1])


def exchange(first: str, second: str) -> None:
    """Swap two directories, atomically on local Linux filesystems. Either may be missing."""
    existing = [folder for folder in (first, second) if exists(folder)]
    if len(existing) == 1:
        move(existing[0], second if existing == [first] else first)
    elif existing and not _exchange_at_once(first, second):
        temp_path = unique_name(first)
        for source, target in (
            (second, temp_path),
            (first, second),
            (temp_path, first),
        ):
            move(source, target)


def _exchange_at_once(first: str, second: str) -> bool:
    (filesystem, first_path), (_, second_path) = _resolve_filesystem(
        first
    ), _resolve_filesystem(second)
    if sys.platform != "linux" or not isinstance(filesystem, fs.LocalFileSystem):
        return False
    renameat2 = getattr(ctypes.CDLL(None), "renameat2", None)
    args = (
        _CURRENT_FOLDER,
        os.fsencode(first_path),
        _CURRENT_FOLDER,
        os.fsencode(second_path),
        _EXCHANGE,
    )
    return renameat2 is not None and renameat2(*args) == 0


def duplicate(source: str, target: str) -> None:
    """Copy an immutable file, using a hard link on local filesystems."""
    (filesystem, source_path), (_, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileExistsError):
            os.link(source_path, target_path)
    else:
        filesystem.copy_file(source_path, target_path)


def create_atomically(
    path: str, content: bytes, move_fn: Callable[[str, str], None] = move
) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists.

    On a local disk, only one of several concurrent writers succeeds. Elsewhere, that guarantee
    depends on ``move_fn``, which moves the fully written staging file to ``path``.
    """
    staging_dir = f"{posixpath.dirname(path)}/_drafts"
    make_folder(staging_dir)
    staging_file = f"{staging_dir}/{unique_name('draft')}"
    filesystem, fs_path = _resolve_filesystem(staging_file)
    with filesystem.open_output_stream(fs_path, compression=None) as stream:
        stream.write(content)
    if not isinstance(filesystem, fs.LocalFileSystem):
        move_fn(staging_file, path)
        return
    try:
        os.link(fs_path, _resolve_filesystem(path)[1])
    finally:
        os.unlink(fs_path)


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/{unique_name('temporary')}"
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    try:
        yield folder
    finally:
        filesystem.delete_dir(fs_path)
