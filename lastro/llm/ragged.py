"""Helpers for ragged arrays within a task, stored as flat ``values`` and ``bounds`` offsets.

List ``i`` is ``values[bounds[i]:bounds[i + 1]]``, so ``n`` lists have ``n + 1`` bounds.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike = None
) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    sums = np.zeros(len(bounds) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list array of structs with the given fields."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value, which avoids per-element processing in Spark."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), lengths_to_bounds(
        column.value_lengths().to_numpy()
    )
