"""NumPy views of Arrow batches, and array helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return a stable lexicographic argsort of 64-bit keys, downcasting them to sort faster."""
    shifted = [(key - key.min(initial=0)).view(np.uint64) for key in reversed(keys)]
    return np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in shifted]
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_binary_column(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of a string or binary column, treating nulls as empty."""
    rows = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and row offsets. Inverse of ``flatten_binary_column``."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_row_ranges(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each. An oversized row gets its own slice."""
    _, offsets = flatten_binary_column(column)
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(start + 1, max_end)
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column, to bound the arrays derived from it."""
    for batch in batches:
        for row_range in iter_row_ranges(batch[column], max_bytes):
            yield batch[row_range]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
