"""NumPy utilities for hashing and ragged arrays.

A ragged array is a flat array with `bounds`: segment `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the offset of each element within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.add.reduceat(values, bounds[non_empty])
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def runs(sorted_values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*endpoints)
        for endpoints in pairwise(
            [*np.flatnonzero(is_run_start(sorted_values)).tolist(), len(sorted_values)]
        )
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    return find(distinct(sorted_values[~is_run_start(sorted_values)]), values) >= 0


def to_binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(bounds * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_ragged_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary column to a flat array and its bounds. The column must not contain nulls."""
    dtype = np.dtype(dtype)
    if not len(column):
        return np.empty(0, dtype), sizes_to_bounds([])
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def to_list_column(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
