"""Ragged array utilities. Segment ``i`` of flat ``values`` is ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. An empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of adjacent elements equal in all ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``find_runs``, but ``positions`` must also increase in steps of one within a run."""
    return find_runs(positions - np.arange(len(positions)), *keys)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values found in ``sorted_keys`` and each first match's position."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    matched_indices = np.flatnonzero(sorted_keys[positions] == values)
    return matched_indices, positions[matched_indices]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``. A larger item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment as one binary value, which is opaque to Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_binary`` into values and offsets."""
    binary_array = column.cast(pa.large_binary())
    binary_array = (
        binary_array.combine_chunks()
        if isinstance(binary_array, pa.ChunkedArray)
        else binary_array
    )
    if not len(binary_array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
