"""Ragged array and hashing utilities that run on executors.

A ragged array is a flat array of values plus *offsets*: item ``i`` is the slice
``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator, and 2 ** 64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection with full avalanche, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> np.uint64(shift)
    return values


def window_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every complete sliding window of ``width`` hashes spaced ``stride`` apart."""
    n_windows = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(stride, width * stride, stride):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at each position as a zero-padded big-endian uint64, keeping sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def first_of(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of entries equal to their group's minimum. Group ids must be small integers."""
    group_min = np.full(
        groups.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_min, groups, values)
    return group_min[groups] == values


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge adjacent or overlapping ones within the same item of ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = run_start_mask(np.searchsorted(offsets, starts, side="right"))
    is_new_span[1:] |= starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per item."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column``, not counting each slice's last row.

    Arrow's memory pool retains freed memory, so it is released explicitly after each slice.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in itertools.pairwise(
            run_offsets(sizes_to_offsets(lengths)[:-1] // max_bytes)
        ):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
