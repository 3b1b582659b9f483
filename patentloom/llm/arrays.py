"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totalling at most `max_size`. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
