"""NumPy helpers for use inside Spark tasks.

Ragged lists are stored as one flat array plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits (2^64 / golden ratio), and the two SplitMix64 finaliser constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totalling at most ``max_values`` values. A longer list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list. Spark treats these values as opaque."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Extract flat values and offsets from an Arrow binary or string column, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def sort_with_indices(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 keys below ``2^key_bits``, returning the sorted keys and their original indices.

    When they fit, indices are packed into the low bits, because sorting values is far faster than ``argsort``.
    """
    index_bits = np.uint64(max(len(keys) - 1, 0).bit_length())
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys << index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)
