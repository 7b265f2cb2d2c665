"""Vectorized operations on ragged arrays, stored as flat values and offsets: list i is ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start:start + size`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def full_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``window_size`` values fits within its list."""
    tail_sizes = np.minimum(np.diff(offsets), window_size - 1)
    mask = np.ones(offsets[-1], bool)
    mask[ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return mask


def range_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of ``length`` positions, true where covered by any range ``start:end``. Ranges may overlap."""
    endpoints = np.minimum(np.concatenate([starts, ends]), length)
    order = np.argsort(endpoints)
    open_range_counts = sizes_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(
        open_range_counts > 0,
        np.diff(np.concatenate([[0], endpoints[order], [length]])),
    )


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit integers in ascending order, returning the sorted values and their original indices.

    A direct sort is several times faster than argsort, so each index is packed into the low bits of its sort key.
    If the bits dropped to make room leave values out of order, a second sort corrects the nearly sorted result.
    """
    order = np.arange(len(values))
    index_bits = len(values).bit_length()
    if not len(values):
        return values, order
    high_bits = (values - values.min()).view(np.uint64)
    high_bits >>= max(int(high_bits.max()).bit_length() + index_bits - 63, 0)
    high_bits <<= index_bits
    order |= high_bits.view(np.int64)
    order.sort()
    order &= (1 << index_bits) - 1
    values = values.take(order)
    if (values[1:] < values[:-1]).any():
        corrected_order = np.argsort(values, kind="stable")
        return values[corrected_order], order[corrected_order]
    return values, order


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists reduce to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values[: offsets[-1]], offsets[:-1][is_nonempty])
    results = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    results[is_nonempty] = reduced
    return results


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each list."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
