"""Ragged array helpers for executor code. Rows are stored as flat values plus start and end ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous rows to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative int64 values that mostly differ in their high bits.

    Packing each index into the low bits makes this about as fast as a plain sort. A second pass fixes the
    few values left out of order.
    """
    index_mask = (1 << len(values).bit_length()) - 1
    order = np.sort(values & ~index_mask | np.arange(len(values))) & index_mask
    return order[np.argsort(values[order], kind="stable")]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(find_row_indices(offsets, starts))
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the suffix start positions of non-negative ``symbols`` in lexicographic order, using prefix doubling.

    If ``offsets`` is given, suffixes are sorted within each row. Each row must then end with a 0 sentinel
    and contain no other 0.

    The first pass compares as many symbols as fit in one integer. Each later pass doubles the prefix length
    and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    keys = (
        np.zeros(size, np.int64) if offsets is None else offsets_to_row_indices(offsets)
    )
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length, unused_bits = divmod(
        63 - int(keys.max(initial=0)).bit_length(), symbol_bits
    )
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    for i in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[i : i + size]

    suffixes, slots = np.arange(size), np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    order = stable_argsort(keys << unused_bits)
    while len(slots):
        tied_suffixes = suffixes[slots] = suffixes[slots][order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = (
            np.maximum.accumulate(np.where(is_run_start, slots, 0)) + 1
        )
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots = slots[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            ranks[tied_suffixes] << 32
            | ranks[np.minimum(tied_suffixes + prefix_length, size)]
        )
        order = np.argsort(keys, kind="stable")
        prefix_length = 2 * prefix_length
    return suffixes
