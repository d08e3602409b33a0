"""Helpers for converting between Arrow columns and flat NumPy arrays within a task.

Variable-length rows are stored as a flat values array plus ``offsets``: the start of each row and the end of the last.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# glibc mallopt parameters.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3

# Number of 64-bit values that stay in the CPU cache across multiple passes.
_CACHED_VALUES = 32_768


def configure_memory_reuse() -> None:
    """Configure this worker's allocator to retain up to 256 MB of freed memory for reuse.

    By default, every large temporary array is released to the OS and page-faulted back in, which on a virtual machine
    can cost more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_M_MMAP_THRESHOLD, 32 << 20)
        libc.mallopt(_M_TRIM_THRESHOLD, 256 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def taken(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at ``row_indices``, which may contain duplicates."""
    return flatten_with_offsets(to_list_array(values, offsets).take(row_indices))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_with_offsets(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return np.asarray(list_array.flatten()), offsets - offsets[0]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the distinct values in order of first appearance."""
    return pd.factorize(values)


def argsort_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort pairs of integers in the range [0, 2**31 - 1]."""
    sort_keys = first * (second.max(initial=0) + 1) + second
    index_bits = len(first).bit_length()
    if sort_keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(sort_keys, kind="stable")
    # Packing the index into the low bits and sorting the values is several times faster than argsort.
    return np.sort(sort_keys << index_bits | np.arange(len(sort_keys))) & (
        (1 << index_bits) - 1
    )


def build_index_lookup(table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a reusable ``lookup_indices`` function that hashes ``table`` only once."""
    index = pd.Index(table)
    if index.is_unique:
        return index.get_indexer
    is_first = ~index.duplicated()
    unique_index = index[is_first]
    positions = np.append(np.flatnonzero(is_first), -1)
    return lambda values: positions[unique_index.get_indexer(values)]


def lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``table``, or -1 if it is not found."""
    return build_index_lookup(table)(values)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit integers."""
    # Uses the SplitMix64 increment and finalizer.
    hashes = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(
        second, np.int64
    ).view(np.uint64)
    for chunk in np.array_split(hashes, hashes.size // _CACHED_VALUES + 1):
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> np.uint64(shift)
            chunk *= np.uint64(multiplier)
        chunk ^= chunk >> np.uint64(31)
    return hashes.view(np.int64)
