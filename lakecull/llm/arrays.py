"""NumPy helpers for hashing, ragged arrays and sorted runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

# The constants of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
# Values per chunk, small enough to stay in the CPU cache between operations.
_CACHED_VALUES = 8192


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, order="C")
    for start in range(0, hashes.size, _CACHED_VALUES):
        chunk = hashes.reshape(-1)[start : start + _CACHED_VALUES]
        chunk += _INCREMENT
        chunk ^= chunk >> 30
        chunk *= _FIRST_MULTIPLIER
        chunk ^= chunk >> 27
        chunk *= _SECOND_MULTIPLIER
        chunk ^= chunk >> 31
    return hashes


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given integer columns."""
    return reduce(
        lambda hashes, column: mix(hashes + column.astype(np.uint64)),
        columns[1:],
        mix(columns[0]),
    )


def modular_powers(count: int, sign: int = 1) -> np.ndarray:
    """Return the first ``count`` powers of a fixed odd base modulo 2**64, or of its inverse if ``sign`` is -1."""
    factors = np.full(count, pow(_INCREMENT, sign, 2**64), np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def assign_hash_partitions(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each hash's partition id, splitting the hash space into ``num_partitions`` equal ranges."""
    return (((hashes >> 32) * num_partitions) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast, stable ``argsort`` of non-negative integers by packing each key's high bits with its index."""
    index_mask = 2 ** len(keys).bit_length() - 1
    packed = keys.astype(np.uint64)
    packed <<= 64 - int(packed.max(initial=1)).bit_length()
    packed &= 2**64 - 1 - index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    presorted = keys.take(order)
    return (
        order[presorted.argsort(kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start and length of each key's run in sorted order."""
    order = stable_argsort(keys)
    return order, *find_runs(keys[order])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. For integers this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
