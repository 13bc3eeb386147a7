"""Sorting, grouping and hashing flat numpy arrays, for work inside tasks."""

from __future__ import annotations

import numpy as np


def salted_hash(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """A pseudo-random integer below 2^31 for each value, by the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64) + np.array(salt + 1, ndmin=1).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(33)).astype(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers; short keys are sorted with their index, which is much faster."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << shift | np.arange(len(keys))) & (
        (1 << shift) - 1
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones come right before it."""
    starts = find_run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def find_rows_by_key(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have each of the `wanted` keys, and for each row, which of the wanted it is."""
    starts = np.searchsorted(sorted_keys, wanted)
    sizes = np.searchsorted(sorted_keys, wanted, "right") - starts
    return concat_ranges(starts, sizes), np.repeat(np.arange(len(wanted)), sizes)


def to_structured_array(layout: np.dtype, *columns: np.ndarray | float) -> np.ndarray:
    """A structured array from one column per field. Columns after the first may be single values."""
    table = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        table[name] = column
    return table
