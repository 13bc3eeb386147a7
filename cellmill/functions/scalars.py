"""Small numeric column expressions."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cellmill.settings import SEED

RANDOM_INT_BOUND = 2**31 - 1


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for NaN and infinity, null for null."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Cast the value to double, replacing null, NaN and infinity with 0."""
    return when(is_finite(value), value.cast("double")).otherwise(0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the keys and the seed.

    Unlike `rand`, it is deterministic across partitionings and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def portable_random_int(ids: Column | np.ndarray, salt: int) -> Column | np.ndarray:
    """Return a pseudo-random integer below `RANDOM_INT_BOUND` per id, identical in Spark and numpy."""
    state = ids % RANDOM_INT_BOUND + RANDOM_INT_BOUND
    for offset in (
        np.random.default_rng([SEED, salt % 2**32])
        .integers(RANDOM_INT_BOUND, size=3)
        .tolist()
    ):
        state = (state + offset) % RANDOM_INT_BOUND
        state = state * state % RANDOM_INT_BOUND
    return state


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash rows evenly and deterministically into buckets 0 to `n_buckets` - 1."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def lookup_by_group(group_col: str, values_by_group: Mapping[str, float]) -> Column:
    """Look up each row's group, such as its dataset, in `values_by_group`. Missing groups return null."""
    map_keys = lit(list(values_by_group)).cast("array<string>")
    map_values = lit([float(value) for value in values_by_group.values()]).cast(
        "array<double>"
    )
    return try_element_at(map_from_arrays(map_keys, map_values), col(group_col))
