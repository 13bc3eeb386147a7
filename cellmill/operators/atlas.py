"""Validation and cleaning of cells from external studies, which are already reduced to components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, transform

from cellmill.functions.scalars import finite_or_zero
from cellmill.settings import DEFAULT_SETTINGS


def has_expected_components(
    n_components: int = DEFAULT_SETTINGS.n_components,
) -> Column:
    """Return a predicate that is true when a cell has exactly `n_components` components."""
    return array_size("components").eqNullSafe(n_components)


def usable_cells(
    atlas_df: DataFrame, n_components: int = DEFAULT_SETTINGS.n_components
) -> DataFrame:
    """Select cells with the expected component count, replacing null, NaN and infinite components with 0 in `vector`."""
    vector = transform("components", finite_or_zero).alias("vector")
    return atlas_df.where(has_expected_components(n_components)).select(
        "study", "cell_id", "cell_type", vector
    )
