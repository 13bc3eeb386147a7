"""Principal component analysis (PCA) for sparse matrices with any number of rows and columns.

Block Lanczos iteration refines a block of directions until convergence. Each iteration multiplies them by
the Gram matrix. For a few thousand variable genes, that matrix is aggregated in a single pass. For all genes
it would not fit in memory, so each iteration makes one pass over the data. Both paths yield the same axes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws

from cellmill.errors import DataError
from cellmill.functions.vectors import (
    chunks_by_key,
    densify,
    from_matrix,
    nonzeros,
    squared_norms,
    stored_size,
    vector_size,
)
from cellmill.operators.blocks import Fit, fit_in_blocks
from cellmill.operators.fitted import apply_models
from cellmill.operators.joins import create_small_table
from cellmill.operators.matrix import CELL_KEY, CellMatrix
from cellmill.operators.normalize import above_undetected, collect_zero_offsets
from cellmill.settings import DEFAULT_SETTINGS, SEED
from cellmill.workspace import materialize

# An axis has converged once its residual is at most this fraction of its variance.
STRICT_TOLERANCE = 2e-3
LOOSE_TOLERANCE = 0.1

# Maximum width of an explicit Gram matrix (75 MB), and number of stored values per row block (12 MB).
MAX_GRAM_WIDTH = 3072
BLOCK_VALUES = 1_000_000

# Matrices with up to this many blocks are decomposed in a single task.
_MAX_BLOCKS_PER_TASK = 4
_PANEL_ROWS = 256
_MAX_CONCURRENT_FITS = 6
_MAX_STEPS = 1000
_EXTRA_DIRECTIONS = 14
_BLOCKS_BEFORE_RESTART = 7
# Residual norms below this threshold are floating-point noise.
_MIN_RESIDUAL = 1e-3


class PrincipalAxes(NamedTuple):
    """Fitted principal axes."""

    mean: np.ndarray
    loadings: np.ndarray
    """One orthonormal column per axis, largest variance first."""
    variances: np.ndarray
    total_variance: float


def _compute_moments(directions: np.ndarray | None, *chunks: tuple) -> tuple:
    """Return the row count, column sums, sum of squares, and the Gram matrix or its product with `directions`.

    The Gram matrix is symmetric, so it is returned as row panels that start at the diagonal.
    """
    n = sums = sum_squares = 0
    products = defaultdict(int)
    for shape, positions, values, origin in chunks:
        rows = densify(shape, positions, values)
        if origin is not None:
            rows += origin
            values = rows.ravel()
        n = n + len(rows)
        sums = sums + rows.sum(axis=0)
        sum_squares = sum_squares + values @ values
        if directions is not None:
            products[0] += rows.T @ (rows @ directions)
            continue
        for start in range(0, shape[1], _PANEL_ROWS):
            products[start] += rows[:, start : start + _PANEL_ROWS].T @ rows[:, start:]
    return n, sums, sum_squares, *products.values()


def _project_moments(
    directions: np.ndarray,
    n: float,
    sums: np.ndarray,
    sum_squares: float,
    *panels: np.ndarray,
) -> tuple:
    """Derive the `_compute_moments` result for `directions` from precomputed Gram matrix panels."""
    product = np.zeros_like(directions)
    for start, panel in zip(range(0, len(directions), _PANEL_ROWS), panels):
        end = start + len(panel)
        product[start:end] += panel @ directions[start:]
        product[end:] += panel[:, len(panel) :].T @ directions[start:end]
    return n, sums, sum_squares, product


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the unit columns of `candidates` against `basis`, using two passes for numerical accuracy."""
    for _ in range(2):
        candidates = candidates - basis @ (basis.T @ candidates)
        eigvals, eigvecs = np.linalg.eigh(candidates.T @ candidates)
        candidates = candidates @ (
            eigvecs[:, eigvals > 1e-12] / np.sqrt(eigvals[eigvals > 1e-12])
        )
    return candidates


def _fit_lanczos(
    width: int, n_components: int, tolerance: float
) -> Fit[PrincipalAxes | None]:
    block_size = min(width, n_components + _EXTRA_DIRECTIONS)
    basis = cov_basis = np.empty((width, 0))
    directions = _orthonormalize_against(
        np.random.default_rng(SEED).standard_normal((width, block_size)), basis
    )
    gram = (yield partial(_compute_moments, None)) if width <= MAX_GRAM_WIDTH else None
    for _ in range(_MAX_STEPS):
        n, sums, sum_squares, product = (
            _project_moments(directions, *gram)
            if gram
            else (yield partial(_compute_moments, directions))
        )
        k = min(n_components, round(n) - 1, width - 1)
        if k < 1:
            return None
        if not np.isfinite(sum_squares):
            raise DataError("Principal components need finite values.")
        mean = sums / n
        basis = np.hstack([basis, directions])
        cov_basis = np.hstack(
            [cov_basis, (product - np.outer(sums, mean @ directions)) / (n - 1)]
        )
        variances, eigvecs = np.linalg.eigh(basis.T @ cov_basis)
        variances = np.maximum(variances[::-1], 0)
        eigvecs = np.ascontiguousarray(eigvecs[:, ::-1])
        axes = basis @ eigvecs[:, :block_size]
        residuals = cov_basis @ eigvecs[:, :block_size] - axes * variances[:block_size]

        errors = np.linalg.norm(residuals, axis=0)
        noise_floor = 1e-11 * sum_squares / n
        if np.all(errors[:k] <= tolerance * variances[:k] + noise_floor):
            signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(block_size)])
            return PrincipalAxes(
                mean,
                axes[:, :k] * signs[:k],
                variances[:k],
                max(sum_squares - sums @ mean, 0) / (n - 1),
            )
        directions = _orthonormalize_against(
            residuals[:, errors > noise_floor] / errors[errors > noise_floor], basis
        )
        if basis.shape[1] >= _BLOCKS_BEFORE_RESTART * block_size:
            top_eigvecs = eigvecs[:, : 3 * block_size]
            basis = basis @ top_eigvecs
            cov_basis = cov_basis @ top_eigvecs
    raise ArithmeticError(
        f"The principal axes have not reached a tolerance of {tolerance} in {_MAX_STEPS} steps."
    )


def fit_axes(
    vectors: DataFrame,
    n_components: int = DEFAULT_SETTINGS.n_components,
    tolerance: float = STRICT_TOLERANCE,
    origins: Mapping[str, np.ndarray] | None = None,
) -> dict[str, PrincipalAxes]:
    """Fit the top min(n_components, N - 1, G - 1) principal axes for each `dataset` of N vectors of length G.

    Datasets with no axes are omitted. If `origins` is provided, each vector is interpreted as an offset from
    the origin of its `source`, which keeps the input sparse.
    """

    def to_block(_: str, rows: pa.Table) -> tuple:
        rows = rows.sort_by("draw")
        sources, block_vectors = (
            rows[name].combine_chunks() for name in ("source", "vector")
        )
        return tuple(
            (*nonzeros(block_vectors.take(chunk)), origins[source] if origins else None)
            for source, chunk in chunks_by_key(sources, block_vectors)
        )

    size_stats = (
        vectors.groupBy("dataset")
        .agg(F.max(vector_size(vectors)), F.sum(stored_size(vectors) + 1))
        .collect()
    )
    fits = {
        dataset: partial(_fit_lanczos, width, n_components, tolerance)
        for dataset, width, _ in size_stats
    }
    n_blocks = {
        dataset: math.ceil(n_values / BLOCK_VALUES)
        for dataset, _, n_values in size_stats
    }
    source = "source" if origins else "dataset AS source"
    rows = vectors.selectExpr("dataset AS key", source, "xxhash64(*) AS draw", "vector")
    fitted = fit_in_blocks(
        rows, n_blocks, to_block, fits, _MAX_CONCURRENT_FITS, _MAX_BLOCKS_PER_TASK
    )
    return {dataset: axes for dataset, axes in fitted.items() if axes}


def _compute_scores_and_residuals(axes: PrincipalAxes, rows: np.ndarray) -> pa.Array:
    centered = rows - axes.mean
    scores = centered @ axes.loadings
    squared_residuals = squared_norms(centered) - squared_norms(scores)
    residuals = np.sqrt(
        np.where(squared_residuals < _MIN_RESIDUAL**2, 0, squared_residuals)
    )
    return pa.StructArray.from_arrays(
        [from_matrix(scores), pa.array(residuals)], ["scores", "residual"]
    )


def project(
    vectors: DataFrame, axes: Mapping[str, PrincipalAxes], key: Column | str = "dataset"
) -> DataFrame:
    """Project each `vector` onto the axes for its key, replacing it with `scores` and the `residual` norm.

    Rows without axes are dropped.
    """
    output_schema = "projected struct<scores: array<double>, residual: double>"
    projected = apply_models(
        vectors, key, axes, _compute_scores_and_residuals, output_schema
    )
    return projected.select(*vectors.drop("vector").columns, "projected.*")


def compute_component_scores(
    scaled: CellMatrix, n_components: int = DEFAULT_SETTINGS.n_components
) -> tuple[DataFrame, dict[str, PrincipalAxes]]:
    """Run PCA separately on each dataset of a scaled matrix. Return the cells with `scores`, and the fitted axes."""
    vectors = materialize(scaled.own_vectors(above_undetected))
    axes = fit_axes(vectors, n_components)
    return project(vectors, axes).drop("residual"), axes


def compute_shared_scores(
    aligned: CellMatrix,
    spaces: DataFrame,
    n_components: int = DEFAULT_SETTINGS.n_components,
) -> DataFrame:
    """Project all cells of a scaled matrix, aligned to `spaces`, onto axes fitted on the `is_reference` cells.

    The reference cells of a space must come from one dataset.
    """
    vectors = materialize(aligned.vectors(above_undetected))
    axes = fit_axes(vectors.where("is_reference"), n_components)

    # Datasets are scaled independently, so each has a different offset for undetected genes.
    origins = collect_zero_offsets(
        spaces.where(col("space").isin(list(axes))), ["space", "dataset"]
    )
    references = dict(
        vectors.where("is_reference").select("dataset", "source").distinct().collect()
    )
    shifted_axes = {
        f"{space}\0{source}": axes[space]._replace(
            mean=axes[space].mean + origins[space, references[space]] - origin
        )
        for (space, source), origin in origins.items()
    }
    return project(vectors, shifted_axes, concat_ws("\0", "dataset", "source"))


def explained_variance(
    spark: SparkSession, axes: Mapping[str, PrincipalAxes]
) -> DataFrame:
    """Return the explained variance, variance ratio and cumulative ratio for each dataset and component."""
    rows = []
    for dataset, fitted in axes.items():
        ratios = np.minimum(fitted.variances / (fitted.total_variance or np.inf), 1)
        columns = zip(
            fitted.variances.tolist(),
            ratios.tolist(),
            np.minimum(ratios.cumsum(), 1).tolist(),
        )
        rows += [
            (dataset, component, *values)
            for component, values in enumerate(columns, start=1)
        ]
    schema = "dataset string, component int, explained_variance double, variance_ratio double, cumulative_ratio double"
    return create_small_table(spark, rows, schema)


def compute_gene_loadings(
    matrix: CellMatrix,
    value: Callable[[Column], Column],
    n_components: int = DEFAULT_SETTINGS.n_components,
    tolerance: float = LOOSE_TOLERANCE,
) -> DataFrame:
    """Return each gene's `mean` and `loadings` from a PCA of the unscaled `value(entry)`, fitted in few passes."""
    axes = fit_axes(
        materialize(matrix.own_vectors(value).select(*CELL_KEY, "vector")),
        n_components,
        tolerance,
    )

    def lookup_loadings(fitted: PrincipalAxes, gene_ids: np.ndarray) -> pa.Array:
        indices = gene_ids[:, 0]
        columns = {
            "mean": fitted.mean[indices],
            "loadings": from_matrix(fitted.loadings[indices]),
        }
        return pa.record_batch(columns).to_struct_array()

    genes = matrix.renumbered().genes.withColumn("vector", array("gene_id"))
    loadings = apply_models(
        genes,
        "dataset",
        axes,
        lookup_loadings,
        "fitted struct<mean: double, loadings: array<double>>",
    )
    return loadings.select("dataset", "gene", "fitted.*")
