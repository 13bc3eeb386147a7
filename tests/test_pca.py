"""Tests for PCA, compared against exact decompositions."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cellmill.operators import blocks, fitted, pca
from cellmill.operators.pca import fit_axes, project
from cellmill.queries import features
from tests import brute_force
from tests.compare import run_duckdb_query


@pytest.fixture(scope="module", params=["odd_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log_matrices(data_dir):
    return brute_force.compute_log_matrices(data_dir)


@pytest.fixture(scope="module")
def scaled_matrices(data_dir, log_matrices):
    scaled = {}
    for name, genes in (
        run_duckdb_query("variable_genes_top", data_dir).to_pandas().groupby("dataset")
    ):
        values = log_matrices[name][genes.gene]
        scaled[name] = ((values - values.mean()) / values.std().replace(0, 1)).clip(
            -10, 10
        )
    return scaled


def test_cell_scores_match_top_principal_components(spark, data_dir, scaled_matrices):
    result = features.pca_cell_scores(spark, data_dir).toPandas().sort_values("cell_id")
    assert set(result.dataset) == set(scaled_matrices)
    for name, cells in result.groupby("dataset"):
        assert list(cells.cell_id) == list(scaled_matrices[name].index)
        matrix = scaled_matrices[name].to_numpy()
        scores = np.stack(cells.scores)
        variances, axes = brute_force.compute_principal_axes(matrix)
        np.testing.assert_allclose(
            np.cov(scores.T), np.diag(variances), rtol=1e-3, atol=1e-8
        )
        np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-9)
        np.testing.assert_allclose(
            np.abs(scores[:, 0]),
            np.abs((matrix - matrix.mean(axis=0)) @ axes[:, 0]),
            atol=1e-3,
        )


def test_explained_variance_matches_eigenvalues(spark, data_dir, scaled_matrices):
    result = (
        features.pca_explained_variance(spark, data_dir)
        .toPandas()
        .sort_values("component")
    )
    assert set(result.dataset) == set(scaled_matrices)
    for name, components in result.groupby("dataset"):
        variances, _ = brute_force.compute_principal_axes(
            scaled_matrices[name].to_numpy()
        )
        ratios = variances / scaled_matrices[name].var().sum()
        expected = np.column_stack(
            [np.arange(len(variances)) + 1, variances, ratios, ratios.cumsum()]
        )
        np.testing.assert_allclose(
            components.drop(columns="dataset"), expected, rtol=1e-3, atol=1e-9
        )


def test_all_datasets_are_projected_onto_reference_axes(spark, data_dir):
    expected = (
        run_duckdb_query("union_feature_vectors", data_dir)
        .to_pandas()
        .sort_values("cell_id")
    )
    result = (
        features.pca_reference_projection(spark, data_dir)
        .toPandas()
        .sort_values("cell_id")
    )
    assert list(result.cell_id) == list(expected.cell_id)
    matrix = np.stack(expected.feature_vector)
    scores = np.stack(result.scores)
    reference = matrix[expected.dataset == "blood_core"]
    centered, (_, axes) = matrix - reference.mean(
        axis=0
    ), brute_force.compute_principal_axes(reference)
    np.testing.assert_allclose(
        (scores**2).sum(axis=1) + result.residual**2, (centered**2).sum(axis=1)
    )
    residuals = np.linalg.norm(centered - centered @ axes @ axes.T, axis=1)
    np.testing.assert_allclose(result.residual, residuals, rtol=0.01, atol=1e-3)
    assert abs(np.corrcoef(scores[:, 0], centered @ axes[:, 0])[0, 1]) > 0.9999


def test_approximate_axes_are_orthonormal_and_capture_near_optimal_variance(
    spark, data_dir, log_matrices
):
    result = features.pca_all_genes_approx(spark, data_dir).toPandas()
    assert set(result.dataset) == {
        name for name, matrix in log_matrices.items() if len(matrix) > 1
    }
    for name, genes in result.groupby("dataset"):
        assert sorted(genes.gene) == list(log_matrices[name].columns)
        matrix, loadings = log_matrices[name][genes.gene].to_numpy(), np.stack(
            genes.loadings
        )
        exact_variances = brute_force.compute_principal_axes(matrix)[0]
        captured_variances = (matrix @ loadings).var(axis=0, ddof=1)
        np.testing.assert_allclose(genes.mean_log, matrix.mean(axis=0))
        np.testing.assert_allclose(
            loadings.T @ loadings, np.eye(len(exact_variances)), atol=1e-9
        )
        assert (
            captured_variances.sum() >= 0.98 * exact_variances.sum()
            and captured_variances[0] >= 0.995 * exact_variances[0]
        )
        assert np.all(np.diff(captured_variances) <= 1e-9)


@pytest.mark.parametrize("max_gram_width", [0, pca.MAX_GRAM_WIDTH])
def test_multi_block_fit_handles_flat_and_degenerate_spectra(
    spark, monkeypatch, max_gram_width
):
    monkeypatch.setattr(pca, "BLOCK_VALUES", 10_000)
    monkeypatch.setattr(pca, "MAX_GRAM_WIDTH", max_gram_width)
    rng = np.random.default_rng(1)
    matrices = {
        "noise": rng.normal(size=(1500, 700)),
        "low rank": rng.normal(size=(80, 2)) @ rng.normal(size=(2, 200)),
        "constant": np.ones((10, 100)),
        "zeros": np.zeros((10, 5)),
        "one row": np.ones((1, 5)),
        "one column": rng.normal(size=(9, 1)),
    }
    records = [
        (name, row) for name, matrix in matrices.items() for row in matrix.tolist()
    ]
    vectors_pdf = pd.DataFrame(records, columns=["dataset", "vector"])
    axes_by_dataset = fit_axes(
        spark.createDataFrame(vectors_pdf).repartition(5),
        n_components=4,
        tolerance=1e-5,
    )
    assert set(axes_by_dataset) == {"noise", "low rank", "constant", "zeros"}
    for name, axes in axes_by_dataset.items():
        variances, _ = brute_force.compute_principal_axes(matrices[name], 4)
        np.testing.assert_allclose(axes.variances, variances, rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(
            axes.loadings.T @ axes.loadings, np.eye(4), atol=1e-9
        )


def test_models_exceeding_broadcast_limit_are_applied_in_batches(spark, monkeypatch):
    monkeypatch.setattr(fitted, "BROADCAST_BYTES", 1)
    vectors_df = spark.range(30).selectExpr(
        "string(id % 3) AS dataset", "array(double(id div 3), 0D) AS vector"
    )
    scores = project(vectors_df, fit_axes(vectors_df)).collect()
    assert sorted(row.scores[0] for row in scores) == pytest.approx(
        np.repeat(np.arange(10) - 4.5, 3)
    )


def test_wide_gram_matrix_aggregation_has_low_memory_overhead():
    matrix = np.random.default_rng(0).normal(size=(20, 2000))
    block = (matrix.shape, np.arange(matrix.size), matrix.ravel(), None)
    tracemalloc.start()
    try:
        moments = blocks._total(
            pca._compute_moments(None, block, block) for _ in range(4)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * 2000 * 2000 * 8
    np.testing.assert_allclose(
        pca._project_moments(matrix.T, *moments)[3],
        8 * matrix.T @ (matrix @ matrix.T),
        atol=1e-6,
    )
