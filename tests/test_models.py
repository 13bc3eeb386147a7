"""Tests for the classifiers: held-out accuracy, degenerate training sets, and correctness of the custom models."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from cellmill.models import CLASSIFIERS, training
from cellmill.models.adaboost import AdaBoost
from cellmill.models.binning import Binning
from cellmill.models.boosting import GradientBoosting
from cellmill.models.calibration import CalibratedSvm
from cellmill.models.networks import (
    NeuralNetwork,
    NetworkConfig,
    forward,
    initialize_layers,
)
from cellmill.models.svm import KernelSvm
from cellmill.models.training import Problem, TrainingSet, fit_and_predict, softmax
from cellmill.models.voting import NearestNeighbors
from cellmill.operators.joins import create_small_table
from cellmill.queries import catalog, classification
from cellmill.workspace import materialize
from tests import brute_force
from tests.compare import run_duckdb_query

# Maximum allowed accuracy drop for each model, relative to the nearest-centroid baseline.
TOLERANCES = {
    "nearest_neighbors": 0.05,
    "naive_bayes": 0.05,
    "logistic_regression": 0.07,
    "random_forest": 0.07,
    "kernel_svm": 0.07,
    "neural_network": 0.08,
    "deep_network": 0.1,
    "gradient_boosting": 0.15,
    "convolutional_network": 0.15,
    "decision_tree": 0.25,
    "adaboost": 0.5,
}
CELLS_SCHEMA = "problem string, cell_id bigint, cell_type string, vector array<double>"


class Atlas(NamedTuple):
    train: pd.DataFrame
    test: pd.DataFrame
    classes: np.ndarray
    yardstick: float


@pytest.fixture(scope="module")
def atlas(medium_data):
    train = (
        run_duckdb_query("training_cells", medium_data)
        .to_pandas()
        .sort_values("cell_id", ignore_index=True)
    )
    valid_cells = run_duckdb_query("usable_cells", medium_data).to_pandas()
    test = valid_cells.query("study != 'anchor'").sort_values(
        "cell_id", ignore_index=True
    )
    test["is_judged"] = test.cell_type.isin(train.cell_type)
    baseline_labels = brute_force.predict_nearest_centroid(
        np.stack(train.vector), train.cell_type.to_numpy(), np.stack(test.vector)
    )
    return Atlas(
        train,
        test,
        np.unique(train.cell_type),
        (baseline_labels == test.cell_type)[test.is_judged].mean(),
    )


def fit_predict_proba(
    spark, classifier, points: np.ndarray, labels: np.ndarray, n_partitions: int = 2
) -> np.ndarray:
    """Fit the classifier on the points and return its class probabilities for the same points."""
    rows = [
        ("p", cell_id, str(label), point)
        for cell_id, (label, point) in enumerate(zip(labels, points.tolist()))
    ]
    cells_df = create_small_table(spark, rows, CELLS_SCHEMA).repartition(n_partitions)
    predictions = fit_and_predict(
        classifier, TrainingSet.of(cells_df), cells_df
    ).toPandas()
    return np.stack(predictions.sort_values("cell_id").probabilities)


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_held_out_accuracy(spark, medium_data, atlas, side_by_side, model):
    result = side_by_side(
        lambda model: catalog()[f"classify_{model}"](spark, medium_data).toPandas()
    )
    result = result.sort_values("cell_id", ignore_index=True)
    assert result.cell_id.equals(atlas.test.cell_id)
    accuracy = (result.predicted_label == atlas.test.cell_type)[
        atlas.test.is_judged
    ].mean()
    assert accuracy >= atlas.yardstick - TOLERANCES[model]
    if "probabilities" in result:
        probabilities = np.stack(result.probabilities)
        np.testing.assert_allclose(probabilities.sum(axis=1), 1)
        np.testing.assert_array_equal(
            result.predicted_label, atlas.classes[probabilities.argmax(axis=1)]
        )
        np.testing.assert_array_equal(result.confidence, probabilities.max(axis=1))


@pytest.mark.parametrize("model", [*CLASSIFIERS, "calibrated"])
def test_degenerate_training_sets(spark, side_by_side, model):
    problems = {
        "one cell": [("a", [1.0, 2.0])],
        "two cells": [("a", [-3.0, 0.0]), ("b", [3.0, 0.0])],
        "no signal": [("a", [1.0]), ("b", [1.0]), ("c", [1.0])],
        "wild value": [("a", [0.0, 1e30]), ("b", [1.0, 0.0]), ("b", [2.0, 0.0])],
    }
    rows = [
        (name, cell_id, *row)
        for name, cells in problems.items()
        for cell_id, row in enumerate(cells)
    ]
    cells_df = create_small_table(
        spark,
        [*rows, ("two cells", 9, None, [-1e30, 1e30]), ("untrained", 0, None, [0.0])],
        CELLS_SCHEMA,
    )

    def predict(model: str) -> list:
        classifier = CLASSIFIERS.get(model, CalibratedSvm())
        return fit_and_predict(
            classifier,
            TrainingSet.of(create_small_table(spark, rows, CELLS_SCHEMA)),
            cells_df,
        ).collect()

    result = side_by_side(predict)
    assert len(result) == len(rows) + 1
    for row in result:
        assert row.classes == sorted({label for label, _ in problems[row.problem]})
        assert len(row.probabilities) == len(row.classes) and sum(
            row.probabilities
        ) == pytest.approx(1)
        assert row.predicted_label in row.classes


@pytest.fixture(scope="module")
def rings():
    points = np.random.default_rng(5).normal(size=(400, 2))
    return points, np.digitize(np.linalg.norm(points, axis=1), [0.9, 1.5])


@pytest.mark.parametrize(
    "classifier",
    [AdaBoost(n_stumps=8), GradientBoosting(n_stages=11), KernelSvm(max_passes=8)],
)
def test_multi_block_training_matches_single_block(
    spark, monkeypatch, rings, classifier
):
    expected = fit_predict_proba(spark, classifier, *rings)
    monkeypatch.setattr(training, "BLOCK_ROWS", 30)
    np.testing.assert_allclose(
        fit_predict_proba(spark, classifier, *rings, n_partitions=5),
        expected,
        atol=1e-4,
    )


def test_small_folds_train_without_a_spark_job_per_iteration(spark, monkeypatch, rings):
    booster, (points, labels) = GradientBoosting(n_stages=11), rings
    expected = fit_predict_proba(spark, booster, points, labels)
    monkeypatch.setattr(training, "BLOCK_ROWS", 150)
    monkeypatch.setattr("cellmill.operators.blocks._add_up", None)
    rows = [
        (fold, cell_id, str(label), points[cell_id].tolist())
        for fold in "ab"
        for cell_id, label in enumerate(labels)
    ]
    cells_df = create_small_table(spark, rows, CELLS_SCHEMA)
    result = (
        fit_and_predict(booster, TrainingSet.of(cells_df), cells_df)
        .toPandas()
        .sort_values(["problem", "cell_id"])
    )
    np.testing.assert_allclose(
        np.stack(result.probabilities), np.vstack([expected, expected]), atol=1e-9
    )


@pytest.mark.parametrize(
    "classifier",
    [KernelSvm(), NeuralNetwork(NetworkConfig(hidden=(64, 32), epochs=150))],
    ids=type,
)
def test_learns_nonlinear_boundaries_across_blocks(
    spark, monkeypatch, rings, classifier
):
    monkeypatch.setattr(training, "BLOCK_ROWS", 100)
    assert (
        np.mean(fit_predict_proba(spark, classifier, *rings).argmax(axis=1) == rings[1])
        > 0.93
    )


@pytest.mark.parametrize(
    "classifier",
    [replace(CLASSIFIERS["random_forest"], n_trees=5), CLASSIFIERS["deep_network"]],
)
def test_randomized_models_are_deterministic_across_partitionings(
    spark, rings, classifier
):
    first, second = (
        fit_predict_proba(spark, classifier, *rings, n_partitions=n) for n in (2, 7)
    )
    np.testing.assert_array_equal(first.argmax(axis=1), second.argmax(axis=1))
    np.testing.assert_allclose(first, second, rtol=0, atol=1e-12)


def create_imbalanced_cells(spark, n_common: int, n_rare: int, seed: int):
    """Create a DataFrame of well-separated cells with two majority classes and one minority class."""
    labels = np.append(np.arange(n_common) % 2, np.full(n_rare, 2))
    points = 3 * np.random.default_rng(0).normal(size=(3, 12))[labels]
    points += np.random.default_rng(seed).normal(size=points.shape)
    rows = [
        ("p", cell_id, str(label), point)
        for cell_id, (label, point) in enumerate(zip(labels, points.tolist()))
    ]
    return materialize(create_small_table(spark, rows, CELLS_SCHEMA))


@pytest.mark.parametrize(
    ("model", "changes"),
    [
        *(
            (name, {})
            for name in (
                "convolutional_network",
                "deep_network",
                "neural_network",
                "random_forest",
            )
        ),
        *(
            (name, {"max_training_rows": 2000})
            for name in ("neural_network", "random_forest")
        ),
    ],
)
def test_minority_class_recall_under_extreme_imbalance(
    spark, side_by_side, model, changes
):
    def compute_recall(model: str, changes: dict) -> float:
        train_df = create_imbalanced_cells(spark, 30_000, 10, seed=1)
        test_df = create_imbalanced_cells(spark, 0, 100, seed=2)
        predictions_df = fit_and_predict(
            replace(CLASSIFIERS[model], **changes), TrainingSet.of(train_df), test_df
        )
        return np.mean([row.predicted_label == "2" for row in predictions_df.collect()])

    assert side_by_side(compute_recall) >= 0.8


def test_row_limit_downsamples_only_the_largest_classes():
    assert Problem(1, (5, 1000, 40, 300)).class_limit(245) == 100
    assert Problem(1, (5, 40)).class_limit(245) >= 40


def test_gradient_boosting_matches_sequential_implementation(spark, rings):
    points, labels = rings
    booster = GradientBoosting(n_stages=12, binning=Binning(8))
    edges = np.quantile(points, np.arange(1, 9) / 8, axis=0)
    split_masks = [
        points[:, feature] <= edge for feature in range(2) for edge in edges[:, feature]
    ]

    def fit_predict_tree(
        node_mask: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        def compute_leaf_value(mask: np.ndarray) -> float:
            return residuals[mask].sum() / (hessians[mask].sum() + booster.leaf_penalty)

        if not depth:
            return node_mask * compute_leaf_value(node_mask)
        splits = [
            (node_mask & is_left, node_mask & ~is_left) for is_left in split_masks
        ]
        best_split = max(
            splits,
            key=lambda split: round(
                sum(compute_leaf_value(mask) * residuals[mask].sum() for mask in split),
                9,
            ),
        )
        return sum(
            fit_predict_tree(mask, residuals, hessians, depth - 1)
            for mask in best_split
        )

    margins = np.tile(np.log(np.bincount(labels)), (len(labels), 1))
    root_mask = np.ones(len(labels), bool)
    for _ in range(booster.n_stages):
        for label, p in enumerate(softmax(margins).T):
            updates = fit_predict_tree(
                root_mask, (labels == label) - p, p * (1 - p), booster.depth
            )
            margins[:, label] += booster.learning_rate * updates
    np.testing.assert_allclose(
        fit_predict_proba(spark, booster, points, labels), softmax(margins), atol=1e-9
    )


def test_svm_warns_when_not_converged(spark, rings, caplog):
    fit_predict_proba(spark, KernelSvm(max_passes=1), *rings)
    assert "has not converged" in caplog.text


def test_nearest_neighbors_supports_approximate_search(spark, rings):
    exact, approximate = (
        fit_predict_proba(spark, NearestNeighbors(recall=recall), *rings)
        for recall in (None, 0.8)
    )
    assert 0.8 <= np.mean((exact == approximate).all(axis=1)) < 1


def test_logistic_regression_minimizes_summed_loss_with_l2_penalty(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(3, size=40)
    points = (np.eye(3)[labels] + rng.normal(size=(40, 3))) * [0.2, 1, 2]
    weights = np.zeros((3, 3))
    intercepts = np.zeros(3)
    for _ in range(20_000):
        errors = softmax(points @ weights + intercepts) - np.eye(3)[labels]
        weights = weights - 0.005 * (points.T @ errors + weights)
        intercepts = intercepts - 0.005 * errors.sum(axis=0)
    actual = fit_predict_proba(
        spark, CLASSIFIERS["logistic_regression"], points, labels
    )
    np.testing.assert_allclose(
        actual, softmax(points @ weights + intercepts), atol=2e-3
    )


def test_backpropagation_matches_finite_differences():
    config = NetworkConfig(filters=(3, 2), hidden=(4,), epochs=1)
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(size=layer.shape)
        for layer in initialize_layers(config, Problem(15, (1, 1)))
    ]
    inputs = rng.normal(size=(5, 15))
    output_gradient = rng.normal(size=(5, 2))
    gradient = output_gradient
    for layer, (backward, activation_mask) in zip(
        reversed(layers), reversed(forward(config, layers, inputs)[1])
    ):
        gradient, weight_gradient = backward(gradient * activation_mask)
        perturbation = 1e-7 * rng.normal(size=layer.shape)
        perturbed_layers = [
            other + perturbation if other is layer else other for other in layers
        ]
        output_delta = (
            forward(config, perturbed_layers, inputs)[0]
            - forward(config, layers, inputs)[0]
        )
        assert (output_delta * output_gradient).sum() == pytest.approx(
            (weight_gradient * perturbation).sum(), rel=1e-4
        )


def test_cross_validation_holds_out_every_cell_once(spark, medium_data, atlas):
    result = (
        classification.cross_validate_model(spark, medium_data)
        .orderBy("cell_id")
        .toPandas()
    )
    assert result.cell_id.equals(atlas.train.cell_id)
    for _, cells in [("all", result), *result.groupby("cell_type")]:
        assert np.ptp(np.bincount(cells.fold, minlength=5)) <= 1
    accuracies = (
        (result.predicted_label == result.cell_type).groupby(result.fold).mean()
    )
    np.testing.assert_allclose(result.fold_accuracy, result.fold.map(accuracies))
    np.testing.assert_allclose(result.cv_mean, accuracies.mean())
    np.testing.assert_allclose(result.cv_std, accuracies.std(ddof=0))
    assert atlas.yardstick - 0.08 <= accuracies.mean() < 0.99


def test_calibrated_probabilities_match_accuracy(spark, medium_data, atlas):
    result = classification.calibrate_margin_classifier(spark, medium_data).toPandas()
    pivoted = result.pivot(index="cell_id", columns="class_label", values="probability")
    assert list(pivoted.index) == list(atlas.test.cell_id) and list(
        pivoted.columns
    ) == list(atlas.classes)
    np.testing.assert_allclose(pivoted.sum(axis=1), 1)
    probabilities = pivoted.to_numpy()[atlas.test.is_judged]
    one_hot_labels = (
        atlas.test.cell_type[atlas.test.is_judged].to_numpy()[:, None] == atlas.classes
    )
    class_priors = atlas.train.cell_type.value_counts(normalize=True)[
        atlas.classes
    ].to_numpy()
    assert (
        abs(
            probabilities.max(axis=1).mean()
            - np.mean(probabilities.argmax(axis=1) == one_hot_labels.argmax(axis=1))
        )
        < 0.15
    )
    assert (
        np.square(probabilities - one_hot_labels).mean()
        < np.square(class_priors - one_hot_labels).mean() / 2
    )
