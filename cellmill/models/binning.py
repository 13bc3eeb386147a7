"""Quantile binning of features, which reduces the search for tree splits to a histogram aggregation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql.functions import percentile, posexplode

from cellmill.models.training import Problem, Scorer, TrainingSet, make_scorer
from cellmill.operators.blocks import Fit


def _to_bins(edges: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.array(
        [np.searchsorted(*edges_and_values) for edges_and_values in zip(edges, rows.T)],
        dtype=np.uint8,
    )


def cumulative_histograms(
    weights: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    bins: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Return weighted histograms of shape (weight, group, feature, bin), cumulative along the bin axis.

    `bins` has shape (feature, row), `group_ids` has shape (..., row), and each array in `weights` matches `group_ids`.
    """
    group_offsets = group_ids * n_bins
    n_total_bins = n_groups * n_bins
    histograms = np.empty((len(weights), n_groups, len(bins), n_bins))
    for feature, feature_bins in enumerate(bins):
        flat_indices = (group_offsets + feature_bins).ravel()
        for histogram, weight in zip(histograms, weights):
            histogram[:, feature] = np.bincount(
                flat_indices, weight.ravel(), n_total_bins
            ).reshape(n_groups, n_bins)
    return histograms.cumsum(axis=-1)


def argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    """Return the first index of the maximum gain along the last axis, treating rounding differences as ties."""
    return (gains >= (1 - 1e-9) * gains.max(axis=-1, keepdims=True) - 1e-15).argmax(
        axis=-1
    )


@dataclass(frozen=True)
class Binning:
    """Candidate split thresholds from the quantiles of up to roughly `max_rows` rows (see `TrainingSet.bounded`).

    The trees themselves are trained on all rows.
    """

    n_bins: int
    max_rows: int = 100_000

    def edges(self, training: TrainingSet) -> dict[str, np.ndarray]:
        """Return each problem's upper bin edges, with shape (feature, bin), excluding the last bin."""
        sample = training.bounded(self.max_rows)
        values_df = sample.rows.select(
            "problem", posexplode("vector").alias("feature", "value")
        )
        quantiles = percentile(
            "value", [i / self.n_bins for i in range(1, self.n_bins)]
        )
        edges: dict[str, list] = {}
        for problem, _, feature_edges in sorted(
            values_df.groupBy("problem", "feature").agg(quantiles).collect()
        ):
            edges.setdefault(problem, []).append(feature_edges)
        return {
            problem: np.array(problem_edges) for problem, problem_edges in edges.items()
        }

    def fit(
        self,
        training: TrainingSet,
        fit_fn: Callable[[Problem], Fit],
        predict_proba: Callable[[Any, np.ndarray], np.ndarray],
    ) -> Scorer:
        """Run `fit_fn` on blocks of (bins, labels) and return a scorer that calls `predict_proba(model, bins)`."""
        edges = self.edges(training)
        problems = training.problems
        models = training.fit(
            lambda name: fit_fn(problems[name]),
            lambda name, rows: _to_bins(edges[name], rows),
        )
        return make_scorer(
            lambda model_and_edges, rows: predict_proba(
                model_and_edges[0], _to_bins(model_and_edges[1], rows)
            ),
            {name: (model, edges[name]) for name, model in models.items()},
        )
