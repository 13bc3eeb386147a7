"""Multiclass AdaBoost with decision stumps (SAMME; Zhu, Zou, Rosset and Hastie, 2009)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from cellmill.models.binning import (
    Binning,
    argmax_with_tolerance,
    cumulative_histograms,
)
from cellmill.models.training import Problem, Scorer, TrainingSet
from cellmill.operators.blocks import Fit


class _Stump(NamedTuple):
    feature: int
    cut: int
    low_class: int
    high_class: int
    say: float


def _compute_votes(
    stumps: list[_Stump], n_classes: int, bins: np.ndarray
) -> np.ndarray:
    votes = np.zeros((n_classes, bins.shape[1]))
    for stump in stumps:
        is_high = bins[stump.feature] > stump.cut
        votes[stump.low_class] += stump.say * ~is_high
        votes[stump.high_class] += stump.say * is_high
    return votes


def _compute_weight_histograms(
    stumps: list[_Stump],
    n_classes: int,
    n_bins: int,
    offset: float,
    bins: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    """Compute cumulative histograms of the sample weights per class.

    Each weight is recomputed from the votes for the row's true class, so no state is kept between passes.
    """
    is_class = labels == np.arange(n_classes)[:, None]
    weights = np.exp(
        offset - (_compute_votes(stumps, n_classes, bins) * is_class).sum(axis=0)
    )
    return tuple(cumulative_histograms(weights[None], labels, n_classes, bins, n_bins))


def _predict_proba(model: tuple[list[_Stump], int], bins: np.ndarray) -> np.ndarray:
    votes = _compute_votes(*model, bins)
    return (votes / votes.sum(axis=0)).T


def _weighted_purity(class_weights: np.ndarray) -> np.ndarray:
    """Return a leaf's total weight minus its weighted Gini impurity."""
    return (class_weights**2).sum(axis=0) / np.maximum(class_weights.sum(axis=0), 1e-12)


def _find_best_stump(left: np.ndarray) -> tuple:
    """Return the best Gini split's feature, threshold, two leaf classes, weighted error rate and total weight."""
    right = np.maximum(left[:, :, -1:] - left, 0)
    feature, threshold = divmod(
        int(
            argmax_with_tolerance(
                (_weighted_purity(left) + _weighted_purity(right)).ravel()
            )
        ),
        left.shape[2],
    )
    leaves = np.stack([left[:, feature, threshold], right[:, feature, threshold]])
    return (
        feature,
        threshold,
        *leaves.argmax(axis=1).tolist(),
        1 - leaves.max(axis=1).sum() / leaves.sum(),
        leaves.sum(),
    )


def _fit_adaboost(
    n_stumps: int, n_bins: int, problem: Problem
) -> Fit[tuple[list[_Stump], int]]:
    stumps, offset = [], -math.log(problem.n_rows)
    for _ in range(n_stumps):
        (histograms,) = yield partial(
            _compute_weight_histograms, stumps, problem.n_classes, n_bins, offset
        )
        *split, error, total_weight = _find_best_stump(histograms)
        alpha = math.log((problem.n_classes - 1) * (1 - error) / max(error, 1e-12))
        if alpha > 0 or not stumps:
            stumps.append(_Stump(*split, max(alpha, 1e-12)))
        if alpha < 1e-12 or error < 1e-12:
            break
        # Renormalize so that the next round's sample weights sum to 1.
        offset -= math.log(total_weight * (error + (1 - error) * math.exp(-alpha)))
    return stumps, problem.n_classes


@dataclass(frozen=True)
class AdaBoost:
    """Fits up to `n_stumps` stumps, one per pass over the data. Class probabilities are the normalized weighted votes."""

    n_stumps: int = 50
    binning: Binning = Binning(64)

    def fit(self, training: TrainingSet) -> Scorer:
        return self.binning.fit(
            training,
            partial(_fit_adaboost, self.n_stumps, self.binning.n_bins),
            _predict_proba,
        )
