"""Multiclass gradient-boosted trees on binned features.

Spark ML only supports binary boosting and needs one pass over the data per class, tree and level. Here a
single pass grows one level of every class's tree, always using the residuals of that tree's stage. Row
margins are cached with their blocks, so training time is linear in the number of stages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from cellmill.models.binning import (
    Binning,
    argmax_with_tolerance,
    cumulative_histograms,
)
from cellmill.models.training import Problem, Scorer, TrainingSet, softmax
from cellmill.operators.blocks import Fit, BlockTransform

# Persisting the margins requires a write, so updates are batched over several stages.
_STAGES_PER_REWRITE = 10


class _Stage(NamedTuple):
    splits: np.ndarray
    """Feature index and bin threshold of each internal node in level order, with shape (class, node, 2)."""
    leaves: np.ndarray
    """Leaf values, with shape (class, leaf)."""


def _find_leaf_indices(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf each row reaches in each tree. `splits` has shape (tree, node, 2)."""
    node_indices = np.zeros((len(splits), bins.shape[1]), dtype=np.uint8)
    for level in range(splits.shape[1].bit_length()):
        goes_right = np.zeros(node_indices.shape, dtype=bool)
        for node in range(2**level):
            features, thresholds = splits[:, 2**level - 1 + node].T
            goes_right |= (node_indices == node) & (
                bins[features] > thresholds.astype(np.uint8)[:, None]
            )
        node_indices = node_indices + node_indices + goes_right
    return node_indices


def _find_global_leaf_indices(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the result of `_find_leaf_indices`, offset so that indices are unique across trees."""
    return (splits.shape[1] + 1) * np.arange(len(splits))[:, None] + _find_leaf_indices(
        splits, bins
    )


def _apply_stages(
    stages: list[_Stage],
    bins: np.ndarray,
    labels: np.ndarray | None,
    margins: ArrayLike = 0,
) -> tuple:
    """Return the block with the predictions of `stages` added to its (class, row) margins."""
    return (
        bins,
        labels,
        sum(
            (
                stage.leaves.take(_find_global_leaf_indices(stage.splits, bins))
                for stage in stages
            ),
            margins,
        ),
    )


def _predict_proba(stages: list[_Stage], bins: np.ndarray) -> np.ndarray:
    return softmax(_apply_stages(stages, bins, None)[2].T)


def _compute_gradient_histograms(
    recent: list[_Stage], growing: np.ndarray, n_bins: int, *block: np.ndarray
) -> tuple:
    """Return cumulative residual and Hessian histograms (2, class, leaf, feature, bin) for the `growing` trees."""
    bins, labels, margins = _apply_stages(recent, *block)
    probabilities = softmax(margins.T).T
    leaf_shape = (len(growing), growing.shape[1] + 1)
    gradient_stats = np.stack(
        [
            (labels == np.arange(len(probabilities))[:, None]) - probabilities,
            probabilities * (1 - probabilities),
        ]
    )
    histograms = cumulative_histograms(
        gradient_stats,
        _find_global_leaf_indices(growing, bins),
        leaf_shape[0] * leaf_shape[1],
        bins,
        n_bins,
    )
    return (histograms.reshape(2, *leaf_shape, len(bins), n_bins),)


def _find_best_splits(
    l2_penalty: float, left_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best (feature, threshold) for each class and current leaf, and the Newton steps of both children."""
    child_sums = np.stack([left_sums, left_sums[..., -1:] - left_sums]).reshape(
        2, *left_sums.shape[:3], -1
    )
    newton_steps = child_sums[:, 0] / (np.abs(child_sums[:, 1]) + l2_penalty)
    best_indices = argmax_with_tolerance((newton_steps * child_sums[:, 0]).sum(axis=0))
    best_steps = np.take_along_axis(
        newton_steps, best_indices[None, :, :, None], axis=-1
    )[..., 0]
    return np.stack(np.divmod(best_indices, left_sums.shape[-1]), axis=-1), np.moveaxis(
        best_steps, 0, -1
    )


def _fit_gradient_boosting(
    n_stages: int,
    depth: int,
    learning_rate: float,
    leaf_penalty: float,
    n_bins: int,
    problem: Problem,
) -> Fit[list[_Stage]]:
    empty_splits = np.empty((problem.n_classes, 0, 2), int)
    applied_stages = []
    pending_stages = [_Stage(empty_splits, np.log(problem.class_sizes)[:, None])]
    for _ in range(n_stages):
        if len(pending_stages) == _STAGES_PER_REWRITE:
            yield BlockTransform(partial(_apply_stages, pending_stages))
            applied_stages = applied_stages + pending_stages
            pending_stages = []
        splits = empty_splits
        for _ in range(depth):
            (histograms,) = yield partial(
                _compute_gradient_histograms, pending_stages, splits, n_bins
            )
            level_splits, newton_steps = _find_best_splits(leaf_penalty, histograms)
            splits = np.concatenate([splits, level_splits], axis=1)
        pending_stages = [
            *pending_stages,
            _Stage(splits, learning_rate * newton_steps.reshape(problem.n_classes, -1)),
        ]
    return applied_stages + pending_stages


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted classifier that fits `n_stages` trees per class, minimizing log loss with damped Newton steps."""

    n_stages: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    leaf_penalty: float = 1.0
    binning: Binning = Binning(32)

    def fit(self, training: TrainingSet) -> Scorer:
        fit_fn = partial(
            _fit_gradient_boosting,
            self.n_stages,
            self.depth,
            self.learning_rate,
            self.leaf_penalty,
            self.binning.n_bins,
        )
        return self.binning.fit(training, fit_fn, _predict_proba)
