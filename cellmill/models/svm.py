"""Support vector machine with a radial basis function (RBF) kernel.

The kernel is approximated using a fixed number of landmark cells (the Nystroem method), which makes
training linear in the number of rows. One-vs-rest classifiers are fitted with L-BFGS on a hinge
loss whose gradient is computed as a distributed sum.
"""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import col, explode, var_pop

from cellmill.functions.scalars import lookup_by_group, uniform
from cellmill.models.training import Problem, Scorer, TrainingSet, make_scorer, softmax
from cellmill.operators.blocks import Fit, BlockTransform
from cellmill.operators.ordering import top_rows

log = logging.getLogger(__name__)

# The hinge loss is smoothed over this margin width to make it differentiable everywhere.
_HINGE_SMOOTHING = 0.5
_INVERSE_TEMPERATURE_GRID = np.linspace(0.5, 4.0, 8)
# Problems with up to this many kernel values (128 MB) cache them between passes.
KEPT_KERNEL_VALUES = 16_000_000
# Process the kernel in chunks of this many rows so that each chunk fits in the CPU cache.
_KERNEL_CHUNK_ROWS = 64


class SvmModel(NamedTuple):
    """A fitted SVM. A cell's margins are its kernel values against the landmarks, multiplied by `weights`."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    has_converged: bool = True


def _kernel(gamma: float, landmarks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the RBF kernel between rows and landmarks, plus a constant that acts as an intercept."""
    kernel = 2 * rows @ landmarks.T
    row_sq_norms = (rows**2).sum(axis=1)[:, None]
    landmark_sq_norms = (landmarks**2).sum(axis=1)
    for start in range(0, len(rows), _KERNEL_CHUNK_ROWS):
        chunk = slice(start, start + _KERNEL_CHUNK_ROWS)
        kernel[chunk] = 1 + np.exp(
            -gamma
            * np.maximum(row_sq_norms[chunk] + landmark_sq_norms - kernel[chunk], 0)
        )
    return kernel


def _with_kernel(
    gamma: float, landmarks: np.ndarray, rows: np.ndarray, labels: np.ndarray
) -> tuple:
    return rows, labels, _kernel(gamma, landmarks, rows)


def compute_margins(machine: SvmModel, rows: np.ndarray) -> np.ndarray:
    """Return each row's one-vs-rest margin for every class."""
    return _kernel(machine.gamma, machine.landmarks, rows) @ machine.weights


def _predict_proba(machine: SvmModel, rows: np.ndarray) -> np.ndarray:
    return softmax(machine.sharpness * compute_margins(machine, rows))


def _hinge_loss_and_gradient(
    machine: SvmModel,
    rows: np.ndarray,
    labels: np.ndarray,
    kernel: np.ndarray | None = None,
) -> tuple:
    kernel = (
        _kernel(machine.gamma, machine.landmarks, rows) if kernel is None else kernel
    )
    signs = np.where(labels[:, None] == np.arange(machine.weights.shape[1]), 1.0, -1.0)
    margin_violation = 1 + _HINGE_SMOOTHING / 2 - signs * (kernel @ machine.weights)
    slope = np.clip(margin_violation / _HINGE_SMOOTHING, 0, 1)
    return (
        slope * (margin_violation - slope * _HINGE_SMOOTHING / 2)
    ).sum(), kernel.T @ (-signs * slope)


def _compute_log_losses(
    machine: SvmModel, rows: np.ndarray, labels: np.ndarray, *_
) -> tuple:
    margins = compute_margins(machine, rows)
    label_indices = (np.arange(len(rows)), labels)
    return (
        np.array(
            [
                -np.log(softmax(inv_temperature * margins)[label_indices]).sum()
                for inv_temperature in _INVERSE_TEMPERATURE_GRID
            ]
        ),
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], Fit],
    params: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> Fit[tuple[np.ndarray, bool]]:
    """Run L-BFGS with backtracking and return (solution, converged). `objective` returns a loss and its gradient."""
    loss, gradient = yield from objective(params)
    history, step_size = deque(maxlen=20), 1.0
    for _ in range(max_passes):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(
                np.vdot(param_delta, direction) / np.vdot(param_delta, grad_delta)
            )
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * np.vdot(*history[-1])
                / np.vdot(history[-1][1], history[-1][1])
            )
        for param_delta, grad_delta in history:
            direction = (
                direction
                + (
                    alphas.pop()
                    - np.vdot(grad_delta, direction) / np.vdot(param_delta, grad_delta)
                )
                * param_delta
            )
        if -np.vdot(gradient, direction) <= tolerance * loss:
            return params, True
        new_loss, new_gradient = yield from objective(params + step_size * direction)
        if new_loss < loss:
            history.append((step_size * direction, new_gradient - gradient))
            params = params + step_size * direction
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 3
    return params, False


def _train(
    cost: float,
    tolerance: float,
    max_passes: int,
    problem: Problem,
    gamma: float,
    landmarks: np.ndarray,
) -> Fit[SvmModel]:
    landmark_kernel = _kernel(gamma, landmarks, landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    eigenvalues, eigenvectors = (
        eigenvalues[eigenvalues > 1e-8],
        eigenvectors[:, eigenvalues > 1e-8],
    )
    # Precondition so the objective has similar curvature in all directions, which saves most of the passes.
    curvature = eigenvalues * (1 + cost * eigenvalues * problem.n_rows / len(landmarks))
    basis = eigenvectors / np.sqrt(curvature)

    def objective(params: np.ndarray) -> Fit[tuple[float, np.ndarray]]:
        weights = basis @ params
        loss, loss_grad = yield partial(
            _hinge_loss_and_gradient, SvmModel(gamma, landmarks, weights)
        )
        penalty_grad = landmark_kernel @ weights
        return cost * loss + np.vdot(weights, penalty_grad) / 2, basis.T @ (
            cost * loss_grad + penalty_grad
        )

    if problem.n_rows * len(landmarks) <= KEPT_KERNEL_VALUES:
        yield BlockTransform(partial(_with_kernel, gamma, landmarks))
    initial_params = np.zeros((len(eigenvalues), problem.n_classes))
    best_params, has_converged = yield from _minimize_lbfgs(
        objective, initial_params, tolerance, max_passes
    )
    model = SvmModel(gamma, landmarks, basis @ best_params, has_converged=has_converged)
    (losses,) = yield partial(_compute_log_losses, model)
    return model._replace(sharpness=float(_INVERSE_TEMPERATURE_GRID[losses.argmin()]))


@dataclass(frozen=True)
class KernelSvm:
    """SVM classifier with kernel exp(-gamma * squared distance), where gamma = 1 / (features * variance of all values).

    Probabilities are a softmax of the margins, with the temperature chosen to minimize training log loss.
    """

    cost: float = 1.0
    n_landmarks: int = 512
    tolerance: float = 1e-3
    max_passes: int = 200

    def fit(self, training: TrainingSet) -> Scorer:
        return make_scorer(_predict_proba, self.machines(training))

    def machines(self, training: TrainingSet) -> dict[str, SvmModel]:
        """Fit and return one SVM per problem."""
        values_df = training.rows.select("problem", explode("vector").alias("value"))
        variances = dict(
            values_df.groupBy("problem").agg(var_pop("value").cast("float")).collect()
        )
        landmarks = self._landmarks(training)
        problems = training.problems
        gammas = {
            name: 1 / (problem.n_features * variances[name] or 1.0)
            for name, problem in problems.items()
        }
        fit_fn = partial(_train, self.cost, self.tolerance, self.max_passes)
        models = training.fit(
            lambda name: fit_fn(problems[name], gammas[name], np.array(landmarks[name]))
        )
        for name in (name for name, model in models.items() if not model.has_converged):
            log.warning(
                "The support vector machine for %s has not converged in %d passes.",
                name,
                self.max_passes,
            )
        return models

    def _landmarks(self, training: TrainingSet) -> dict[str, list]:
        """Sample landmark cells with an equal quota per class so that rare classes are represented."""
        candidates_df = top_rows(
            training.rows,
            ["problem", "label"],
            [uniform("cell_id")],
            self.n_landmarks // 2,
            "place",
        )
        class_quotas = {
            name: max(1, self.n_landmarks // problem.n_classes)
            for name, problem in training.problems.items()
        }
        landmarks_df = candidates_df.where(
            col("place") <= lookup_by_group("problem", class_quotas)
        ).select("problem", "cell_id", "vector")
        landmarks = defaultdict(list)
        for problem, _, vector in sorted(landmarks_df.collect()):
            landmarks[problem].append(vector)
        return landmarks
