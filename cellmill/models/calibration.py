"""Probability calibration of support vector machine margins using Platt scaling (Platt, 1999)."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cellmill.models.svm import KernelSvm, SvmModel, compute_margins
from cellmill.models.training import Problem, Scorer, TrainingSet, make_scorer
from cellmill.models.validation import build_fold_training_rows, fold_problem_name
from cellmill.operators.blocks import Fit
from cellmill.operators.splits import assign_folds
from cellmill.workspace import materialize

_MAX_NEWTON_STEPS = 50


def _apply_sigmoids(parameters: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return np.exp(
        -np.logaddexp(
            0, -np.clip(margins * parameters[:, 0] + parameters[:, 1], -500, 500)
        )
    )


def _compute_sigmoid_derivatives(
    machine: SvmModel,
    parameters: np.ndarray,
    targets: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    margins = compute_margins(machine, rows)
    probabilities = _apply_sigmoids(parameters, margins)
    inputs = np.stack([margins, np.ones_like(margins)], axis=-1)
    row_targets = np.where(labels[:, None] == np.arange(margins.shape[1]), *targets)
    gradient = np.einsum("rc,rci->ci", probabilities - row_targets, inputs)
    return gradient, np.einsum(
        "rc,rci,rcj->cij", probabilities * (1 - probabilities), inputs, inputs
    )


def _fit_sigmoids(machine: SvmModel, held_out_problem: Problem) -> Fit[np.ndarray]:
    """Fit a sigmoid slope and intercept per class using Newton's method with step clipping."""
    class_sizes = np.array(held_out_problem.class_sizes)
    # Smooth the targets away from 0 and 1 so the parameters stay finite when a class is perfectly separable.
    targets = np.stack(
        [
            (class_sizes + 1) / (class_sizes + 2),
            1 / (held_out_problem.n_rows - class_sizes + 2),
        ]
    )
    parameters = np.tile([1.0, 0.0], (len(class_sizes), 1))
    for iteration in range(_MAX_NEWTON_STEPS):
        gradient, hessian = yield partial(
            _compute_sigmoid_derivatives, machine, parameters, targets
        )
        step = np.linalg.solve(hessian + 1e-3 * np.eye(2), gradient[..., None])[..., 0]
        parameters = parameters - step / np.maximum(
            1, np.abs(step).max(axis=1, keepdims=True) / (2 * 0.9**iteration)
        )
        if np.abs((step * gradient).sum(axis=1)).max() < 1e-2:
            break
    return parameters


def _predict_proba(
    folds: list[tuple[SvmModel, np.ndarray]], rows: np.ndarray
) -> np.ndarray:
    fold_scores = np.stack(
        [
            _apply_sigmoids(parameters, compute_margins(machine, rows))
            for machine, parameters in folds
        ]
    )
    return (fold_scores / fold_scores.sum(axis=2, keepdims=True)).mean(axis=0)


@dataclass(frozen=True)
class CalibratedSvm:
    """SVM classifier with cross-validated Platt scaling.

    For each fold, an SVM is trained on the other folds and one sigmoid per class is fitted on the held-out fold.
    A cell's probabilities are the sigmoid outputs, normalized to sum to 1 and averaged over the folds.
    """

    svm: KernelSvm = KernelSvm()
    n_folds: int = 3

    def fit(self, training: TrainingSet) -> Scorer:
        folds_df = materialize(assign_folds(training.rows, "problem", self.n_folds))
        fold_class_sizes, parent_names = {}, {}
        for problem, name, label, n in (
            folds_df.groupBy("problem", fold_problem_name(), "label").count().collect()
        ):
            fold_class_sizes.setdefault(
                name, np.zeros(training.problems[problem].n_classes, int)
            )[label] = n
            parent_names[name] = problem

        def build_fold_set(rows: DataFrame, is_held_out: bool) -> TrainingSet:
            """Build one problem per fold, keeping every class of the parent problem even if the fold lacks it."""
            problems = {}
            for name in sorted(fold_class_sizes):
                problem = training.problems[parent_names[name]]
                counts = (
                    fold_class_sizes[name]
                    if is_held_out
                    else problem.class_sizes - fold_class_sizes[name]
                )
                problems[name] = replace(problem, class_sizes=tuple(counts.tolist()))
            return replace(training, rows=rows, problems=problems)

        svm_models = self.svm.machines(
            build_fold_set(
                build_fold_training_rows(folds_df, self.n_folds), is_held_out=False
            )
        )
        held_out_set = build_fold_set(
            folds_df.withColumn("problem", fold_problem_name()), is_held_out=True
        )
        fold_problems = held_out_set.problems
        sigmoid_params = held_out_set.fit(
            lambda name: _fit_sigmoids(svm_models[name], fold_problems[name])
        )
        models = defaultdict(list)
        for name in sorted(sigmoid_params):
            models[parent_names[name]].append((svm_models[name], sigmoid_params[name]))
        return make_scorer(_predict_proba, models)
