"""Training sets and utilities shared by all classifiers.

Every row belongs to a `problem`, and one model is trained per problem. Folds and benchmark
runs are represented as problems, so they are all trained together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from cellmill.functions.scalars import lookup_by_group, uniform
from cellmill.functions.vectors import from_matrix, to_matrix
from cellmill.operators.blocks import Fit, Model, fit_in_blocks, fit_in_tasks
from cellmill.operators.fitted import apply_models
from cellmill.operators.joins import join_group_rows, create_small_table
from cellmill.workspace import materialize

BLOCK_ROWS = 16_384
# Multiple problems already keep the cores busy, so each one with up to this many blocks is fitted in a single task.
_BLOCKS_PER_TASK = 4

Scorer = Callable[[DataFrame], DataFrame]
"""Takes rows with a `problem` column and replaces `vector` with `probabilities`, in class order."""


@dataclass(frozen=True)
class Problem:
    """Feature count and class sizes of one classification problem."""

    n_features: int
    class_sizes: tuple[int, ...]

    @property
    def n_classes(self) -> int:
        return len(self.class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    def class_limit(self, max_rows: int) -> float:
        """Return the per-class row cap that keeps the total row count within `max_rows`."""
        sorted_sizes = sorted(self.class_sizes)
        return max(
            (max_rows - sum(sorted_sizes[:n])) / len(sorted_sizes[n:])
            for n in range(self.n_classes)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labeled feature vectors for any number of problems."""

    rows: DataFrame
    """Columns `problem`, `cell_id`, `cell_type`, `vector` and `label` (the cell's class index)."""
    problems: Mapping[str, Problem]
    """Trainable problems, meaning those with at least two classes. `rows` contains only these."""
    classes: DataFrame
    """The sorted `classes` of every `problem`."""
    n_classes: int
    """Total number of classes across all problems."""

    @classmethod
    def of(cls, cells: DataFrame) -> TrainingSet:
        """Build from rows of `problem`, `cell_id`, `cell_type` and a dense `vector`. The input is scanned several times."""
        class_stats = (
            cells.groupBy("problem", "cell_type")
            .agg(count("*"), F.max(F.size("vector")))
            .collect()
        )
        class_rows, problems = [], {}
        for name, rows in groupby(sorted(class_stats), key=lambda row: row.problem):
            _, labels, class_sizes, vector_sizes = zip(*rows)
            class_rows.append((name, labels))
            if len(labels) > 1:
                problems[name] = Problem(max(vector_sizes), class_sizes)
        classes_df = create_small_table(
            cells.sparkSession, class_rows, "problem string, classes array<string>"
        )
        labeled_df = join_group_rows(
            cells, classes_df.where("size(classes) > 1"), ["problem"], len(class_stats)
        ).selectExpr(
            "problem",
            "cell_id",
            "cell_type",
            "vector",
            "int(array_position(classes, cell_type) - 1) AS label",
        )
        return cls(labeled_df, problems, classes_df, len(class_stats))

    def with_classes(self, cells: DataFrame) -> DataFrame:
        """Add the `classes` of each row's problem, dropping rows whose problem is not in this training set."""
        return join_group_rows(cells, self.classes, ["problem"], self.n_classes)

    def bounded(self, max_rows: int) -> TrainingSet:
        """Cap each problem at roughly `max_rows` rows. Only the largest classes are downsampled, preserving rare ones."""
        if all(problem.n_rows <= max_rows for problem in self.problems.values()):
            return self
        fractions = {
            f"{label} {name}": problem.class_limit(max_rows) / size
            for name, problem in self.problems.items()
            for label, size in enumerate(problem.class_sizes)
        }
        keyed_df = self.rows.withColumn("class_key", concat_ws(" ", "label", "problem"))
        sampled_df = materialize(
            keyed_df.where(
                uniform("cell_id", "label") < lookup_by_group("class_key", fractions)
            ).drop("class_key")
        )
        sampled_sizes = {
            (name, label): size
            for name, label, size in sampled_df.groupBy("problem", "label")
            .count()
            .collect()
        }
        problems = {
            name: replace(
                problem,
                class_sizes=tuple(
                    sampled_sizes.get((name, label), 0)
                    for label in range(problem.n_classes)
                ),
            )
            for name, problem in self.problems.items()
        }
        return replace(self, rows=sampled_df, problems=problems)

    def fit(
        self,
        fit_fn: Callable[[str], Fit[Model]],
        transform_features: Callable[[str, np.ndarray], np.ndarray] | None = None,
    ) -> dict[str, Model]:
        """Run `fit_fn(problem)` on reproducible random blocks of (features, labels), applying `transform_features` if given."""

        def to_block(name: str, rows: pa.Table) -> tuple:
            features, labels = _to_features_and_labels(rows)
            return (
                transform_features(name, features) if transform_features else features
            ), labels

        n_blocks = {
            name: math.ceil(problem.n_rows / BLOCK_ROWS)
            for name, problem in self.problems.items()
        }
        fit_fns = {name: partial(fit_fn, name) for name in n_blocks}
        blocks_per_task = _BLOCKS_PER_TASK if len(n_blocks) > 1 else 1
        return fit_in_blocks(
            self._keyed(), n_blocks, to_block, fit_fns, task_blocks=blocks_per_task
        )

    def fit_sequentially(
        self, fit_fn: Callable[..., Model], max_rows: int
    ) -> dict[str, Model]:
        """Run `fit_fn(problem, features, labels)` on each problem's `bounded` sample, using one task per problem."""
        sample = self.bounded(max_rows)
        problems = sample.problems
        return fit_in_tasks(
            sample._keyed(),
            list(problems),
            lambda name, rows: fit_fn(problems[name], *_to_features_and_labels(rows)),
        )

    def _keyed(self) -> DataFrame:
        return self.rows.selectExpr(
            "problem AS key", "xxhash64(cell_id) AS draw", "cell_id", "label", "vector"
        )


def _to_features_and_labels(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("cell_id")
    return to_matrix(rows["vector"]), rows["label"].to_numpy()


class Classifier(Protocol):
    """A classification algorithm and its hyperparameters."""

    def fit(self, training: TrainingSet) -> Scorer:
        """Train a model for each of `training.problems`."""


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def make_scorer(
    predict_proba: Callable[[Any, np.ndarray], np.ndarray], models: Mapping[str, Any]
) -> Scorer:
    """Build a scorer that calls `predict_proba(model, matrix)` on batches of vectors, using their problem's model."""

    def score_batch(model: Any, rows: np.ndarray) -> pa.Array:
        return from_matrix(predict_proba(model, rows))

    return lambda cells: apply_models(
        cells, "problem", models, score_batch, "probabilities array<double>"
    ).drop("vector")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the most probable class as `predicted_label` and its probability as `confidence`. Ties go to the first class."""
    return scored_df.selectExpr(
        "*",
        "get(classes, int(array_position(probabilities, array_max(probabilities))) - 1) AS predicted_label",
        "array_max(probabilities) AS confidence",
    )


def fit_and_predict(
    classifier: Classifier, training: TrainingSet, cells: DataFrame
) -> DataFrame:
    """Fit the classifier and replace each cell's `vector` with `classes`, `probabilities`, `predicted_label` and `confidence`.

    Cells whose problem has no training rows are dropped.
    """
    is_trainable = col("problem").isin(list(training.problems))
    scored_df = (
        cells.where(~is_trainable)
        .drop("vector")
        .withColumn("probabilities", lit([1.0]))
    )
    if training.problems:
        scored_df = classifier.fit(training)(cells.where(is_trainable)).unionByName(
            scored_df
        )
    return with_prediction(training.with_classes(scored_df))
