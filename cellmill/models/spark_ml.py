"""Wrappers around Spark ML's built-in classifiers."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellmill.models.training import Problem, Scorer, TrainingSet
from cellmill.operators.joins import union_all
from cellmill.settings import SEED
from cellmill.workspace import checkpoint, run_concurrently, materialize

_TARGET_TASK_COUNT = 16


def _choose_num_partitions(n_rows: int, worth_a_task: int, enough_tasks: int) -> int:
    """Choose a partition count that limits scheduling overhead for small problems and partition size for large ones.

    The count never depends on the cluster, because resampling results depend on the partitioning.
    """
    return math.ceil(max(min(n_rows / worth_a_task, enough_tasks), n_rows / 250_000))


def _fit_per_problem(
    make_estimator: Callable[[Problem], Estimator],
    training: TrainingSet,
    worth_a_task: int = 8192,
    enough_tasks: int = _TARGET_TASK_COUNT,
) -> dict[str, Model]:
    def fit_problem(name: str) -> Model:
        problem = training.problems[name]
        n_partitions = _choose_num_partitions(
            problem.n_rows, worth_a_task, enough_tasks
        )
        problem_df = training.rows.where(col("problem") == name).repartition(
            n_partitions, "cell_id"
        )
        label = col("label").alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": problem.n_classes}},
        )
        train_df = problem_df.sortWithinPartitions("cell_id").select(
            label, array_to_vector("vector").alias("features")
        )
        return make_estimator(problem).fit(checkpoint(train_df))

    return dict(
        zip(
            training.problems,
            run_concurrently(
                training.rows.sparkSession, fit_problem, training.problems
            ),
        )
    )


def _make_scorer(models: dict[str, Model], are_large: bool = False) -> Scorer:
    def score(cells: DataFrame) -> DataFrame:
        def score_problem(name: str) -> DataFrame:
            problem_df = cells.where(col("problem") == name).withColumn(
                "features", array_to_vector("vector")
            )
            probabilities = vector_to_array("probability").alias("probabilities")
            scored_df = (
                models[name]
                .transform(problem_df)
                .select(*cells.drop("vector").columns, probabilities)
            )
            # Models are serialized into the query plan, and several forests would make a single plan too large.
            return (
                materialize(scored_df) if are_large and len(models) > 1 else scored_df
            )

        return union_all(run_concurrently(cells.sparkSession, score_problem, models))

    return score


@dataclass(frozen=True)
class LogisticRegression:
    """Multinomial logistic regression on unscaled features, minimizing `cost` * total log loss + ||weights||^2 / 2."""

    cost: float = 1.0
    max_iterations: int = 1000

    def fit(self, training: TrainingSet) -> Scorer:
        return _make_scorer(_fit_per_problem(self._estimator, training))

    def coefficients(
        self, training: TrainingSet
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Fit each problem and return its (class, feature) coefficient matrix and intercepts."""
        models = _fit_per_problem(self._estimator, training).items()
        return {
            name: (model.coefficientMatrix.toArray(), model.interceptVector.toArray())
            for name, model in models
        }

    def _estimator(self, problem: Problem) -> Estimator:
        # Spark averages the loss over the rows, so divide the regularization parameter by the row count.
        return classification.LogisticRegression(
            family="multinomial",
            regParam=1 / (self.cost * problem.n_rows),
            standardization=False,
            maxIter=self.max_iterations,
        )


@dataclass(frozen=True)
class DecisionTree:
    """Decision tree classifier that splits on Gini impurity."""

    max_depth: int = 10
    n_bins: int = 64

    def fit(self, training: TrainingSet) -> Scorer:
        return _make_scorer(_fit_per_problem(self._estimator, training))

    def _estimator(self, _: Problem) -> Estimator:
        return classification.DecisionTreeClassifier(
            maxDepth=self.max_depth, maxBins=self.n_bins, seed=SEED
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest of deep trees trained on bootstrap samples, with a random feature subset at each split."""

    n_trees: int = 100
    max_depth: int = 30
    max_training_rows: int = 100_000
    """Above this many rows, the largest classes are downsampled, because unpruned trees grow with the row count."""

    def fit(self, training: TrainingSet) -> Scorer:
        sample = training.bounded(self.max_training_rows)
        # Every partition builds and shuffles a histogram for each node of each tree, regardless of its row count.
        # Forests trained concurrently already saturate the cores, so each needs only a few partitions.
        target_task_count = 3 if len(training.problems) > 1 else _TARGET_TASK_COUNT
        models = _fit_per_problem(
            self._estimator, sample, worth_a_task=1024, enough_tasks=target_task_count
        )
        return _make_scorer(models, are_large=True)

    def _estimator(self, _: Problem) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            checkpointInterval=-1,
            rawPredictionCol="",
            seed=SEED,
        )
