"""Gaussian naive Bayes. Fitting is a single aggregation, and the model is a table that can be saved."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
    var_pop,
    when,
)

from cellmill.models.training import (
    Scorer,
    TrainingSet,
    make_scorer,
    softmax,
    with_prediction,
)
from cellmill.operators.joins import join_group_rows


def _predict_proba(
    model: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray
) -> np.ndarray:
    joint_log_likelihoods = [
        np.log(class_count)
        - 0.5
        * (np.log(variances).sum() + ((rows - means) ** 2 / variances).sum(axis=1))
        for class_count, means, variances in zip(*model)
    ]
    return softmax(np.column_stack(joint_log_likelihoods))


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted class-conditional Gaussian densities."""

    table: DataFrame
    """One row per `problem` and `cell_type`, with `n_cells` and the feature `means` and `variances`."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to `path`, which must not already exist."""
        self.table.write.parquet(path)

    def score(self, cells: DataFrame) -> DataFrame:
        """Replace the `vector` column with `probabilities`."""
        class_stats = sorted(
            self.table.select(
                "problem", "cell_type", "n_cells", "means", "variances"
            ).collect()
        )
        models = {
            problem: tuple(np.array(column) for column in list(zip(*rows))[2:])
            for problem, rows in groupby(class_stats, key=lambda row: row.problem)
        }
        return make_scorer(_predict_proba, models)(cells)

    def predict(self, cells: DataFrame) -> DataFrame:
        """Predict like `fit_and_predict`, using only the fitted model."""
        classes = self.table.groupBy("problem").agg(
            sort_array(collect_list("cell_type")).alias("classes")
        )
        return with_prediction(
            self.score(join_group_rows(cells, classes, ["problem"], self.table.count()))
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Models features as independent Gaussians per class.

    `smoothing` times the largest overall feature variance is added to every variance.
    """

    smoothing: float = 1e-9

    def train(self, cells: DataFrame) -> NaiveBayesModel:
        """Fit a model to rows with `problem`, `cell_type` and `vector` columns."""
        values = cells.select(
            "problem", "cell_type", posexplode("vector").alias("feature", "value")
        )
        moments = values.groupBy("problem", "cell_type", "feature").agg(
            count("*").alias("n_cells"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )

        def weighted_mean(value):
            feature_window = Window.partitionBy("problem", "feature")
            return F.sum(col("n_cells") * value).over(feature_window) / F.sum(
                "n_cells"
            ).over(feature_window)

        stats = moments.withColumn("offset", col("mean") - weighted_mean(col("mean")))
        stats = stats.withColumn(
            "overall", weighted_mean(expr("variance + offset * offset"))
        )
        max_variance = F.max("overall").over(Window.partitionBy("problem"))
        epsilon = self.smoothing * when(max_variance > 0, max_variance).otherwise(1.0)
        smoothed = stats.withColumn("variance", col("variance") + epsilon)
        features = sort_array(collect_list(struct("feature", "mean", "variance")))
        return NaiveBayesModel(
            smoothed.groupBy("problem", "cell_type", "n_cells").agg(
                features["mean"].alias("means"), features["variance"].alias("variances")
            )
        )

    def fit(self, training: TrainingSet) -> Scorer:
        return self.train(training.rows).score
