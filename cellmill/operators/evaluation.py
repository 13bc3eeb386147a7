"""Classification metrics derived from the label counts in a prediction log.

A log has a row per `run_name`, `model`, `stage` ('train', 'cv' or 'test') and `cell_id`, with
`true_label`, `predicted_label`, the `fold` of 'cv' rows, and optional class `scores`. It may contain
duplicate rows. A run's classes are the true labels of its training rows, and a row is evaluated only
if both its true and predicted labels are among those classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from cellmill.functions.scalars import is_finite, safe_divide
from cellmill.workspace import materialize

MODEL_KEY = ["run_name", "model"]
CLASS_KEY = [*MODEL_KEY, "cell_type"]
LABEL_COLUMNS = ["true_label", "predicted_label"]
CLASS_METRICS = ["precision", "recall", "f1_score", "specificity"]


@dataclass(frozen=True)
class ConfusionCounts:
    """Counts of each (true, predicted) label pair, aggregated from a prediction log in one pass."""

    counts: DataFrame
    """`n_cells` per run, model, stage, fold and label pair, with the run's sorted `classes`."""

    @classmethod
    def of(cls, log: DataFrame) -> ConfusionCounts:
        keys = [*MODEL_KEY, "stage", "fold", *LABEL_COLUMNS]
        counts = (
            log.select("cell_id", *keys)
            .distinct()
            .groupBy(*keys)
            .agg(count("*").alias("n_cells"))
        )
        classes = collect_set(expr("IF(stage = 'train', true_label, NULL)")).over(
            Window.partitionBy("run_name")
        )
        return cls(materialize(counts.withColumn("classes", sort_array(classes))))

    def classes(self) -> DataFrame:
        """Return one row per run with its `classes`."""
        return self.counts.select("run_name", "classes").distinct()

    def _valid(self) -> DataFrame:
        return self.counts.where(
            "array_contains(classes, true_label) AND array_contains(classes, predicted_label)"
        )

    def _judged(self) -> DataFrame:
        return self._valid().where("stage = 'test'")

    def confusion(self, models: DataFrame | None = None) -> DataFrame:
        """Return dense confusion matrices with `n_cells` and `row_share`.

        Pass `models` to select the models and the `classes` of each. By default all are included.
        """
        models = (
            self._judged().select(*MODEL_KEY, "classes").distinct()
            if models is None
            else models
        )
        label_pairs = models.withColumn("true_label", explode("classes")).withColumn(
            "predicted_label", explode("classes")
        )
        counts = (
            self._judged()
            .groupBy(*MODEL_KEY, *LABEL_COLUMNS)
            .agg(F.sum("n_cells").alias("n_cells"))
        )
        dense_counts = (
            label_pairs.drop("classes")
            .join(counts, [*MODEL_KEY, *LABEL_COLUMNS], "left")
            .fillna(0, "n_cells")
        )
        row_total = F.sum("n_cells").over(Window.partitionBy(*MODEL_KEY, "true_label"))
        return dense_counts.withColumn("row_share", try_divide("n_cells", row_total))

    def top_confusion(self, n: int = 3) -> DataFrame:
        """Return confusion matrices for each run's `n` most accurate models, limited to classes in the test set."""
        test_classes = (
            self._judged()
            .groupBy(*MODEL_KEY)
            .agg(collect_set("true_label").alias("classes"))
        )
        top_models = (
            self.accuracies()
            .where(col("accuracy_rank") <= n)
            .select(*MODEL_KEY, "accuracy_rank")
        )
        matrices = self.confusion(top_models.join(test_classes, MODEL_KEY))
        return matrices.select(
            *MODEL_KEY, "accuracy_rank", *LABEL_COLUMNS, "n_cells", "row_share"
        )

    def class_metrics(self) -> DataFrame:
        """Compute one-vs-rest support, precision, recall, F1 and specificity for each class.

        Undefined metrics are 0. All four are 0 for a class that never occurs as a true or predicted label.
        """
        class_counts = (
            self._judged()
            .withColumn("cell_type", explode("classes"))
            .groupBy(*CLASS_KEY)
            .agg(
                expr(
                    "sum(IF(true_label = cell_type AND predicted_label = cell_type, n_cells, 0))"
                ).alias("hits"),
                expr(
                    "sum(IF(true_label != cell_type AND predicted_label != cell_type, n_cells, 0))"
                ).alias("rejections"),
                expr("sum(IF(true_label = cell_type, n_cells, 0))").alias("support"),
                expr("sum(IF(true_label != cell_type, n_cells, 0))").alias("others"),
                expr("sum(IF(predicted_label = cell_type, n_cells, 0))").alias(
                    "called"
                ),
            )
        )
        n_occurrences = col("support") + col("called")
        return class_counts.select(
            *CLASS_KEY,
            "support",
            safe_divide("hits", "called").alias("precision"),
            safe_divide("hits", "support").alias("recall"),
            safe_divide(2 * col("hits"), n_occurrences).alias("f1_score"),
            when(n_occurrences > 0, safe_divide("rejections", "others"))
            .otherwise(0.0)
            .alias("specificity"),
        )

    def model_metrics(self) -> DataFrame:
        """Compute each model's support-weighted class metrics and its `f1_rank` within the run."""
        weighted_means = (
            safe_divide(F.sum(col(name) * col("support")), F.sum("support")).alias(name)
            for name in CLASS_METRICS
        )
        f1_window = Window.partitionBy("run_name").orderBy(
            F.round("f1_score", 9).desc(), "model"
        )
        return (
            self.class_metrics()
            .groupBy(*MODEL_KEY)
            .agg(*weighted_means)
            .withColumn("f1_rank", row_number().over(f1_window))
        )

    def accuracies(self) -> DataFrame:
        """Compute each model's cross-validation, train and test accuracy, train-test gap, and rank by test accuracy."""
        split_accuracies = (
            self._valid()
            .groupBy(
                *MODEL_KEY,
                "stage",
                expr("IF(stage = 'cv', fold, NULL)").alias("cv_fold"),
            )
            .agg(
                expr(
                    "sum(IF(true_label = predicted_label, n_cells, 0)) / sum(n_cells)"
                ).alias("accuracy")
            )
        )
        model_accuracies = split_accuracies.groupBy(*MODEL_KEY).agg(
            count("cv_fold").cast("int").alias("n_folds"),
            expr("avg(accuracy) FILTER (WHERE cv_fold IS NOT NULL)").alias("cv_mean"),
            expr("stddev_pop(accuracy) FILTER (WHERE cv_fold IS NOT NULL)").alias(
                "cv_std"
            ),
            expr("max(accuracy) FILTER (WHERE stage = 'train')").alias(
                "train_accuracy"
            ),
            expr("max(accuracy) FILTER (WHERE stage = 'test')").alias("test_accuracy"),
        )
        accuracy_window = Window.partitionBy("run_name").orderBy(
            desc("test_accuracy"), "model"
        )
        return model_accuracies.where("test_accuracy IS NOT NULL").withColumns(
            {
                "overfit_gap": expr("train_accuracy - test_accuracy"),
                "accuracy_rank": row_number().over(accuracy_window),
            }
        )

    def top_class_metrics(self, n: int) -> DataFrame:
        """Return the class metrics and `f1_rank` of each run's top `n` models by F1."""
        top_models = (
            self.model_metrics()
            .where(col("f1_rank") <= n)
            .select(*MODEL_KEY, "f1_rank")
        )
        return self.class_metrics().join(top_models, MODEL_KEY)

    def class_heatmap(self, n: int = 5) -> DataFrame:
        """Return F1 and specificity as arrays in class order for each run's top `n` models."""
        sorted_metrics = sort_array(
            collect_list(struct("cell_type", "f1_score", "specificity"))
        ).alias("cells")
        heatmap_rows = (
            self.top_class_metrics(n)
            .groupBy("run_name", "f1_rank", "model")
            .agg(sorted_metrics)
        )
        return heatmap_rows.selectExpr(
            "run_name",
            "f1_rank",
            "model",
            "cells.cell_type AS cell_types",
            "cells.f1_score AS f1_scores",
            "cells.specificity AS specificities",
        )


def count_labels(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Compute `n_true`, `n_predicted`, `n_right` and the predictions' `mean_confidence` per group and label."""
    pair_counts = predictions.groupBy(*keys, *LABEL_COLUMNS).agg(
        count("*").alias("n"),
        F.sum("confidence").alias("confidence"),
        count("confidence").alias("n_rated"),
    )
    unpivoted = pair_counts.selectExpr(
        "*",
        "stack(2, true_label, false, predicted_label, true) AS (cell_type, is_predicted)",
    )
    return (
        unpivoted.where("cell_type IS NOT NULL")
        .groupBy(*keys, "cell_type")
        .agg(
            expr("sum(IF(is_predicted, 0, n))").alias("n_true"),
            expr("sum(IF(is_predicted, n, 0))").alias("n_predicted"),
            expr("sum(IF(is_predicted AND true_label = predicted_label, n, 0))").alias(
                "n_right"
            ),
            expr(
                "try_divide(sum(confidence * int(is_predicted)), sum(n_rated * int(is_predicted))) AS mean_confidence"
            ),
        )
    )


def compute_open_set_metrics(label_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 over all labels in the `count_labels` output."""

    def weighted_mean(metric):
        return safe_divide(F.sum(metric * col("n_true")), F.sum("n_true"))

    return label_counts.groupBy(*keys).agg(
        F.sum("n_true").alias("n_cells"),
        safe_divide(F.sum("n_right"), F.sum("n_true")).alias("accuracy"),
        weighted_mean(safe_divide("n_right", "n_predicted")).alias("precision"),
        weighted_mean(safe_divide("n_right", "n_true")).alias("recall"),
        weighted_mean(
            safe_divide(2 * col("n_right"), col("n_true") + col("n_predicted"))
        ).alias("f1_score"),
    )


def summarize_predicted_labels(log: DataFrame) -> DataFrame:
    """Return each label's true count, predicted count and share, and mean confidence over the test rows."""
    confidence = array_max(F.filter("scores.probability", is_finite)).alias(
        "confidence"
    )
    test_predictions = (
        log.where("stage = 'test'")
        .select(*MODEL_KEY, "cell_id", *LABEL_COLUMNS, confidence)
        .distinct()
    )
    predicted_share = try_divide(
        "n_predicted", F.sum("n_predicted").over(Window.partitionBy(*MODEL_KEY))
    )
    return count_labels(test_predictions, MODEL_KEY).select(
        *CLASS_KEY,
        "n_true",
        "n_predicted",
        predicted_share.alias("predicted_share"),
        "mean_confidence",
    )
