"""Evaluate external classifiers from their score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators import curves
from cellmill.operators.evaluation import (
    CLASS_KEY,
    MODEL_KEY,
    ConfusionCounts,
    summarize_predicted_labels,
)
from cellmill.plans.reports import N_DETAILED_MODELS, write_model_reports
from cellmill.queries.inputs import Inputs, resolve_output_folder
from cellmill.workspace import materialize


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["model_scores"]


def _load_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = _read_score_log(spark, data_dir)
    return curves.compute_class_scores(score_log, curves.get_run_classes(score_log))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and model, as counts and row-normalized fractions."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).confusion()


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and specificity for each run and model."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).class_metrics()


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation, training and test accuracy per model to detect overfitting."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).accuracies()


def top_model_class_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class F1 and specificity for the top five models of each run."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).class_heatmap()


def top_model_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for the top three models of each run."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).top_class_metrics(
        N_DETAILED_MODELS
    )


def top_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices for each run's three most accurate models, limited to the tested classes."""
    return ConfusionCounts.of(_read_score_log(spark, data_dir)).top_confusion()


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and predicted label counts per model, with the mean confidence of each predicted label."""
    return summarize_predicted_labels(_read_score_log(spark, data_dir))


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points of the one-vs-rest ROC and precision-recall curves for each class."""
    points = curves.compute_curve_points(_load_class_scores(spark, data_dir))
    count_cols = ["true_positives", "false_positives"]
    return points.select(
        *CLASS_KEY, "point_no", "threshold", *count_cols, "tpr", "fpr", "precision"
    )


def per_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC for each class."""
    return curves.compute_auc(_load_class_scores(spark, data_dir))


def per_class_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.003, for score logs too large to sort."""
    return curves.compute_approx_roc_auc(_load_class_scores(spark, data_dir))


def macro_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged ROC curves for the top three models of each run."""
    score_log = _read_score_log(spark, data_dir)
    counts = ConfusionCounts.of(score_log)
    top_models = materialize(
        counts.model_metrics().where("f1_rank <= 3").select(*MODEL_KEY)
    )
    return curves.compute_macro_roc(
        curves.compute_class_scores(
            score_log.join(top_models, MODEL_KEY, "left_semi"), counts.classes()
        )
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each run's models on ten metrics and write three report files per run."""
    return write_model_reports(
        _read_score_log(spark, data_dir),
        resolve_output_folder(spark, output, "leaderboard"),
    )
