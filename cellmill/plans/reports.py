"""The reporting job: build a leaderboard and three CSV files per run from a prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from cellmill.operators.curves import LEADERBOARD_METRICS, build_leaderboard
from cellmill.operators.evaluation import CLASS_METRICS, MODEL_KEY, ConfusionCounts
from cellmill.operators.joins import union_all
from cellmill.sources.text_files import to_report_lines, write_lines

N_DETAILED_MODELS = 3


def write_model_reports(predictions: DataFrame, folder: str) -> DataFrame:
    """Rank each run's models, and write or overwrite these files in `folder`/run_name=...:

    performance.csv   metrics for all models, sorted by descending F1
    per_class.csv     per-class metrics for the top three models
    classes.csv       the run's classes in sorted order
    """
    confusion_counts = ConfusionCounts.of(predictions)
    leaderboard = build_leaderboard(predictions, confusion_counts)
    top_models = leaderboard.where(col("f1_rank") <= N_DETAILED_MODELS).select(
        *MODEL_KEY, "f1_rank"
    )
    per_class = confusion_counts.class_metrics().join(top_models, MODEL_KEY)
    classes = confusion_counts.classes().select(
        "run_name", explode("classes").alias("cell_type")
    )
    reports = [
        to_report_lines(
            leaderboard,
            "performance.csv",
            ["f1_rank"],
            "run_name",
            ["model", *LEADERBOARD_METRICS],
        ),
        to_report_lines(
            per_class,
            "per_class.csv",
            ["f1_rank", "cell_type"],
            "run_name",
            ["model", "cell_type", *CLASS_METRICS],
        ),
        to_report_lines(
            classes, "classes.csv", ["cell_type"], "run_name", ["cell_type"]
        ),
    ]
    write_lines(union_all(reports), folder)
    return leaderboard
