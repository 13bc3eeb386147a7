"""One-vs-rest ROC and precision-recall curves, and the areas under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    transform,
)

from cellmill.functions.scalars import clip, is_finite
from cellmill.operators.evaluation import (
    CLASS_KEY,
    CLASS_METRICS,
    MODEL_KEY,
    ConfusionCounts,
)
from cellmill.operators.joins import join_group_rows
from cellmill.operators.ordering import add_running_totals
from cellmill.workspace import materialize

LEADERBOARD_METRICS = [
    "cv_mean",
    "cv_std",
    "train_accuracy",
    "test_accuracy",
    *CLASS_METRICS,
    "roc_auc",
    "pr_auc",
]

# Mann-Whitney form of the AUC: for each negative, count the positives that score higher plus half of the ties.
_ROC_AUC_EXPR = "least(sum(negatives * (true_positives - positives / 2)) / max(n_positive) / max(n_negative), 1D)"


def get_run_classes(log: DataFrame) -> DataFrame:
    """Return the sorted `classes` of each run. Use this when no `ConfusionCounts` is available."""
    labels = log.where("stage = 'train'").select("run_name", "true_label").distinct()
    return materialize(
        labels.groupBy("run_name").agg(
            sort_array(collect_list("true_label")).alias("classes")
        )
    )


def compute_class_scores(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Return `score` and `is_positive` for each class and each valid test prediction that has scores.

    The score is the highest finite probability listed for the class, or 0 if there is none.
    """
    lookup_size = classes.agg(F.sum(size("classes") + 1)).first()[0] or 0
    scored_predictions = join_group_rows(
        log.where("stage = 'test' AND scores IS NOT NULL"),
        classes,
        ["run_name"],
        lookup_size,
    )
    valid_predictions = scored_predictions.where(
        "array_contains(classes, true_label) AND array_contains(classes, predicted_label)"
    )

    def get_class_score(label):
        matching_scores = F.filter(
            "scores",
            lambda score: (score["cell_type"] == label)
            & is_finite(score["probability"]),
        )
        return coalesce(array_max(matching_scores["probability"]), lit(0.0))

    ordered_scores = transform("classes", get_class_score).alias("score")
    deduplicated = valid_predictions.select(
        *MODEL_KEY, "cell_id", "true_label", ordered_scores
    ).distinct()
    with_classes = join_group_rows(
        deduplicated,
        classes.withColumnRenamed("classes", "cell_type"),
        ["run_name"],
        lookup_size,
    )
    per_class = with_classes.select(
        *MODEL_KEY, "true_label", inline(arrays_zip("cell_type", "score"))
    )
    return per_class.selectExpr(
        *CLASS_KEY, "score", "true_label = cell_type AS is_positive"
    )


def compute_curve_points(scores: DataFrame) -> DataFrame:
    """Return one curve point per distinct score from `compute_class_scores`, numbered from the highest score.

    `positives` and `negatives` count scores equal to the `threshold`; `true_positives` and
    `false_positives` count scores at or above it. Classes without both positives and negatives are omitted.
    """
    thresholds = scores.groupBy(*CLASS_KEY, col("score").alias("threshold")).agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
    )
    increments = {
        "point_no": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    return (
        add_running_totals(thresholds, CLASS_KEY, [desc("threshold")], increments)
        .withColumnsRenamed(
            {
                "true_positives_total": "n_positive",
                "false_positives_total": "n_negative",
            }
        )
        .where("n_positive > 0 AND n_negative > 0")
        .selectExpr(
            "*",
            "true_positives / n_positive AS tpr",
            "false_positives / n_negative AS fpr",
            "true_positives / (true_positives + false_positives) AS precision",
        )
    )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact `roc_auc` and `pr_auc` (non-interpolated average precision) of each class."""
    return (
        compute_curve_points(scores)
        .groupBy(*CLASS_KEY, "n_positive", "n_negative")
        .agg(
            expr(_ROC_AUC_EXPR).alias("roc_auc"),
            expr("sum(positives * precision) / sum(positives)").alias("pr_auc"),
        )
    )


def compute_approx_roc_auc(
    scores: DataFrame, n_quantiles: int = 500, accuracy: int = 2000
) -> DataFrame:
    """Approximate `roc_auc` without a full sort, using evenly spaced quantiles of the positive and negative scores.

    The quantiles come from mergeable sketches. Because they are rank-based, the error is at most
    1 / n_quantiles + 2 / accuracy, regardless of class imbalance or the score distribution.
    """
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = scores.groupBy(*CLASS_KEY, "is_positive").agg(
        count("*").alias("n"),
        percentile_approx("score", quantile_levels, accuracy).alias("quantiles"),
    )
    thresholds = (
        sketches.withColumn("threshold", explode("quantiles"))
        .groupBy(*CLASS_KEY, "threshold")
        .agg(
            expr(f"sum(IF(is_positive, n, 0)) / {n_quantiles}").alias("positives"),
            expr(f"sum(IF(is_positive, 0, n)) / {n_quantiles}").alias("negatives"),
            expr("max(IF(is_positive, n, 0))").alias("n_positive"),
            expr("max(IF(is_positive, 0, n))").alias("n_negative"),
        )
    )
    class_window = Window.partitionBy(*CLASS_KEY)
    points = thresholds.withColumns(
        {
            "true_positives": F.sum("positives").over(
                class_window.orderBy(desc("threshold"))
            ),
            "n_positive": F.max("n_positive").over(class_window),
            "n_negative": F.max("n_negative").over(class_window),
        }
    )
    valid_points = points.where("n_positive > 0 AND n_negative > 0")
    return valid_points.groupBy(*CLASS_KEY, "n_positive", "n_negative").agg(
        expr(_ROC_AUC_EXPR).alias("roc_auc")
    )


def compute_macro_roc(scores: DataFrame) -> DataFrame:
    """Compute each model's macro-averaged ROC curve at every false positive rate that occurs in any class.

    A sum of piecewise linear curves is linear between those rates. Each segment therefore adds its slope
    and intercept at its start and subtracts them at its end, and running totals give the mean TPR
    without evaluating every class at every rate. Decimal arithmetic makes the terms cancel exactly.
    """
    decimal_type = "decimal(36, 18)"
    segments = (
        compute_curve_points(scores)
        .where("negatives > 0")
        .selectExpr(
            *MODEL_KEY,
            "(false_positives - negatives) / n_negative AS start",
            "fpr AS end",
            f"CAST(positives / negatives * n_negative / n_positive AS {decimal_type}) AS slope",
            f"CAST((true_positives - positives / negatives * false_positives) / n_positive AS {decimal_type}) AS intercept",
        )
    )
    terms = ["n_curves", "slope", "intercept"]
    deltas = segments.selectExpr(
        *MODEL_KEY,
        "stack(2, start, 1, slope, intercept, end, -1, -slope, -intercept) AS (fpr, n_curves, slope, intercept)",
    )
    deltas_by_fpr = deltas.groupBy(*MODEL_KEY, "fpr").agg(
        *(F.sum(term).alias(f"{term}_change") for term in terms)
    )
    increments = {"point_no": lit(1), **{term: col(f"{term}_change") for term in terms}}
    mean_tpr = expr(
        "coalesce(try_divide(double(intercept) + double(slope) * fpr, n_curves), 1D)"
    )
    return add_running_totals(deltas_by_fpr, MODEL_KEY, ["fpr"], increments).select(
        *MODEL_KEY,
        "point_no",
        "fpr",
        clip(F.round(mean_tpr, 12), 0.0, 1.0).alias("mean_tpr"),
    )


def build_leaderboard(log: DataFrame, confusion_counts: ConfusionCounts) -> DataFrame:
    """Return `f1_rank` and the `LEADERBOARD_METRICS` per run and model. Models without scores get AUCs of 0."""
    weighted_aucs = (
        compute_auc(compute_class_scores(log, confusion_counts.classes()))
        .groupBy(*MODEL_KEY)
        .agg(
            *(
                expr(f"sum({metric} * n_positive) / sum(n_positive)").alias(metric)
                for metric in ("roc_auc", "pr_auc")
            )
        )
    )
    metrics = (
        confusion_counts.model_metrics()
        .join(confusion_counts.accuracies(), MODEL_KEY)
        .join(weighted_aucs, MODEL_KEY, "left")
    )
    return materialize(
        metrics.fillna(0.0, ["roc_auc", "pr_auc"]).select(
            *MODEL_KEY, "f1_rank", *LEADERBOARD_METRICS
        )
    )
