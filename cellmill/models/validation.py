"""K-fold cross-validation. Each fold is a separate problem whose model is trained on the other folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    stddev_pop,
)

from cellmill.models.training import Classifier, TrainingSet, fit_and_predict
from cellmill.operators.joins import join_group_rows
from cellmill.operators.splits import N_FOLDS, assign_folds
from cellmill.workspace import materialize


def fold_problem_name(fold: Column | str = "fold") -> Column:
    """Return the name of the derived problem that holds out `fold` from a row's problem."""
    return concat_ws(" without ", "problem", fold)


def build_fold_training_rows(cells: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Replicate each cell for every fold except its own, assigning each copy to that fold's problem."""
    other_folds = explode(array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold")))
    return (
        cells.withColumn("other", other_folds)
        .withColumn("problem", fold_problem_name("other"))
        .drop("other")
    )


def cross_validate(
    classifier: Classifier, cells: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return every training cell with its stratified `fold` and out-of-fold `predicted_label`.

    Each row also has its fold's accuracy, and the mean and population standard deviation of accuracy across folds.
    """
    folds_df = materialize(assign_folds(cells, "problem", n_folds))
    training = TrainingSet.of(build_fold_training_rows(folds_df, n_folds))
    held_out_df = folds_df.select(
        col("problem").alias("whole"),
        fold_problem_name().alias("problem"),
        "cell_id",
        "vector",
    )
    predictions_df = fit_and_predict(classifier, training, held_out_df)
    predictions_df = predictions_df.selectExpr(
        "whole AS problem", "cell_id", "predicted_label"
    )
    results_df = materialize(
        folds_df.drop("vector").join(predictions_df, ["cell_id", "problem"], "left")
    )

    accuracy = expr("avg(double(cell_type <=> predicted_label))")
    fold_accuracy_df = results_df.groupBy("problem", "fold").agg(
        accuracy.alias("fold_accuracy")
    )
    problem_window = Window.partitionBy("problem")
    cv_stats = {
        "cv_mean": avg("fold_accuracy").over(problem_window),
        "cv_std": stddev_pop("fold_accuracy").over(problem_window),
    }
    return join_group_rows(
        results_df, fold_accuracy_df.withColumns(cv_stats), ["problem", "fold"]
    )
