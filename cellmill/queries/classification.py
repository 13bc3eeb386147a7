"""Train classifiers on the reference study and predict cell types for the other studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, count, count_if, expr, inline, lit

from cellmill.models import CLASSIFIERS
from cellmill.models.bayes import NaiveBayes, NaiveBayesModel
from cellmill.models.calibration import CalibratedSvm
from cellmill.models.training import Classifier, TrainingSet, fit_and_predict
from cellmill.models.validation import cross_validate
from cellmill.operators.labels import is_known
from cellmill.queries.inputs import REFERENCE_STUDY, Inputs, resolve_output_folder
from cellmill.sources.filesystem import new_version_path


def _load_training_cells(inputs: Inputs) -> DataFrame:
    return (
        inputs.atlas_reference().where(is_known()).withColumnRenamed("study", "problem")
    )


def _load_query_cells(inputs: Inputs) -> DataFrame:
    return inputs.atlas_queries().withColumn("problem", lit(REFERENCE_STUDY))


def _predict(inputs: Inputs, classifier: Classifier) -> DataFrame:
    return fit_and_predict(
        classifier,
        TrainingSet.of(_load_training_cells(inputs)),
        _load_query_cells(inputs).drop("cell_type"),
    )


def _classify(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    predictions = _predict(Inputs(spark, data_dir), CLASSIFIERS[model])
    return predictions.select(
        "study", "cell_id", "predicted_label", "confidence", "probabilities"
    )


def classify_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels by an unweighted vote of the five nearest training cells."""
    return _classify(spark, data_dir, "nearest_neighbors")


def classify_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a Gaussian naive Bayes model."""
    return _classify(spark, data_dir, "naive_bayes").drop("probabilities")


def classify_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with multinomial logistic regression."""
    return _classify(spark, data_dir, "logistic_regression")


def classify_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a random forest of 100 deep trees."""
    return _classify(spark, data_dir, "random_forest")


def classify_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with 100 gradient-boosted trees of depth 3 per class."""
    return _classify(spark, data_dir, "gradient_boosting")


def classify_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with an RBF-kernel support vector machine."""
    return _classify(spark, data_dir, "kernel_svm")


def classify_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a single decision tree of maximum depth 10."""
    return _classify(spark, data_dir, "decision_tree")


def classify_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with AdaBoost, using up to 50 decision stumps."""
    return _classify(spark, data_dir, "adaboost")


def classify_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a neural network that has hidden layers of 100 and 50 units."""
    return _classify(spark, data_dir, "neural_network")


def classify_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a neural network that has dropout and hidden layers of 128, 64 and 32 units."""
    return _classify(spark, data_dir, "deep_network")


def classify_convolutional_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels with a 1D convolutional network over the components."""
    return _classify(spark, data_dir, "convolutional_network")


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation of logistic regression and return the out-of-fold predictions."""
    cv_results = cross_validate(
        CLASSIFIERS["logistic_regression"],
        _load_training_cells(Inputs(spark, data_dir)),
    )
    return cv_results.select(
        "cell_id",
        "cell_type",
        "fold",
        "predicted_label",
        "fold_accuracy",
        "cv_mean",
        "cv_std",
    )


def calibrate_margin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert SVM margins to calibrated probabilities, with one row per cell and class."""
    predictions = _predict(Inputs(spark, data_dir), CalibratedSvm())
    class_probabilities = inline(arrays_zip("classes", "probabilities")).alias(
        "class_label", "probability"
    )
    return predictions.select("study", "cell_id", class_probabilities)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload a naive Bayes `model`, write its predicted `labels` for the other studies, and summarize them."""
    inputs = Inputs(spark, data_dir)
    output = new_version_path(spark, resolve_output_folder(spark, output, "scoring"))
    NaiveBayes().train(_load_training_cells(inputs)).save(f"{output}/model")
    predictions = (
        NaiveBayesModel.load(spark, f"{output}/model")
        .predict(_load_query_cells(inputs))
        .selectExpr(
            "cell_id",
            "cell_type",
            "array_contains(classes, cell_type) AS is_judged",
            "predicted_label",
            "confidence",
            "study",
        )
    )
    predictions.write.partitionBy("study").parquet(f"{output}/labels")

    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{output}/labels"
    )
    n_cells = count("*")
    return saved_predictions.groupBy("study", "predicted_label").agg(
        n_cells.alias("n_cells"),
        (100.0 * n_cells / F.sum(n_cells).over(Window.partitionBy("study"))).alias(
            "pct_cells"
        ),
        avg("confidence").alias("mean_confidence"),
        count_if("is_judged").alias("n_judged"),
        expr("count_if(cell_type = predicted_label)").alias("n_correct"),
    )
