"""Label preparation for training: harmonization, encoding, train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators import labels
from cellmill.operators.splits import assign_folds, split_by_label
from cellmill.queries.inputs import REFERENCE_DATASET, Inputs


def harmonize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labeled cell's type to the vocabulary shared by all datasets."""
    inputs = Inputs(spark, data_dir)
    cells = labels.with_expert_labels(
        inputs["barcodes"], inputs["cell_annotations"]
    ).where(labels.is_labeled())
    return labels.harmonize_cell_types(
        cells.select("dataset", "cell_id", "cell_type"), inputs["label_map"]
    )


def label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset's labels differ enough from the reference's to require harmonization."""
    inputs = Inputs(spark, data_dir)
    vocabularies = labels.build_vocabularies(
        inputs.learnable_cells(), inputs["label_map"]
    )
    return labels.compare_vocabularies(vocabularies, REFERENCE_DATASET)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class index for each cell of the other datasets whose label occurs in the reference."""
    inputs = Inputs(spark, data_dir)
    encoded = labels.encode(
        inputs.learnable_cells(), inputs["label_map"], REFERENCE_DATASET
    )
    return encoded.select("dataset", "cell_id", "class_label", "class_index")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each dataset's cells of known type 70/30 into training and test sets, stratified by label."""
    split = split_by_label(Inputs(spark, data_dir).learnable_cells())
    return split.select(
        "dataset", "cell_id", "cell_type", "n_label", "n_label_test", "side"
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell of known type to one of five folds, both with and without stratification by label."""
    stratified = assign_folds(
        Inputs(spark, data_dir).learnable_cells(), name="stratified_fold"
    )
    folds = assign_folds(stratified, stratified=False, name="plain_fold")
    return folds.select(
        "dataset", "cell_id", "cell_type", "stratified_fold", "plain_fold"
    )
