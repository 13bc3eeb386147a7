"""Select the latest cell type labels and harmonize label vocabularies across datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from cellmill.operators.joins import broadcast_if_small
from cellmill.settings import FILTERED, OTHER, UNKNOWN
from cellmill.workspace import materialize


def is_labeled() -> Column:
    """Return whether `cell_type` contains a label, including 'Unknown'."""
    return col("cell_type").isNotNull() & (col("cell_type") != FILTERED)


def is_known() -> Column:
    """Return whether `cell_type` contains a label other than 'Unknown' and can be used for training."""
    return is_labeled() & (col("cell_type") != UNKNOWN)


def get_latest_annotations(
    annotations: DataFrame, columns: Sequence[str] = ("annotation",)
) -> DataFrame:
    """Return the latest annotation per dataset and barcode, breaking ties by highest id. Supports streaming."""
    latest = F.max(struct("annotated_at", "annotation_id", *columns)).alias("latest")
    return (
        annotations.groupBy("dataset", "barcode")
        .agg(latest)
        .select("dataset", "barcode", "latest.*")
    )


def with_expert_labels(
    cells: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each cell's latest annotation as `cell_type`. An inner join drops cells without metadata."""
    labels = get_latest_annotations(annotations).selectExpr(
        "dataset", "barcode", "annotation AS cell_type"
    )
    return cells.join(labels, ["dataset", "barcode"], how)


def harmonize_cell_types(cells: DataFrame, label_map: DataFrame) -> DataFrame:
    """Map `cell_type` to `common_label`, defaulting to 'Other', and add an `is_mapped` flag."""
    categories = broadcast_if_small(
        label_map.selectExpr("source_label AS cell_type", "common_label")
    )
    return cells.join(categories, "cell_type", "left").select(
        *cells.columns,
        coalesce("common_label", lit(OTHER)).alias("common_label"),
        col("common_label").isNotNull().alias("is_mapped"),
    )


def build_vocabularies(cells: DataFrame, label_map: DataFrame) -> DataFrame:
    """Return each dataset's distinct labels with their common categories."""
    return materialize(
        harmonize_cell_types(cells.select("dataset", "cell_type").distinct(), label_map)
    )


def compare_vocabularies(vocabularies: DataFrame, reference: str) -> DataFrame:
    """Count the labels that each non-reference dataset shares with the reference.

    `vocabularies` is the output of `build_vocabularies`. A dataset needs harmonizing if the overlap
    is less than half the size of the smaller of the two vocabularies.
    """
    reference_labels = vocabularies.where(col("dataset") == reference)
    in_reference = col("cell_type").isin(reference_labels.select("cell_type"))
    category_in_reference = col("common_label").isin(
        reference_labels.select("common_label")
    )
    label_matches = vocabularies.where(col("dataset") != reference).select(
        "dataset",
        in_reference.alias("is_shared"),
        when(category_in_reference, col("common_label")).alias("shared_category"),
    )
    overlap_counts = label_matches.groupBy("dataset").agg(
        count("*").alias("n_labels"),
        count_if("is_shared").alias("n_shared"),
        count_distinct("shared_category").alias("n_shared_harmonized"),
    )
    return overlap_counts.withColumn(
        "n_reference_labels", reference_labels.agg(count("*")).scalar()
    ).selectExpr(
        "dataset",
        "n_reference_labels",
        "n_labels",
        "n_shared",
        "2 * n_shared < least(n_reference_labels, n_labels) AS needs_harmonizing",
        "n_shared_harmonized",
    )


def build_class_codes(vocabularies: DataFrame, reference: str) -> DataFrame:
    """Map the labels of each non-reference dataset to reference classes.

    `vocabularies` is the output of `build_vocabularies`. The classes are the reference's labels,
    harmonized if the dataset needs it and indexed in sorted order. Labels with no matching class are
    dropped. Returns `dataset`, `cell_type`, `needs_harmonizing`, `class_label` and `class_index`.
    """
    candidate_labels = vocabularies.select(
        "dataset",
        "cell_type",
        expr("stack(2, false, cell_type, true, common_label)").alias(
            "needs_harmonizing", "class_label"
        ),
    )
    class_window = Window.partitionBy("needs_harmonizing").orderBy("class_label")
    classes = (
        candidate_labels.where(col("dataset") == reference)
        .select("needs_harmonizing", "class_label")
        .distinct()
        .withColumn("class_index", row_number().over(class_window) - 1)
    )
    harmonization_flags = compare_vocabularies(vocabularies, reference).select(
        "dataset", "needs_harmonizing"
    )
    selected_labels = candidate_labels.join(
        harmonization_flags, ["dataset", "needs_harmonizing"]
    )
    return materialize(
        selected_labels.join(classes, ["needs_harmonizing", "class_label"])
    )


def encode(cells: DataFrame, label_map: DataFrame, reference: str) -> DataFrame:
    """Return non-reference cells whose label maps to a reference class, with `class_label` and `class_index`."""
    class_codes = build_class_codes(build_vocabularies(cells, label_map), reference)
    return cells.join(broadcast_if_small(class_codes), ["dataset", "cell_type"])


def compute_label_distribution(
    cells: DataFrame, group_cols: Sequence[str], label_col: str = "cell_type"
) -> DataFrame:
    """Compute the count and percentage of cells per label within each group."""
    counts = cells.groupBy(*group_cols, label_col).agg(count("*").alias("n_cells"))
    return counts.withColumn(
        "pct_cells",
        100.0 * col("n_cells") / F.sum("n_cells").over(Window.partitionBy(*group_cols)),
    )
