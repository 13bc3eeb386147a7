"""Streaming jobs that incrementally update stored tables from the input tables.

Each call processes all available data and returns the table. A later call with the same `output`
resumes where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellmill.operators.labels import is_known
from cellmill.queries.inputs import REFERENCE_STUDY, Inputs, resolve_output_folder
from cellmill.streaming import counts, labels


def stream_cell_qc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each cell's QC metrics and filter result as matrix entries and top-up sequencing data arrive."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "cell-quality")
    return counts.stream_cell_quality(
        inputs.stream("matrix_entries"), inputs.index().materialized(), output
    ).catch_up()


def stream_gene_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the total, mean and standard deviation of each gene's raw counts as matrix entries arrive."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "gene-statistics")
    genes = counts.gene_statistics(
        inputs.stream("matrix_entries"), inputs.index().materialized(), output
    ).catch_up()
    return genes.select(
        "dataset", "gene", "n_cells", "total_counts", "mean_count", "std_count"
    )


def stream_annotation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest expert labels, handling late, duplicate and revised annotations."""
    annotations = Inputs(spark, data_dir).stream("cell_annotations")
    return labels.stream_latest_annotations(
        annotations, resolve_output_folder(spark, output, "annotations")
    ).catch_up()


def stream_label_transfer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label incoming cells by a distance-weighted vote of their neighbors in the static reference study."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "transferred-labels")
    query_stream = inputs.stream("atlas_cells").where(col("study") != REFERENCE_STUDY)
    return labels.stream_transferred_labels(
        query_stream, inputs.atlas_reference().where(is_known()), output
    ).catch_up()


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily test accuracy, handling late and duplicate score records."""
    score_log = Inputs(spark, data_dir).stream("model_scores")
    return labels.stream_daily_accuracy(
        score_log, resolve_output_folder(spark, output, "daily-accuracy")
    ).catch_up()
