"""Schemas and readers for the input tables. Each table is a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators.joins import create_small_table
from cellmill.sources.filesystem import find_latest_version

SCHEMAS = {
    "datasets": "dataset string, approach string, description string",
    "features": "dataset string, feature_idx bigint, feature_id string, symbol string, feature_type string",
    "barcodes": "cell_id bigint, dataset string, library_id bigint, cell_idx bigint, barcode string",
    "matrix_entries": (
        "library_id bigint, cell_idx bigint, feature_idx bigint, umi_count int, delivered_at timestamp_ntz"
    ),
    "cell_annotations": (
        "annotation_id bigint, dataset string, barcode string, annotation string,"
        " annotated_at timestamp_ntz, note string"
    ),
    "expression_lines": "dataset string, path string, line_no bigint, content string",
    "matrix_file_lines": "delivery string, path string, line_no bigint, content string",
    "marker_sets": "subtype_ord bigint, main_type string, subtype string, markers array<string>",
    "label_map": "source_label string, common_label string",
    "atlas_cells": "cell_id bigint, study string, cell_type string, components array<float>",
    "model_scores": (
        "cell_id bigint, run_name string, model string, stage string, fold int, true_label string,"
        " predicted_label string, scores array<struct<cell_type: string, probability: double>>,"
        " scored_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """The input tables in a folder. Use `tables["barcodes"]` for batch reads and `tables.stream(...)` for streaming."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read the table's existing and new files as a stream. A large backlog is split into several micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file source requires a literal path to be a folder, whereas a glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a partitioned Parquet table, overwriting only the partitions present in `df`."""
    df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)


def read_latest_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest complete version of the table in `folder`, or return an empty DataFrame if there is none."""
    latest_path = find_latest_version(spark, folder)
    return (
        spark.read.schema(schema).parquet(latest_path)
        if latest_path
        else create_small_table(spark, [], schema)
    )
