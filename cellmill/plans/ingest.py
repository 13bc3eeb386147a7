"""Ingestion of raw folders from sequencing facilities and curators into the input tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    localtimestamp,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from cellmill.operators.joins import create_small_table, union_all
from cellmill.operators.ordering import add_running_totals
from cellmill.plans.prepare import ANNOTATED, NOT_ANNOTATED, SOURCE_TABLES
from cellmill.sources.dense_exports import read_folders
from cellmill.sources.matrix_folders import Deliveries
from cellmill.sources.tables import SCHEMAS
from cellmill.sources.text_files import write_report
from cellmill.vocabulary import build_blood_label_map, build_blood_marker_sets
from cellmill.workspace import materialize

log = logging.getLogger(__name__)


def _reject_non_integer_counts(deliveries: Deliveries) -> Deliveries:
    """Reject deliveries whose values are not integer molecule counts, such as already normalized data."""
    invalid = (
        deliveries.entries()
        .where(f"umi_count % 1 != 0 OR umi_count >= {2**31}")
        .select("delivery")
        .distinct()
    )
    checks = deliveries.checks.join(
        invalid.withColumn("fault", lit("not_counts")), "delivery", "left"
    )
    checks = checks.withColumn("status", coalesce("fault", "status")).drop("fault")
    return replace(deliveries, checks=materialize(checks))


def _build_sparse_tables(deliveries: Deliveries) -> dict[str, DataFrame]:
    """Build the sparse input tables, treating each delivery as a dataset with one library."""
    increments = {"library_id": lit(1), "last_cell": col("n_cells")}
    libraries = materialize(
        add_running_totals(deliveries.checks, ["status"], ["delivery"], increments)
    )
    cell_id = expr("last_cell - n_cells + cell_idx")
    cells = (
        deliveries.cells().join(libraries, "delivery").withColumn("cell_id", cell_id)
    )
    entries = deliveries.entries().join(libraries, "delivery")
    return {
        "features": deliveries.features().withColumnRenamed("delivery", "dataset"),
        "barcodes": cells.withColumnRenamed("delivery", "dataset"),
        "matrix_entries": entries.withColumn("delivered_at", localtimestamp()),
    }


def _build_dense_tables(lines: DataFrame, metadata: DataFrame) -> dict[str, DataFrame]:
    audit_cols = {
        "annotation_id": monotonically_increasing_id(),
        "annotated_at": localtimestamp(),
    }
    return {
        "expression_lines": lines,
        "cell_annotations": metadata.withColumns(audit_cols),
    }


def ingest_folders(
    spark: SparkSession,
    tables_folder: str,
    matrix_root: str | None = None,
    export_root: str | None = None,
    label_column: str = "annotation",
) -> DataFrame:
    """Write a new set of input tables, including the marker sets and label map for human blood.

    Each folder in `matrix_root` is an unlabeled dataset in matrix format. Each folder in `export_root`
    is a labeled dataset with `expression.csv` and `metadata.csv`, with labels in `label_column`.
    Invalid folders are skipped and the rest are loaded. Returns each folder's `status` ('ok' or the
    rejection reason), which is also written to `ingest.csv`.
    """
    tables = {
        name: create_small_table(spark, [], schema) for name, schema in SCHEMAS.items()
    }
    tables |= {
        "marker_sets": build_blood_marker_sets(spark),
        "label_map": build_blood_label_map(spark),
    }
    rejected = []
    if matrix_root:
        deliveries = _reject_non_integer_counts(
            Deliveries.inspect(spark, matrix_root, depth=1, libraries=True)
        )
        rejected += [
            (row.delivery, NOT_ANNOTATED, row.status)
            for row in deliveries.rejected().collect()
        ]
        tables |= _build_sparse_tables(deliveries)
    if export_root:
        exports = read_folders(
            spark,
            export_root,
            lambda name, reason: rejected.append((name, ANNOTATED, reason)),
            annotation=label_column,
        )
        tables |= _build_dense_tables(*exports)
    tables["datasets"] = union_all(
        tables[source].select("dataset", lit(approach).alias("approach")).distinct()
        for approach, source in SOURCE_TABLES.items()
    )
    for name, df in tables.items():
        df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
            f"{tables_folder}/{name}.parquet"
        )

    for name, _, reason in rejected:
        log.warning("%s is set aside: %s", name, reason)
    loaded = tables["datasets"].withColumn("status", lit("ok"))
    statuses = materialize(
        loaded.union(
            create_small_table(
                spark, rejected, "dataset string, approach string, status string"
            )
        )
    )
    write_report(statuses, tables_folder, "ingest.csv", ["approach", "dataset"])
    return statuses
