"""Input loading and preprocessing shared by the queries."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellmill.operators.atlas import usable_cells
from cellmill.operators.counts import MatrixIndex
from cellmill.operators.filters import filter_quality, passes_cell_filters
from cellmill.operators.labels import harmonize_cell_types, is_known, with_expert_labels
from cellmill.operators.matrix import CellMatrix
from cellmill.operators.normalize import log_normalize
from cellmill.plans.prepare import ANNOTATED, NOT_ANNOTATED, preprocess
from cellmill.sources.tables import InputTables
from cellmill.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

# Training references: one dataset per approach, and one of the external studies.
REFERENCES = {NOT_ANNOTATED: "blood_core", ANNOTATED: "curated_core"}
REFERENCE_DATASET = REFERENCES[NOT_ANNOTATED]
REFERENCE_STUDY = "anchor"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a new folder path for the job."""
    folder = output or new_folder_path(spark, job_name)
    log.info("Writing %s to %s.", job_name, folder)
    return folder


class Inputs(InputTables):
    """Access to the input tables and to each preprocessing stage of the expert-labeled count matrix."""

    def index(self) -> MatrixIndex:
        return MatrixIndex.of(self["barcodes"], self["features"])

    def counts(self) -> DataFrame:
        """Return the counts, with one row per cell and detected gene."""
        return self.index().counts(self["matrix_entries"])

    def _labeled(self) -> CellMatrix:
        index = self.index()
        return index.matrix(
            self["matrix_entries"],
            with_expert_labels(index.cells, self["cell_annotations"]),
        )

    def cells(self) -> DataFrame:
        """Return all cells with their QC metrics and labels."""
        return self._labeled().cells.drop("entries")

    def learnable_cells(self) -> DataFrame:
        """Return the cells that pass the filters and have a known cell type."""
        return materialize(
            self.cells()
            .where(passes_cell_filters() & is_known())
            .select("dataset", "cell_id", "cell_type")
        )

    def unlabeled(self) -> CellMatrix:
        """Return the raw count matrix without reading the annotations."""
        return self.index().matrix(self["matrix_entries"])

    def raw(self) -> CellMatrix:
        return self._labeled().materialized()

    def filtered(self) -> CellMatrix:
        return filter_quality(self.raw())

    def normalized(self) -> CellMatrix:
        return log_normalize(self.filtered())

    def preprocessed(self) -> CellMatrix:
        """Return the normalized matrix with its variable genes flagged."""
        return preprocess(self.raw())

    def with_common_labels(self, matrix: CellMatrix) -> CellMatrix:
        """Return the matrix with harmonized labels in `cell_type`."""
        cells = harmonize_cell_types(matrix.cells, self["label_map"])
        return replace(
            matrix,
            cells=cells.withColumn("cell_type", col("common_label")).select(
                *matrix.cells.columns
            ),
        )

    def atlas(self) -> DataFrame:
        """Return the valid cells from the external studies."""
        return usable_cells(self["atlas_cells"])

    def atlas_reference(self) -> DataFrame:
        return self.atlas().where(col("study") == REFERENCE_STUDY)

    def atlas_queries(self) -> DataFrame:
        return self.atlas().where(col("study") != REFERENCE_STUDY)
