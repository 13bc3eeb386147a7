"""The preparation stage: label, normalize and reduce the dimensionality of raw counts, and store the results.

Output folder:

    availability.csv, status.csv, summary.csv
    <approach>/processed/dataset=.../variant=.../     the `ProcessedStore`
    <approach>/figures/dataset=.../                   source tables for the figures (optional)
    not_annotated/annotation/dataset=.../             cluster reports
    annotated/rejected/version=.../                   unreadable export files and lines; the latest version is current
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct, count_if, first, lit, struct

from cellmill.errors import is_data_error
from cellmill.operators.counts import MatrixIndex
from cellmill.operators.filters import filter_quality
from cellmill.operators.graph import edge_weights, neighborhoods
from cellmill.operators.joins import broadcast_if_small, create_small_table, union_all
from cellmill.operators.labels import with_expert_labels
from cellmill.operators.layout import lay_out
from cellmill.operators.matrix import CELL_KEY, CellMatrix
from cellmill.operators.normalize import log_normalize
from cellmill.operators.pca import compute_component_scores
from cellmill.operators.variable_genes import flag_variable_genes, scale_variable_genes
from cellmill.plans.annotate import annotate_by_clustering
from cellmill.plans.figures import write_figure_tables
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.sources import filesystem
from cellmill.sources.dense_exports import DenseExports
from cellmill.sources.store import FULL, HVG, EmptyStoreError, ProcessedStore
from cellmill.sources.tables import InputTables
from cellmill.sources.text_files import write_report
from cellmill.workspace import run_concurrently, materialize, own_scratch

log = logging.getLogger(__name__)

NOT_ANNOTATED = "not_annotated"
ANNOTATED = "annotated"
BOTH = "both"
# For each approach, the table used to check whether a dataset has data, and the source of its labels.
SOURCE_TABLES = {NOT_ANNOTATED: "barcodes", ANNOTATED: "expression_lines"}
LABEL_SOURCES = {NOT_ANNOTATED: "clustering_based", ANNOTATED: "expert_curated"}

SUMMARY_SCHEMA = (
    "dataset string, approach string, n_cells_raw bigint, n_genes_raw bigint, n_cells_processed bigint,"
    " n_genes_processed bigint, cells_filtered bigint, genes_filtered bigint, cell_types bigint,"
    " mito_genes_detected bigint, mean_mito_fraction double, annotations_source string, processed_file string,"
    " full_processed_file string"
)


def resolve_approaches(approach: str) -> list[str]:
    """Expand 'not_annotated', 'annotated' or 'both' into a list of approaches."""
    if approach not in (*SOURCE_TABLES, BOTH):
        raise ValueError(
            f"Unknown approach '{approach}'; choose from {[*SOURCE_TABLES, BOTH]}."
        )
    return list(SOURCE_TABLES) if approach == BOTH else [approach]


def get_processed_store(
    spark: SparkSession, output: str, approach: str
) -> ProcessedStore:
    """Return the store of an approach's processed datasets in the output folder."""
    return ProcessedStore(spark, f"{output}/{approach}/processed")


def check_availability(tables: InputTables, approach: str = BOTH) -> DataFrame:
    """Return the listed datasets of the selected approaches, with `is_available` marking those that have data."""
    listed = tables["datasets"].select("dataset", "approach")
    available = union_all(
        tables[SOURCE_TABLES[name]]
        .select("dataset", lit(name).alias("approach"))
        .distinct()
        for name in resolve_approaches(approach)
    )
    listed = listed if approach == BOTH else listed.where(col("approach") == approach)
    return listed.join(
        available.withColumn("is_available", lit(True)), ["dataset", "approach"], "left"
    ).fillna(False)


def preprocess(
    raw: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Filter and log-normalize labeled raw counts, and flag the variable genes."""
    return flag_variable_genes(
        log_normalize(filter_quality(raw, settings), settings), settings
    )


def embed(
    scores: DataFrame,
    settings: PipelineSettings = DEFAULT_SETTINGS,
    layout: bool = False,
) -> DataFrame:
    """Return each cell with its component `scores`, its `neighbors`, and optionally layout coordinates `x` and `y`."""
    points = materialize(scores.select(*CELL_KEY, col("scores").alias("vector")))
    neighbors = materialize(neighborhoods(points, "dataset", settings))
    embedded = points.withColumnRenamed("vector", "scores").join(neighbors, CELL_KEY)
    if not layout:
        return embedded
    return embedded.join(
        lay_out(points, edge_weights(neighbors, "dataset", settings), "dataset"),
        CELL_KEY,
    )


@dataclass(frozen=True)
class PreparationPipeline:
    """Prepares the datasets in `tables` and writes the results to the `output` folder."""

    tables: InputTables
    output: str
    settings: PipelineSettings = DEFAULT_SETTINGS
    figures: bool = False
    """Whether to also store each cell's layout coordinates and write the source tables for the QC figures."""

    def store(self, approach: str) -> ProcessedStore:
        return get_processed_store(self.tables.spark, self.output, approach)

    def _read(self, table: str, datasets: Collection[str] | None) -> DataFrame:
        df = self.tables[table]
        return df if datasets is None else df.where(col("dataset").isin(list(datasets)))

    def _label_by_markers(self, datasets: Collection[str] | None) -> CellMatrix:
        barcodes = self._read("barcodes", datasets)
        entries = self.tables["matrix_entries"]
        if datasets is not None:
            libraries = materialize(barcodes.select("library_id").distinct())
            entries = entries.join(
                broadcast_if_small(libraries), "library_id", "left_semi"
            )
        raw = (
            MatrixIndex.of(barcodes, self._read("features", datasets))
            .matrix(entries)
            .materialized()
        )
        annotation = annotate_by_clustering(
            raw, self.tables["marker_sets"], self.settings
        )
        annotation.write_reports(f"{self.output}/{NOT_ANNOTATED}/annotation")
        return raw.join_cells(
            annotation.cells.select(*CELL_KEY, "cluster", "cell_type")
        ).materialized()

    def _label_by_experts(self, datasets: Collection[str] | None) -> CellMatrix:
        exports = DenseExports.parse(self._read("expression_lines", datasets))
        self._record_rejected(exports.rejected(), datasets)
        cells = with_expert_labels(
            exports.cells(), self._read("cell_annotations", datasets), "inner"
        )
        return exports.matrix(cells).materialized()

    def _record_rejected(
        self, rejected: DataFrame, datasets: Collection[str] | None
    ) -> None:
        """Overwrite these datasets' rejected records, even if there are none now, and keep those of other datasets."""
        spark = self.tables.spark
        folder = f"{self.output}/{ANNOTATED}/rejected"
        if datasets is not None and (
            previous_path := filesystem.find_latest_version(spark, folder)
        ):
            rejected = rejected.unionByName(
                spark.read.parquet(previous_path).where(
                    ~col("dataset").isin(list(datasets))
                )
            )
        rejected.write.parquet(filesystem.new_version_path(spark, folder))

    def _store_labeled(self, approach: str, raw: CellMatrix) -> None:
        matrix = preprocess(raw, self.settings)
        scores, axes = compute_component_scores(
            scale_variable_genes(matrix, self.settings), self.settings.n_components
        )
        if self.figures:
            write_figure_tables(
                raw, matrix, axes, f"{self.output}/{approach}/figures", self.settings
            )
        matrix = matrix.join_cells(
            embed(scores, self.settings, layout=self.figures), "left"
        )
        matrix = replace(matrix, cells=materialize(matrix.cells))
        self.store(approach).save(
            {FULL: matrix, HVG: scale_variable_genes(matrix, self.settings)}, raw
        )

    def process(self, approach: str, datasets: Collection[str] | None = None) -> None:
        """Label, preprocess and store the given datasets (by default, all that have data) in a single batch."""
        label_fn = (
            self._label_by_markers
            if approach == NOT_ANNOTATED
            else self._label_by_experts
        )
        with own_scratch(self.tables.spark):
            self._store_labeled(approach, label_fn(datasets))

    def summarize(self, approach: str) -> DataFrame:
        """Return one summary row per stored dataset of an approach, reading only from the store."""
        store = self.store(approach)
        try:
            full_matrix = store.load(FULL)
        except EmptyStoreError:
            return create_small_table(self.tables.spark, [], SUMMARY_SCHEMA)
        contents = store.contents()
        hvg_contents = contents.where(col("variant") == HVG)
        hvg_contents = hvg_contents.selectExpr(
            "dataset", "n_genes AS n_variable", "location AS hvg"
        )
        cell_stats = full_matrix.cells.groupBy("dataset").agg(
            count_distinct("cell_type").alias("cell_types"),
            avg("pct_counts_mt").alias("mean_mito_fraction"),
        )
        gene_stats = full_matrix.genes.groupBy("dataset").agg(
            count_if("is_mito").alias("n_mito")
        )
        summary = (
            contents.where(col("variant") == FULL)
            .join(hvg_contents, "dataset")
            .join(cell_stats, "dataset")
        )
        return summary.join(gene_stats, "dataset", "left").selectExpr(
            "dataset",
            f"'{approach}' AS approach",
            "n_cells_raw",
            "n_genes_raw",
            "n_cells AS n_cells_processed",
            "n_variable AS n_genes_processed",
            "n_cells_raw - n_cells AS cells_filtered",
            "n_genes_raw - n_variable AS genes_filtered",
            "cell_types",
            "coalesce(n_mito, 0) AS mito_genes_detected",
            "mean_mito_fraction",
            f"'{LABEL_SOURCES[approach]}' AS annotations_source",
            "hvg AS processed_file",
            "location AS full_processed_file",
        )

    def write_summary(self, approach: str = BOTH) -> DataFrame:
        """Write `summary.csv` for the selected approaches, and return its rows."""
        summary = materialize(
            union_all(map(self.summarize, resolve_approaches(approach)))
        )
        write_report(summary, self.output, "summary.csv", ["approach", "dataset"])
        return summary

    def _process_what_can_be(
        self, approach: str, datasets: list[str]
    ) -> list[tuple[str, str]]:
        """Process datasets as one batch. On a data error, bisect the batch recursively to isolate the failing datasets.

        Returns the failed datasets with their error messages. Any other error aborts the run, which can be resumed.
        """
        try:
            if datasets:
                self.process(approach, datasets)
            return []
        except Exception as error:
            if not is_data_error(error):
                raise
            log.exception("Preparing %s failed.", ", ".join(datasets))
            if len(datasets) == 1:
                return [(datasets[0], " ".join(str(error).split())[-300:])]
        halves = datasets[: len(datasets) // 2], datasets[len(datasets) // 2 :]
        return [
            failure
            for half in halves
            for failure in self._process_what_can_be(approach, half)
        ]

    def run(self, approach: str = BOTH) -> DataFrame:
        """Prepare every listed dataset that is not yet in the store, skipping any that are missing or fail.

        Returns each dataset's `status` ('processed', 'missing' or 'failed') with its stored `n_cells` and
        `n_genes`; `status.csv` also includes the `reason` for each failure. To resume an interrupted run,
        rerun it with the same output folder.
        """
        spark = self.tables.spark
        approaches = resolve_approaches(approach)
        availability = materialize(check_availability(self.tables, approach))
        write_report(
            availability, self.output, "availability.csv", ["approach", "dataset"]
        )

        def get_stored_datasets(approach_name: str) -> DataFrame:
            by_variant = (
                self.store(approach_name)
                .contents()
                .groupBy("dataset")
                .pivot("variant", [FULL, HVG])
            )
            sizes = by_variant.agg(first(struct("n_cells", "n_genes"))).dropna()
            return sizes.select(
                "dataset", lit(approach_name).alias("approach"), f"{FULL}.*"
            )

        def process_pending(approach_name: str) -> list[tuple[str, str]]:
            available = availability.where(
                (col("approach") == approach_name) & col("is_available")
            )
            pending = available.join(
                get_stored_datasets(approach_name), "dataset", "left_anti"
            ).collect()
            return self._process_what_can_be(
                approach_name, sorted(row.dataset for row in pending)
            )

        failures = [
            failure
            for batch in run_concurrently(spark, process_pending, approaches)
            for failure in batch
        ]
        statuses = availability.join(
            union_all(map(get_stored_datasets, approaches)),
            ["dataset", "approach"],
            "left",
        ).selectExpr(
            "dataset",
            "approach",
            "CASE WHEN n_cells > 0 THEN 'processed' WHEN is_available THEN 'failed' ELSE 'missing' END AS status",
            "n_cells",
            "n_genes",
        )
        statuses = materialize(statuses)
        with_errors = statuses.join(
            create_small_table(spark, failures, "dataset string, error string"),
            "dataset",
            "left",
        )
        reason_expr = "IF(status = 'failed', coalesce(error, 'no cell passes the filters'), NULL) AS reason"
        write_report(
            with_errors.selectExpr(*statuses.columns, reason_expr),
            self.output,
            "status.csv",
            ["approach", "dataset"],
        )
        self.write_summary(approach)
        if not any_processed(statuses):
            log.error("No dataset was processed.")
        return statuses


def any_processed(statuses: DataFrame) -> bool:
    """Return whether at least one dataset was processed, which counts as a successful preparation run."""
    return not statuses.where("status = 'processed'").isEmpty()
