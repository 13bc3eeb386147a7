"""Resolve positional matrix entries into raw counts per cell and gene."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
)

from cellmill.operators.genes import catalog, select_named_genes
from cellmill.operators.joins import broadcast_if_small
from cellmill.operators.matrix import CellMatrix
from cellmill.settings import SEED
from cellmill.workspace import materialize

CELL_POSITION_KEY = ["library_id", "cell_idx"]
ENTRY_POSITION_KEY = [*CELL_POSITION_KEY, "feature_idx"]
FEATURE_KEY = ["dataset", "feature_idx"]

# A cell with more entries than this is skewed by duplicate rows. A small sample is enough to detect it.
SKEW_THRESHOLD_ROWS = 1_000_000
_SKEW_SAMPLE_FRACTION = 1e-4
# Target number of entries that one task aggregates in memory.
TASK_ENTRIES = 1_500_000


def pct_mito() -> Column:
    """Return the mitochondrial percentage of a cell's counts, or null for an empty cell."""
    return expr("try_divide(100D * total_counts_mt, total_counts)")


def assemble_matrix(
    cells: DataFrame,
    genes: DataFrame,
    counts: DataFrame,
    key: Sequence[str],
    gene_bound: int,
) -> CellMatrix:
    """Aggregate positive counts (`key`, `gene_id`, `is_mito`, `umi_count`) into one row per cell.

    The same aggregation computes each cell's QC metrics: `n_genes`, `total_counts`,
    `total_counts_mt` and `pct_counts_mt`. They describe the raw cell and are not updated by
    later filters. If `counts` has a `cell_id` column, it distinguishes cells that share a key.
    """
    cell_id_columns = (
        [col("cell_id").alias("_owner")] if "cell_id" in counts.columns else []
    )
    # Group by the id first: the aggregation sorts the counts, which is fastest when the leading column is unique per cell.
    per_cell = counts.groupBy(
        *cell_id_columns, *(col(name).alias(f"_{name}") for name in key)
    ).agg(
        count("*").alias("n_genes"),
        F.sum("umi_count").alias("total_counts"),
        expr("sum(umi_count) FILTER (WHERE is_mito)").alias("total_counts_mt"),
        collect_list(struct("gene_id", "umi_count")).alias("entries"),
    )
    # Match the id with a range condition so it is not an equi-join key and the counts stay partitioned by `key`.
    join_conditions = [col(name) == col(f"_{name}") for name in key]
    join_conditions += (
        [col("cell_id").between(col("_owner"), col("_owner"))]
        if cell_id_columns
        else []
    )
    rows = (
        cells.join(per_cell.hint("merge"), join_conditions, "left")
        .drop("_owner", *(f"_{name}" for name in key))
        .fillna(0, ["n_genes", "total_counts", "total_counts_mt"])
        .withColumns(
            {"pct_counts_mt": pct_mito(), "entries": coalesce("entries", array())}
        )
    )
    return CellMatrix(rows, genes, gene_bound)


def sum_entries_by_position(entries: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum the positive counts at each matrix position, combining top-ups and duplicate rows.

    This runs before any join so that map-side aggregation shrinks heavily duplicated entries.
    """
    return (
        entries.where("umi_count > 0")
        .groupBy(*ENTRY_POSITION_KEY)
        .agg(F.sum("umi_count").alias("umi_count"), *extra_aggregates)
    )


def _max_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def _partition_by_cell(entries: DataFrame, latest: Sequence[str]) -> DataFrame:
    """Repartition the positive entries by cell so that one shuffle serves the sum, join and per-cell aggregation.

    Only if a cell is skewed are entries pre-aggregated by position, in an extra shuffle that spreads its rows.
    Large inputs are partitioned by row count: entries compress so well that partitions sized by bytes would spill.
    """
    positive_entries = entries.where("umi_count > 0").select(
        *ENTRY_POSITION_KEY, "umi_count", *latest
    )
    sample_counts = (
        entries.select(*CELL_POSITION_KEY)
        .sample(_SKEW_SAMPLE_FRACTION, SEED)
        .groupBy(*CELL_POSITION_KEY)
        .count()
    )
    n_sampled, max_per_cell = (
        sample_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    rows = (
        positive_entries
        if max_per_cell <= SKEW_THRESHOLD_ROWS * _SKEW_SAMPLE_FRACTION
        else sum_entries_by_position(positive_entries, *_max_aggregates(latest))
    )
    n_tasks = math.ceil(n_sampled / _SKEW_SAMPLE_FRACTION / TASK_ENTRIES)
    if n_tasks <= entries.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*CELL_POSITION_KEY)
    return rows.repartition(n_tasks, *CELL_POSITION_KEY)


@dataclass(frozen=True)
class MatrixIndex:
    """Lookup tables that map matrix positions to cells (per library) and genes (per dataset)."""

    cells: DataFrame
    """`cell_id`, `dataset`, `library_id`, `cell_idx`, and any additional cell metadata columns."""
    genes: DataFrame
    """`dataset`, `gene`, `feature_idx`, `feature_id`, `is_mito`, `gene_id`."""
    n_features: int

    @classmethod
    def of(cls, barcodes: DataFrame, features: DataFrame) -> MatrixIndex:
        return cls(barcodes, catalog(select_named_genes(features)), features.count())

    def materialized(self) -> MatrixIndex:
        """Return a copy with the gene table materialized, for reuse across batches."""
        return replace(self, genes=materialize(self.genes))

    def resolve(self, entries: DataFrame) -> DataFrame:
        """Join batch or streaming entries to their cell and gene. Entries that lack either are dropped."""
        with_cells = entries.join(
            self.cells.select(*CELL_POSITION_KEY, "dataset", "cell_id"),
            CELL_POSITION_KEY,
        )
        return with_cells.join(
            broadcast_if_small(self.genes, self.n_features), FEATURE_KEY
        )

    def counts(self, entries: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
        """Return one row per cell and detected gene, with its raw `umi_count` and the max of each `latest` time column."""
        return self.resolve(
            sum_entries_by_position(
                _partition_by_cell(entries, latest), *_max_aggregates(latest)
            )
        )

    def matrix(self, entries: DataFrame, cells: DataFrame | None = None) -> CellMatrix:
        """Build the raw count matrix, including empty cells. `cells` can supply extra columns, such as labels."""
        cells = self.cells if cells is None else cells
        return assemble_matrix(
            cells, self.genes, self.counts(entries), CELL_POSITION_KEY, self.n_features
        )


def audit_entries(
    entries: DataFrame, barcodes: DataFrame, features: DataFrame
) -> DataFrame:
    """Count, per library, the entries that are used and those dropped for each reason."""
    position_counts = entries.groupBy(*ENTRY_POSITION_KEY).agg(
        count("*").alias("n_rows"),
        expr("count_if(umi_count > 0)").alias("n_positive"),
        expr("sum(greatest(umi_count, 0))").alias("umi_count"),
    )
    genes = select_named_genes(features).select(*FEATURE_KEY, "gene")
    feature_flags = features.join(genes, FEATURE_KEY, "left").select(
        *FEATURE_KEY, col("gene").isNotNull().alias("is_gene")
    )
    joined = position_counts.join(
        barcodes.select(*CELL_POSITION_KEY, "dataset"), CELL_POSITION_KEY, "left"
    ).join(broadcast_if_small(feature_flags, features.count()), FEATURE_KEY, "left")
    return joined.groupBy("library_id").agg(
        F.sum("n_rows").alias("n_entries"),
        expr("sum(IF(dataset IS NULL, n_rows, 0))").alias("n_no_cell"),
        expr("sum(IF(dataset IS NOT NULL AND is_gene IS NULL, n_rows, 0))").alias(
            "n_no_feature"
        ),
        expr("sum(IF(NOT is_gene, n_rows, 0))").alias("n_not_gene"),
        expr("sum(IF(is_gene, n_rows - n_positive, 0))").alias("n_no_count"),
        expr("sum(IF(is_gene, n_positive, 0))").alias("n_used"),
        expr("count_if(is_gene AND n_positive > 0)").alias("n_pairs"),
        expr("sum(IF(is_gene, umi_count, 0))").alias("total_counts"),
    )
