"""Quality control (QC) metrics and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators import quality
from cellmill.operators.counts import audit_entries
from cellmill.operators.filters import select_passing_genes, verdict
from cellmill.queries.inputs import Inputs


def cell_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's detected gene count, total counts and mitochondrial percentage before filtering."""
    cells = Inputs(spark, data_dir).unlabeled().cells
    return cells.select(
        "dataset",
        "cell_id",
        "n_genes",
        "total_counts",
        "total_counts_mt",
        "pct_counts_mt",
    )


def gene_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's detection frequency, total and mean count, and dropout rate before filtering."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index()
    return quality.gene_metrics(
        index.counts(inputs["matrix_entries"]), index.genes, index.cells
    )


def top_expressed_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most highly expressed genes of each dataset."""
    inputs = Inputs(spark, data_dir)
    return quality.most_expressed(
        inputs.index().resolve(inputs["matrix_entries"].where("umi_count > 0"))
    )


def dataset_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's size, sparsity and typical cell quality before and after filtering."""
    raw = Inputs(spark, data_dir).raw()
    return quality.dataset_summary(raw, select_passing_genes(raw))


def library_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each library's matrix entries were handled: used, or dropped and for what reason."""
    inputs = Inputs(spark, data_dir)
    return audit_entries(
        inputs["matrix_entries"], inputs["barcodes"], inputs["features"]
    )


def library_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each library's median gene count, depth and mitochondrial percentage to detect low-quality batches."""
    return quality.library_medians(Inputs(spark, data_dir).unlabeled().cells)


def qc_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of genes per cell, depth, gene detection rate and mitochondrial percentage."""
    return quality.quality_histograms(Inputs(spark, data_dir).raw())


def filter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cell passes the gene count, mitochondrial and label filters."""
    return (
        Inputs(spark, data_dir)
        .cells()
        .select("dataset", "cell_id", "cell_type", verdict().alias("verdict"))
    )


def filter_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes detected in at least three cells that pass the depth filter."""
    return select_passing_genes(Inputs(spark, data_dir).unlabeled()).select(
        "dataset", "gene", "n_cells"
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and genes removed at each filtering step."""
    raw = Inputs(spark, data_dir).raw()
    return quality.funnel(raw.cells, raw.genes, select_passing_genes(raw))


def cell_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell type composition of each dataset before and after filtering."""
    return quality.composition(Inputs(spark, data_dir).cells())
