"""Quality filters for cells and genes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, size, when

from cellmill.operators.labels import is_known, is_labeled
from cellmill.operators.matrix import GENE_KEY, CellMatrix
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.workspace import materialize


def has_enough_genes(settings: PipelineSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether a cell has at least `min_genes` detected genes, which excludes empty droplets."""
    return col("n_genes") >= settings.min_genes


def verdict(settings: PipelineSettings = DEFAULT_SETTINGS) -> Column:
    """Return the first filter that a cell fails, or 'kept' if it passes all of them."""
    return (
        when(~has_enough_genes(settings), "few_genes")
        .when(col("pct_counts_mt") >= settings.max_pct_mito, "high_mito")
        .when(~is_labeled(), "no_label")
        .otherwise("kept")
    )


def passes_cell_filters(settings: PipelineSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether a cell passes the gene count, mitochondrial and label filters."""
    return verdict(settings) == "kept"


def _select_detected_genes(matrix: CellMatrix, min_cells: int) -> DataFrame:
    cells_per_gene = (
        matrix.entries().groupBy(*GENE_KEY).agg(count("*").alias("n_cells"))
    )
    genes_with_counts = (
        matrix.genes.drop("n_cells")
        .join(cells_per_gene, GENE_KEY, "left")
        .fillna(0, "n_cells")
    )
    return materialize(genes_with_counts.where(col("n_cells") >= min_cells))


def select_passing_genes(
    raw_matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return genes detected in at least `min_cells` cells, with the count in `n_cells`.

    Only cells that pass the gene count filter are counted. The other cell filters are not applied.
    """
    return _select_detected_genes(
        raw_matrix.where(has_enough_genes(settings)), settings.min_cells
    )


def filter_depth(
    raw_matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Drop cells with too few genes, then rarely detected genes. Needs no labels, so it can run before clustering."""
    return raw_matrix.where(has_enough_genes(settings)).with_genes(
        select_passing_genes(raw_matrix, settings)
    )


def filter_quality(
    raw_matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Apply `filter_depth`, then drop cells that have a high mitochondrial percentage or no label."""
    return filter_depth(raw_matrix, settings).where(passes_cell_filters(settings))


def refilter_for_training(
    matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Reapply the depth filters to the remaining entries of a filtered matrix, then drop cells of unknown type."""
    depth_filtered = matrix.where(size("entries") >= settings.min_genes)
    return depth_filtered.with_genes(
        _select_detected_genes(depth_filtered, settings.min_cells)
    ).where(is_known())
