"""Selection of highly variable genes: those more dispersed than genes of similar mean expression."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expm1,
    expr,
    lit,
    log1p,
    row_number,
    stddev_samp,
    when,
)

from cellmill.functions.scalars import clip, safe_divide
from cellmill.operators.matrix import CellMatrix
from cellmill.operators.normalize import (
    stddev_from_moments,
    compute_gene_moments,
    scale,
)
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.workspace import materialize

N_MEAN_BINS = 20
MIN_BIN_DEVIATION = 1e-9
# Dispersions that are equal when rounded to this many decimals are tied at the selection threshold.
TIE_DECIMALS = 9


def compute_gene_dispersion(matrix: CellMatrix) -> DataFrame:
    """Compute per-gene dispersion statistics of a log-normalized matrix, for datasets with at least two cells.

    `log_mean` and `log_dispersion` (variance over mean) describe the normalized counts. Genes are
    grouped by `log_mean` into equal-width bins (`mean_bin`), and `dispersion_norm` is the z-score of a
    gene's dispersion within its bin. The same pass computes `mean_log` and `std_log` for scaling.
    """
    moments = compute_gene_moments(
        matrix, normalized=expm1("log_value"), log=col("log_value")
    ).where("n_total >= 2")
    gene_stats = moments.withColumns(
        {
            "std_log": stddev_from_moments("log", sample=True),
            "log_mean": log1p("mean_normalized"),
            "log_dispersion": expr(
                "ln(nullif(try_divide(squares_normalized / (n_total - 1), mean_normalized), 0))"
            ),
        }
    ).drop("mean_normalized", "squares_normalized", "squares_log")

    dataset_window = Window.partitionBy("dataset")
    min_mean = F.min("log_mean").over(dataset_window)
    max_mean = F.max("log_mean").over(dataset_window)
    mean_bin = ceil(
        safe_divide(col("log_mean") - min_mean, max_mean - min_mean) * N_MEAN_BINS
    )
    binned = gene_stats.withColumn(
        "mean_bin", clip(mean_bin, 1, N_MEAN_BINS).cast("int")
    )

    bin_window = Window.partitionBy("dataset", "mean_bin")
    dispersion = col("log_dispersion")
    bin_stddev = stddev_samp(dispersion).over(bin_window)
    dispersion_norm = when(
        dispersion.isNotNull() & (count(dispersion).over(bin_window) == 1), 1.0
    ).when(
        bin_stddev >= MIN_BIN_DEVIATION,
        (dispersion - avg(dispersion).over(bin_window)) / bin_stddev,
    )
    return binned.withColumn("dispersion_norm", dispersion_norm)


def flag_top_genes(dispersion: DataFrame, n_top: int) -> DataFrame:
    """Add `is_variable`, which is true for the `n_top` genes of each dataset by `dispersion_norm`.

    All ties at the threshold are included, and a null dispersion is compared as 0.
    """
    dataset_window = Window.partitionBy("dataset")
    ranked = dispersion.withColumn(
        "_rank",
        row_number().over(dataset_window.orderBy(desc_nulls_last("dispersion_norm"))),
    )
    threshold = F.min(when(col("_rank") <= n_top, col("dispersion_norm"))).over(
        dataset_window
    )
    meets_threshold = F.round(
        coalesce("dispersion_norm", lit(0.0)), TIE_DECIMALS
    ) >= F.round(threshold, TIE_DECIMALS)
    return ranked.withColumn("is_variable", coalesce(meets_threshold, lit(False))).drop(
        "_rank"
    )


def filter_by_cutoffs(
    dispersion: DataFrame,
    min_mean: float = 0.0125,
    max_mean: float = 3.0,
    min_dispersion: float = 0.5,
) -> DataFrame:
    """Return all genes strictly within fixed cutoffs on `log_mean` and `dispersion_norm`."""
    mean = col("log_mean")
    return dispersion.where(
        (mean > min_mean)
        & (mean < max_mean)
        & (col("dispersion_norm") > min_dispersion)
    )


def flag_variable_genes(
    matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Add `is_variable` and the columns of `compute_gene_dispersion` to the matrix's genes."""
    genes = matrix.genes.select("dataset", "gene_id", "gene", "is_mito", "n_cells")
    flagged = flag_top_genes(
        compute_gene_dispersion(replace(matrix, genes=genes)), settings.n_top_genes
    )
    # Dispersion is undefined for a dataset with only one cell, so keep its genes and flag them as not variable.
    one_cell_genes = genes.join(
        matrix.cell_counts().where("n_cells = 1"), "dataset", "left_semi"
    )
    all_genes = flagged.unionByName(
        one_cell_genes.withColumn("is_variable", lit(False)), allowMissingColumns=True
    )
    return replace(matrix, genes=materialize(all_genes))


def scale_variable_genes(
    matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Select the genes flagged by `flag_variable_genes` and scale them to z-scores."""
    return scale(matrix, matrix.genes.where("is_variable"), settings)
