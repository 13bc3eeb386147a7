"""Sparsity-preserving depth normalization, per-gene moments and z-scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    log1p,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from cellmill.functions.scalars import clip
from cellmill.functions.vectors import from_matrix
from cellmill.operators.fitted import apply_models
from cellmill.operators.matrix import GENE_KEY, CellMatrix
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.workspace import materialize

# A variance below this fraction of the squared mean is floating-point noise from identical values.
_NOISE_THRESHOLD = 1e-26


def log_normalize(
    matrix: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Add `log_value` to each entry: log1p of its count after scaling the cell to the target depth.

    Depth is computed over the genes currently in the matrix.
    """

    def normalize_entries(total: Column) -> Column:
        return transform(
            "entries",
            lambda entry: struct(
                entry["gene_id"].alias("gene_id"),
                entry["umi_count"].alias("umi_count"),
                log1p(settings.target_sum * entry["umi_count"] / total).alias(
                    "log_value"
                ),
            ),
        )

    entries = aggregate(
        "entries",
        lit(0.0),
        lambda total, entry: total + entry["umi_count"],
        normalize_entries,
    )
    return replace(matrix, cells=matrix.cells.withColumn("entries", entries))


def compute_gene_moments(matrix: CellMatrix, **values: Column) -> DataFrame:
    """Return the genes with `mean_<name>` and `squares_<name>` per value, and the dataset's cell count `n_total`.

    Values are expressions over an entry's fields and count as 0 where a gene is undetected.
    `squares_<name>` is the sum of squared deviations from the mean. To avoid catastrophic cancellation, it
    combines the variance among cells that detect the gene with a between-group term for the implicit zeros.
    """
    detected_stats = (
        matrix.entries()
        .groupBy(*GENE_KEY)
        .agg(
            count("*").alias("_n"),
            *(avg(value).alias(f"_mean_{name}") for name, value in values.items()),
            *(
                var_pop(value).alias(f"_variance_{name}")
                for name, value in values.items()
            ),
        )
    )
    moments = {}
    for name in values:
        mean = f"_mean_{name}"
        variance = f"_variance_{name}"
        within_term = (
            f"IF({variance} > {_NOISE_THRESHOLD} * {mean} * {mean}, {variance}, 0D)"
        )
        moments[f"mean_{name}"] = expr(f"coalesce({mean} * _n / n_total, 0D)")
        between_term = f"{mean} * {mean} * (n_total - _n) / n_total"
        moments[f"squares_{name}"] = expr(
            f"coalesce(_n * ({within_term} + {between_term}), 0D)"
        )
    return (
        matrix.genes.drop("n_total")
        .join(matrix.cell_counts("n_total"), "dataset")
        .join(detected_stats, GENE_KEY, "left")
        .withColumns(moments)
        .drop(*(column for column in detected_stats.columns if column not in GENE_KEY))
    )


def stddev_from_moments(name: str, sample: bool) -> Column:
    """Return the sample or population standard deviation from `compute_gene_moments`, or 1 if 0 or undefined."""
    sum_squares = col(f"squares_{name}")
    return when(
        sum_squares > 0, sqrt(sum_squares / (col("n_total") - int(sample)))
    ).otherwise(1.0)


def compute_log_statistics(matrix: CellMatrix) -> DataFrame:
    """Return the genes with the mean (`mean_log`) and sample standard deviation (`std_log`) of their log values."""
    moments = compute_gene_moments(matrix, log=col("log_value"))
    return materialize(
        moments.withColumn("std_log", stddev_from_moments("log", sample=True)).drop(
            "squares_log"
        )
    )


def scale(
    matrix: CellMatrix, genes: DataFrame, settings: PipelineSettings = DEFAULT_SETTINGS
) -> CellMatrix:
    """Filter to `genes` and convert log values to clipped z-scores using their `mean_log` and `std_log`.

    Adds `z` to entries, and `zero_z` to both entries and genes. `zero_z` is the z-score shared by all
    cells in the dataset that don't detect the gene, which keeps the matrix sparse.
    """

    def z_score(value: Column, mean: Column, std: Column) -> Column:
        return clip((value - mean) / std, *settings.z_range)

    return matrix.with_genes(
        genes.withColumn("zero_z", z_score(lit(0.0), col("mean_log"), col("std_log"))),
        using=["mean_log", "std_log", "zero_z"],
        z=lambda entry, gene: z_score(
            entry["log_value"], gene["mean_log"], gene["std_log"]
        ),
        zero_z=lambda _, gene: gene["zero_z"],
    )


def standardize_to_reference(matrix: CellMatrix, reference: str) -> CellMatrix:
    """Convert the other datasets' raw counts to unclipped z-scores using the reference's per-gene statistics.

    Genes are matched by name, and those missing from the reference are dropped.
    """
    in_reference = col("dataset") == reference
    moments = compute_gene_moments(matrix.where(in_reference), count=col("umi_count"))
    reference_stats = moments.select(
        "gene",
        "mean_count",
        stddev_from_moments("count", sample=False).alias("std_count"),
    )
    genes = matrix.genes.where(~in_reference).join(reference_stats, "gene")
    return matrix.where(~in_reference).with_genes(
        materialize(genes.withColumn("zero_z", expr("(0 - mean_count) / std_count"))),
        using=["mean_count", "std_count"],
        z=lambda entry, gene: (entry["umi_count"] - gene["mean_count"])
        / gene["std_count"],
    )


def above_undetected(entry: Column) -> Column:
    """Return an entry's z-score, shifted so undetected genes are 0. This preserves distances and principal axes."""
    return entry["z"] - entry["zero_z"]


def collect_zero_offsets(
    genes: DataFrame, keys: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Collect each group's `zero_z` values, sorted by gene name. These are the offsets `above_undetected` subtracts."""
    offsets_df = genes.groupBy(*keys).agg(
        sort_array(collect_list(struct("gene", "zero_z")))["zero_z"]
    )
    return {tuple(key): np.array(offset) for *key, offset in offsets_df.collect()}


def to_dense_vectors(
    scaled: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cell's z-scores, including undetected genes, as a dense `vector` sorted by gene name."""

    def restore_z_scores(offset: np.ndarray, rows: np.ndarray) -> pa.Array:
        return from_matrix(np.clip(rows + offset, *settings.z_range))

    offsets = {
        dataset: offset
        for (dataset,), offset in collect_zero_offsets(
            scaled.genes, ["dataset"]
        ).items()
    }
    vectors = scaled.own_vectors(above_undetected)
    width = max(map(len, offsets.values()), default=1)
    return apply_models(
        vectors,
        "dataset",
        offsets,
        restore_z_scores,
        "vector array<double>",
        output_width=width,
    )
