"""Normalization, gene selection, scaling and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellmill.operators import gene_sets, normalize, pca, variable_genes
from cellmill.operators.filters import filter_depth, refilter_for_training
from cellmill.queries.inputs import REFERENCE_DATASET, Inputs


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the QC-filtered matrix to 10,000 counts per cell and log-transform it."""
    entries = Inputs(spark, data_dir).normalized().named_entries()
    return entries.select("dataset", "cell_id", "gene", "umi_count", "log_value")


def gene_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's dispersion, normalized against genes with similar mean expression."""
    genes = variable_genes.compute_gene_dispersion(Inputs(spark, data_dir).normalized())
    return genes.select(
        "dataset", "gene", "log_mean", "log_dispersion", "mean_bin", "dispersion_norm"
    )


def variable_genes_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most variable genes of each dataset, including ties."""
    genes = Inputs(spark, data_dir).preprocessed().genes
    return genes.where("is_variable").select(
        "dataset", "gene", "log_mean", "dispersion_norm"
    )


def variable_genes_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select variable genes by fixed cutoffs over all depth-filtered cells, as used to cluster unlabeled cells."""
    normalized = normalize.log_normalize(
        filter_depth(Inputs(spark, data_dir).unlabeled().materialized())
    )
    genes = variable_genes.filter_by_cutoffs(
        variable_genes.compute_gene_dispersion(normalized)
    )
    return genes.select("dataset", "gene", "log_mean", "dispersion_norm")


def scale_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the variable genes to clipped z-scores; `zero_z` is the z-score of cells with no row for the gene."""
    scaled = variable_genes.scale_variable_genes(Inputs(spark, data_dir).preprocessed())
    return scaled.named_entries().select("dataset", "cell_id", "gene", "z", "zero_z")


def union_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared feature set: genes that are variable in any dataset and pass filtering in all of them."""
    return gene_sets.union_genes(Inputs(spark, data_dir).preprocessed().genes)


def gene_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset shares enough genes with the reference for label transfer and training."""
    return gene_sets.overlap_with_reference(
        Inputs(spark, data_dir).preprocessed().genes, REFERENCE_DATASET
    )


def union_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense, scaled feature vector over the union genes for each cell of known type."""
    scaled = gene_sets.scale_union_genes(Inputs(spark, data_dir).preprocessed())
    return normalize.to_dense_vectors(scaled).selectExpr(
        "dataset", "cell_id", "cell_type", "vector AS feature_vector"
    )


def own_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variable genes and scaling statistics used when training on each dataset independently."""
    genes = variable_genes.flag_variable_genes(
        refilter_for_training(Inputs(spark, data_dir).normalized())
    ).genes
    selected_genes = genes.where("is_variable")
    return selected_genes.selectExpr(
        "dataset",
        "gene",
        "n_total AS n_cells",
        "dispersion_norm",
        "mean_log",
        "std_log",
    )


def standardize_to_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the other datasets' counts using the reference's per-gene mean and standard deviation."""
    standardized = normalize.standardize_to_reference(
        Inputs(spark, data_dir).filtered(), REFERENCE_DATASET
    )
    return standardized.named_entries("zero_z").select(
        "dataset", "cell_id", "gene", "z", "zero_z"
    )


def pca_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cell onto up to 50 principal components of its dataset's scaled variable genes."""
    scores, _ = pca.compute_component_scores(
        variable_genes.scale_variable_genes(Inputs(spark, data_dir).preprocessed())
    )
    return scores.select("dataset", "cell_id", "cell_type", "scores")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component, to help choose how many to keep."""
    _, components = pca.compute_component_scores(
        variable_genes.scale_variable_genes(Inputs(spark, data_dir).preprocessed())
    )
    return pca.explained_variance(spark, components)


def pca_reference_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all datasets' cells onto the reference's principal components and report the residuals."""
    scaled = gene_sets.scale_union_genes(Inputs(spark, data_dir).preprocessed())
    feature_space = scaled.genes.withColumn("space", lit("union"))
    aligned = scaled.aligned(feature_space, n_spaces=1).with_cell_column(
        "is_reference", col("source") == REFERENCE_DATASET
    )
    projected = pca.compute_shared_scores(aligned, feature_space)
    return projected.selectExpr(
        "source AS dataset", "cell_id", "cell_type", "scores", "residual"
    )


def pca_all_genes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate PCA loadings from the log-normalized values of all genes that pass filtering."""
    loadings = pca.compute_gene_loadings(
        Inputs(spark, data_dir).normalized(), lambda entry: entry["log_value"]
    )
    return loadings.selectExpr("dataset", "gene", "mean AS mean_log", "loadings")
