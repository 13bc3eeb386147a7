"""A persistable model fitted on a reference dataset, used to annotate new datasets from their raw counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cellmill.models.spark_ml import LogisticRegression
from cellmill.models.training import TrainingSet, make_scorer, softmax, with_prediction
from cellmill.operators.filters import filter_depth, verdict
from cellmill.operators.gene_sets import MIN_VARIABLE_GENES
from cellmill.operators.joins import join_group_rows, create_small_table
from cellmill.operators.labels import is_known
from cellmill.operators.matrix import CELL_KEY, CellMatrix
from cellmill.operators.normalize import (
    above_undetected,
    log_normalize,
    compute_log_statistics,
    scale,
)
from cellmill.operators.pca import compute_component_scores
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.workspace import materialize

log = logging.getLogger(__name__)

_GENES_SCHEMA = "gene string, mean double, loadings array<double>"
_CLASSES_SCHEMA = "cell_type string, weights array<double>, intercept double"


@dataclass(frozen=True)
class ReferenceModel:
    """PCA loadings and a logistic regression. Stores no per-cell data, and is empty if PCA yields no components."""

    genes: DataFrame
    """Each `gene` with the `mean` of its z-scores in the reference, and its `loadings`."""
    classes: DataFrame
    """Each `cell_type` with its `weights` on the components and its `intercept`."""

    @classmethod
    def fit(
        cls, reference: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
    ) -> ReferenceModel:
        """Fit the model on the cells of known type and the variable genes of one preprocessed dataset."""
        labeled = replace(
            reference.where(is_known()), genes=reference.genes.where("is_variable")
        )
        scaled = scale(labeled, compute_log_statistics(labeled), settings)
        scores, axes_by_dataset = compute_component_scores(
            scaled, settings.n_components
        )
        genes, classes = [], []
        for dataset, axes in axes_by_dataset.items():
            gene_names, zero_z = zip(
                *scaled.genes.orderBy("gene").select("gene", "zero_z").collect()
            )
            genes = zip(gene_names, axes.mean + zero_z, axes.loadings)
            cells = scores.selectExpr(
                "dataset AS problem", "cell_id", "cell_type", "scores AS vector"
            )
            training_set = TrainingSet.of(materialize(cells))
            single_class_coefficients = np.zeros((1, len(axes.variances))), np.zeros(1)
            coefficients = (
                LogisticRegression()
                .coefficients(training_set)
                .get(dataset, single_class_coefficients)
            )
            classes = zip(training_set.classes.first().classes, *coefficients)
        return cls(
            create_small_table(scores.sparkSession, genes, _GENES_SCHEMA),
            create_small_table(scores.sparkSession, classes, _CLASSES_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReferenceModel:
        return cls(
            spark.read.parquet(f"{path}/genes"), spark.read.parquet(f"{path}/classes")
        )

    def save(self, path: str) -> None:
        """Write the model to a path that does not exist yet."""
        self.genes.write.parquet(f"{path}/genes")
        self.classes.write.parquet(f"{path}/classes")

    def annotate(
        self, raw: CellMatrix, settings: PipelineSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Return `n_shared_genes`, `predicted_label` and `confidence` for cells passing depth and viability filters.

        Each dataset is scaled independently, and model genes missing from it get a z-score of 0. Its labels are
        null if it shares too few genes with the model. An empty model returns no rows. Existing labels are ignored.
        """
        unlabeled = raw.with_cell_column("cell_type", lit(None).cast("string"))
        matrix = log_normalize(
            filter_depth(unlabeled, settings).where(verdict(settings) == "no_label"),
            settings,
        )
        shared_matrix = replace(
            matrix, genes=matrix.genes.join(self.genes, "gene", "left_semi")
        )
        scaled = scale(shared_matrix, compute_log_statistics(shared_matrix), settings)

        labels = sorted(row.cell_type for row in self.classes.collect())
        vectors = (
            scaled.renumbered()
            .vectors(above_undetected)
            .selectExpr(*CELL_KEY, "dataset AS problem", "vector")
        )
        scorer = make_scorer(
            lambda model, rows: softmax(rows @ model[0] + model[1]),
            self._per_dataset(scaled.genes),
        )
        predictions = with_prediction(
            scorer(vectors).withColumn("classes", lit(labels).cast("array<string>"))
        )

        gene_counts = scaled.genes.groupBy("dataset").agg(
            count("*").alias("n_shared_genes")
        )
        cells = matrix.cells.select(*CELL_KEY).where(lit(bool(labels)))
        cells = join_group_rows(cells, gene_counts, ["dataset"], how="left").fillna(
            0, "n_shared_genes"
        )
        columns = [
            "dataset",
            "cell_id",
            "n_shared_genes",
            "predicted_label",
            "confidence",
        ]
        return cells.join(predictions, CELL_KEY, "left").select(*columns)

    def _per_dataset(
        self, scaled_genes: DataFrame
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Compose PCA and the classifier, both linear, into per-dataset weights and intercepts for sparse vectors."""
        shared_genes = (
            scaled_genes.select("dataset", "gene", "zero_z")
            .toPandas()
            .sort_values("gene")
        )
        if shared_genes.empty:
            return {}
        genes = self.genes.toPandas().set_index("gene")
        classes = self.classes.toPandas().sort_values("cell_type")
        gene_weights = np.stack(genes["loadings"]) @ np.stack(classes["weights"]).T
        intercepts = (
            classes["intercept"].to_numpy() - genes["mean"].to_numpy() @ gene_weights
        )
        models = {}
        for dataset, dataset_genes in shared_genes.groupby("dataset"):
            if len(dataset_genes) >= MIN_VARIABLE_GENES:
                dataset_weights = gene_weights[
                    genes.index.get_indexer(dataset_genes["gene"])
                ]
                models[dataset] = (
                    dataset_weights,
                    intercepts + dataset_genes["zero_z"].to_numpy() @ dataset_weights,
                )
        return models


def find_unlabeled_datasets(annotated: DataFrame) -> DataFrame:
    """Log and return the datasets that share too few genes with the model to be annotated."""
    datasets = materialize(
        annotated.where("predicted_label IS NULL")
        .select("dataset", "n_shared_genes")
        .distinct()
    )
    for row in datasets.collect():
        log.warning(
            "%s has only %d of the model's genes; its cells get no label.", *row
        )
    return datasets
