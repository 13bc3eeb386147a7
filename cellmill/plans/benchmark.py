"""Benchmarks of the classifiers and label transfer methods, within a dataset and across datasets.

A run trains on cells of the reference dataset and tests on either a held-out split of that dataset
or all of another dataset. Runs with the same training cells share their principal components. If their
labels also match, they share their models, so each is fitted once regardless of the number of test datasets.

Each model's predictions are saved to the prediction store as soon as they are computed. A rerun with the same
output fits only models that are unfinished or whose inputs changed. A failed model is reported, and the rest continue.

Output folder:

    run_name=.../performance.csv, per_class.csv, classes.csv
    predictions/run_name=.../     the prediction log used to compute the metrics
    ledger/                       the prediction store: all attempts, keyed by model and input digest
    skipped.csv                   the skipped runs and models, with reasons
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cellmill.models import CLASSIFIERS
from cellmill.models.training import Classifier, TrainingSet, fit_and_predict
from cellmill.models.validation import build_fold_training_rows, fold_problem_name
from cellmill.operators import gene_sets
from cellmill.operators.curves import LEADERBOARD_METRICS
from cellmill.operators.evaluation import LABEL_COLUMNS, MODEL_KEY
from cellmill.operators.joins import join_group_rows, create_small_table, union_all
from cellmill.operators.labels import (
    compare_vocabularies,
    harmonize_cell_types,
    build_vocabularies,
)
from cellmill.operators.matrix import CELL_KEY, GENE_KEY
from cellmill.operators.pca import compute_shared_scores
from cellmill.operators.splits import assign_folds, split_by_label
from cellmill.operators.transfer import transfer_by_distance, transfer_by_projection
from cellmill.plans.features import FeatureSet, Run
from cellmill.plans.reports import write_model_reports
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.sources.ledger import PredictionStore, compute_digest
from cellmill.sources.tables import replace_partitions
from cellmill.sources.text_files import write_report
from cellmill.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

KNN_TRANSFER = "knn_transfer"
TRANSFER_MODELS = [KNN_TRANSFER, "projection_transfer"]
_TOO_FEW_GENES_REASON = "too few shared variable genes"
RESULT_SCHEMA = (
    "run_name string, model string, n_train bigint, n_test bigint, n_genes bigint, "
    + ", ".join(f"{metric} double" for metric in LEADERBOARD_METRICS)
)


def _class_score_struct(label: Column, probability: Column) -> Column:
    return struct(label.alias("cell_type"), probability.alias("probability"))


@dataclass(frozen=True)
class Benchmark:
    """Trains, evaluates and reports runs on one feature set. Labels are only harmonized if a label map is given."""

    features: FeatureSet
    output: str
    label_map: DataFrame | None = None
    classifiers: Mapping[str, Classifier] = field(default_factory=lambda: CLASSIFIERS)
    settings: PipelineSettings = DEFAULT_SETTINGS

    @property
    def _spark(self) -> SparkSession:
        return self.features.scaled.cells.sparkSession

    def run(self, runs: Sequence[Run]) -> DataFrame:
        """Execute the runs and return one row per run and model, with schema `RESULT_SCHEMA`."""
        if not runs or self.features.reference is None:
            log.warning("There is nothing to benchmark.")
            skipped_rows = [
                (run.name, model, _TOO_FEW_GENES_REASON)
                for run in runs
                for model in [*self.classifiers, *TRANSFER_MODELS]
            ]
            skipped = create_small_table(
                self._spark,
                skipped_rows,
                "run_name string, model string, reason string",
            )
            write_report(skipped, self.output, "skipped.csv", MODEL_KEY)
            return create_small_table(self._spark, [], RESULT_SCHEMA)

        design = self._design(runs)
        run_cells = self._members(design.where("has_genes"), len(runs))
        split_sizes = run_cells.groupBy("run_name").agg(
            count_if("is_reference").alias("n_train"),
            count_if(~col("is_reference")).alias("n_test"),
        )
        design = materialize(design.join(split_sizes, "run_name", "left").fillna(0))

        predictions, failures = self._predict(design.where("n_test > 0"), run_cells)
        replace_partitions(predictions, f"{self.output}/predictions", "run_name")

        metrics = write_model_reports(predictions, self.output).join(design, "run_name")
        n_genes_expr = f"IF(model = '{KNN_TRANSFER}', n_kept_genes, n_genes) AS n_genes"
        results = metrics.selectExpr(
            *MODEL_KEY, "n_train", "n_test", n_genes_expr, *LEADERBOARD_METRICS
        )
        self._report_skipped(design, results, failures)
        return results

    def _design(self, runs: Sequence[Run]) -> DataFrame:
        """Build the experiment design: one row per run, with the number of genes shared by its reference and query.

        Runs with the same `space` share principal components, and runs with the same `problem` share models.
        """
        features = self.features
        rows = [
            (run.name, features.reference, run.test_dataset, run.with_transfer)
            for run in runs
        ]
        schema = (
            "run_name string, reference string, query string, with_transfer boolean"
        )
        design = create_small_table(self._spark, rows, schema)

        pairs = design.withColumnRenamed("run_name", "space")
        for count_col, matrix in (
            ("n_genes", features.scaled),
            ("n_kept_genes", features.normalized),
        ):
            shared_genes = gene_sets.shared_genes(matrix.genes, pairs).where(
                col("dataset") == features.reference
            )
            gene_counts = shared_genes.groupBy(col("space").alias("run_name")).agg(
                count("*").alias(count_col)
            )
            design = design.join(gene_counts, "run_name", "left").fillna(0)
        if self.label_map is None:
            design = design.withColumn("needs_harmonizing", lit(False))
        else:
            overlap = compare_vocabularies(
                build_vocabularies(features.scaled.cells, self.label_map),
                features.reference,
            )
            design = design.join(
                overlap.selectExpr("dataset AS query", "needs_harmonizing"),
                "query",
                "left",
            )

        unsplit_space = (
            lit("whole") if features.is_union else concat(lit("whole for "), "query")
        )
        return materialize(
            design.fillna(False)
            .withColumn("is_split", col("query") == col("reference"))
            .withColumn(
                "has_genes",
                col("is_split") | (col("n_genes") >= gene_sets.MIN_VARIABLE_GENES),
            )
            .withColumn(
                "space", when(col("is_split"), "split").otherwise(unsplit_space)
            )
            .withColumn(
                "problem",
                expr(
                    "concat(IF(needs_harmonizing, 'harmonized ', 'original '), space)"
                ),
            )
        )

    def _members(self, design: DataFrame, n_runs: int) -> DataFrame:
        """Return each run's cells with `source` dataset, label and `is_reference`, excluding labels unseen in training."""
        cells = self.features.scaled.cells.select(*CELL_KEY, "cell_type")
        in_reference = col("dataset") == self.features.reference
        cells = union_all(
            [split_by_label(cells.where(in_reference)), cells.where(~in_reference)]
        )
        if self.label_map is None:
            cells = cells.withColumn("common_label", col("cell_type"))
        else:
            cells = harmonize_cell_types(cells, self.label_map)

        run_datasets = design.withColumn(
            "dataset", explode(array_distinct(array("reference", "query")))
        )
        run_cells = materialize(
            join_group_rows(cells, run_datasets, ["dataset"], 2 * n_runs).selectExpr(
                "run_name",
                "dataset AS source",
                "cell_id",
                "IF(needs_harmonizing, common_label, cell_type) AS cell_type",
                "IF(is_split, side = 'train', dataset = reference) AS is_reference",
            )
        )
        train_classes = (
            run_cells.where("is_reference").select("run_name", "cell_type").distinct()
        )
        return join_group_rows(run_cells, train_classes, train_classes.columns)

    def _digests(self, design: DataFrame, run_cells: DataFrame) -> dict[str, str]:
        """Compute a digest of each run's cells, labels, counts, genes and settings, unaffected by rounding errors."""

        def checksum_by(key_col: str, *tables: DataFrame) -> dict[str, int]:
            row_hashes = (
                df.select(key_col, xxhash64(lit(i), "*").alias("hash"))
                for i, df in enumerate(tables)
            )
            return dict(
                union_all(row_hashes).groupBy(key_col).agg(bit_xor("hash")).collect()
            )

        normalized = self.features.normalized
        scaled = self.features.scaled
        genes = (
            matrix.genes.select(*GENE_KEY, "gene") for matrix in (normalized, scaled)
        )
        dataset_checksums = checksum_by(
            "dataset",
            normalized.entries("cell_id"),
            scaled.cells.select(*CELL_KEY),
            *genes,
        )
        run_checksums = checksum_by("run_name", run_cells)
        return {
            run.run_name: compute_digest(
                run,
                run_checksums[run.run_name],
                dataset_checksums[run.reference],
                dataset_checksums[run.query],
                self.settings,
            )
            for run in design.collect()
        }

    def _predict(
        self, design: DataFrame, run_cells: DataFrame
    ) -> tuple[DataFrame, dict[str, Exception]]:
        """Return the predictions of all models, reusing stored ones, and the exceptions of the models that failed."""
        digests = self._digests(design, run_cells)
        store = PredictionStore(self._spark, f"{self.output}/ledger")
        transfer_runs = [
            run.run_name for run in design.where("with_transfer").collect()
        ]
        stages_lock, failures = threading.Lock(), {}

        def get_run_inputs(runs: tuple[str, ...]) -> tuple[DataFrame, DataFrame, int]:
            return design.where(col("run_name").isin(*runs)), run_cells, len(runs)

        get_cached_stages = cache(lambda runs: self._stages(*get_run_inputs(runs)))

        def predict(model: str, runs: tuple[str, ...]) -> DataFrame:
            if model in TRANSFER_MODELS:
                return self._transfer(model, *get_run_inputs(runs))
            with stages_lock:
                training_set, cells = get_cached_stages(runs)
            predictions = fit_and_predict(self.classifiers[model], training_set, cells)
            scores = when(
                col("stage") == "test",
                zip_with("classes", "probabilities", _class_score_struct),
            )
            return predictions.withColumns({"model": lit(model), "scores": scores})

        def load_or_predict(model: str) -> DataFrame | None:
            runs = transfer_runs if model in TRANSFER_MODELS else digests
            model_digests = {
                run: compute_digest(digests[run], self.classifiers.get(model))
                for run in runs
            }
            try:
                return store.predictions(model, model_digests, partial(predict, model))
            except Exception as error:
                log.exception("The model %s failed.", model)
                failures[model] = error
                return None

        models = [*self.classifiers, *(TRANSFER_MODELS if transfer_runs else [])]
        model_predictions = run_concurrently(
            self._spark, load_or_predict, models, len(models)
        )
        if len(failures) == len(models):
            raise failures[models[0]]
        return (
            materialize(union_all(df for df in model_predictions if df is not None)),
            failures,
        )

    def _points(
        self, design: DataFrame, run_cells: DataFrame, n_runs: int
    ) -> DataFrame:
        """Return each run's cells with their `problem`, and their principal component scores as `vector`."""
        run_spaces = design.selectExpr("run_name", "space AS dataset", "problem")
        run_cells = join_group_rows(run_cells, run_spaces, ["run_name"], n_runs)
        join_key = [*CELL_KEY, "source"]
        shared_genes = materialize(
            gene_sets.shared_genes(self.features.scaled.genes, design)
        )
        reference_flags = run_cells.select(*join_key, "is_reference").distinct()
        aligned = self.features.scaled.aligned(shared_genes, n_runs).join_cells(
            reference_flags
        )
        scores = compute_shared_scores(
            aligned, shared_genes, self.settings.n_components
        ).select(*join_key, "scores")
        # A single training cell yields no principal components; use a zero vector so a model can still be fitted.
        points = run_cells.join(scores, join_key, "left").withColumn(
            "vector", coalesce("scores", lit([0.0]))
        )
        return materialize(points.drop("scores"))

    def _stages(
        self, design: DataFrame, run_cells: DataFrame, n_runs: int
    ) -> tuple[TrainingSet, DataFrame]:
        """Return the training set and the cells to predict in the training, cross-validation and test stages."""
        points = self._points(design, run_cells, n_runs)
        train_points = points.where("is_reference").select(
            "problem", "cell_id", "cell_type", "vector"
        )
        with_folds = materialize(
            assign_folds(train_points.dropDuplicates(["cell_id", "problem"]), "problem")
        )
        training_set = TrainingSet.of(
            materialize(with_folds.unionByName(build_fold_training_rows(with_folds)))
        )

        run_train_points = join_group_rows(
            with_folds, design.select("run_name", "problem"), ["problem"], n_runs
        )
        stages = [
            run_train_points.drop("fold").withColumn("stage", lit("train")),
            run_train_points.withColumns(
                {"stage": lit("cv"), "problem": fold_problem_name()}
            ),
            points.where("NOT is_reference").withColumn("stage", lit("test")),
        ]
        key_cols = ["run_name", "stage", "fold", "cell_id"]
        cells = union_all(stages).selectExpr(
            "problem", *key_cols, "cell_type AS true_label", "vector"
        )
        return training_set, materialize(cells)

    def _transfer(
        self, method: str, design: DataFrame, run_cells: DataFrame, n_runs: int
    ) -> DataFrame:
        """Return the predictions of one label transfer method, using each run's own cells and labels."""
        pairs = design.where("with_transfer").withColumn("space", col("run_name"))
        if method == KNN_TRANSFER:
            pairs = pairs.where(col("n_kept_genes") >= gene_sets.MIN_TRANSFER_GENES)
            genes = self.features.normalized.genes
            transfer = partial(transfer_by_distance, field="umi_count")
        else:
            genes = self.features.scaled.genes
            transfer = partial(
                transfer_by_projection, n_components=self.settings.n_components
            )
        aligned = self.features.normalized.aligned(
            materialize(gene_sets.shared_genes(genes, pairs)), n_runs
        )
        aligned = aligned.join_cells(
            run_cells.withColumnRenamed("run_name", "dataset")
        ).materialized()
        labeled = transfer(aligned, recall=self.settings.transfer_recall)
        return labeled.selectExpr(
            "dataset AS run_name",
            f"'{method}' AS model",
            "'test' AS stage",
            "cell_id",
            *LABEL_COLUMNS,
        )

    def _report_skipped(
        self, design: DataFrame, results: DataFrame, failures: Mapping[str, Exception]
    ) -> None:
        """Log every planned model that has no result, and write it to `skipped.csv` with the reason."""
        models = when(col("with_transfer"), lit([*self.classifiers, *TRANSFER_MODELS]))
        planned = design.withColumn(
            "model", explode(models.otherwise(lit(list(self.classifiers))))
        )
        failure_rows = [
            (model, f"{type(error).__name__}: {str(error).strip()}")
            for model, error in failures.items()
        ]
        planned = planned.join(
            create_small_table(
                self._spark, failure_rows, "model string, failure string"
            ),
            "model",
            "left",
        )
        reason_expr = f"""CASE
            WHEN NOT has_genes THEN '{_TOO_FEW_GENES_REASON}'
            WHEN n_test = 0 THEN 'no test cells'
            WHEN failure IS NOT NULL THEN 'failed: ' || substring_index(failure, '\\n', 1)
            WHEN model = '{KNN_TRANSFER}' THEN 'too few shared genes'
            ELSE 'no principal component'
        END AS reason"""
        skipped = materialize(
            planned.join(results, MODEL_KEY, "left_anti").selectExpr(
                *MODEL_KEY, reason_expr
            )
        )
        for row in skipped.collect():
            log.warning("Run %s has no result for %s: %s.", *row)
        write_report(skipped, self.output, "skipped.csv", MODEL_KEY)
