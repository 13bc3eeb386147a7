"""Tests for evaluation metrics against hand-computed values, approximate ROC AUC, and report files."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from cellmill.operators import curves
from cellmill.operators.evaluation import CLASS_KEY, ConfusionCounts
from cellmill.operators.joins import create_small_table
from cellmill.plans.reports import write_model_reports
from cellmill.queries import evaluation
from cellmill.sources.tables import SCHEMAS, InputTables
from tests.compare import run_duckdb_query

SCORES_SCHEMA = (
    "run_name string, model string, cell_type string, score double, is_positive boolean"
)


def test_auc_gives_tied_scores_half_credit(spark):
    rows = [
        ("r", "m", "c", *row)
        for row in [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    ]
    auc = curves.compute_auc(create_small_table(spark, rows, SCORES_SCHEMA)).first()
    assert (auc.roc_auc, auc.pr_auc) == pytest.approx((0.875, (1 + 2 / 3) / 2))


def test_class_missing_from_test_set_does_not_lower_specificity(spark):
    pairs_by_stage = {"train": ["aa", "bb", "cc"], "test": ["aa", "aa", "ab", "bb"]}
    rows = [
        (cell_id, "r", "m", stage, None, *pair)
        for stage, pairs in pairs_by_stage.items()
        for cell_id, pair in enumerate(pairs)
    ]
    metrics = (
        ConfusionCounts.of(create_small_table(spark, rows, SCHEMAS["model_scores"]))
        .model_metrics()
        .first()
    )
    assert metrics.specificity == pytest.approx((3 * 1 + 1 * 2 / 3) / 4)


def assert_auc_close(approx: pd.DataFrame, exact: pd.DataFrame):
    merged = approx.merge(
        exact, on=[*CLASS_KEY, "n_positive", "n_negative"], validate="1:1"
    )
    assert len(merged) == len(exact) == len(approx)
    np.testing.assert_allclose(merged.roc_auc_x, merged.roc_auc_y, atol=0.003)


def test_approx_auc_on_edge_case_data(spark, odd_data):
    approx = evaluation.per_class_auc_approx(spark, odd_data).toPandas()
    assert_auc_close(approx, run_duckdb_query("per_class_auc", odd_data).to_pandas())


def test_approx_auc_with_rare_classes_and_narrow_score_range(spark):
    scores_df = spark.range(200_000, numPartitions=6).selectExpr(
        "'r' AS run_name",
        "'m' AS model",
        "IF(id % 2 = 0, 'rare', 'common') AS cell_type",
        "id % IF(id % 2 = 0, 30000, 3) = 0 AS is_positive",
        "(pmod(xxhash64(id), 100000) + IF(is_positive, 30000, 0)) * 1e-25 AS score",
    )
    assert_auc_close(
        curves.compute_approx_roc_auc(scores_df).toPandas(),
        curves.compute_auc(scores_df).toPandas(),
    )


def test_reports_contain_leaderboard_and_are_overwritten(spark, odd_data, tmp_path):
    scores_df = InputTables(spark, odd_data)["model_scores"]
    write_model_reports(scores_df, str(tmp_path))
    leaderboard = write_model_reports(
        scores_df.where("model != 'perfect'"), str(tmp_path)
    ).toPandas()

    folder = tmp_path / "run_name=second%2Frun"
    assert sorted(path.name for path in folder.glob("[!.]*")) == [
        "classes.csv",
        "per_class.csv",
        "performance.csv",
    ]
    expected = leaderboard[leaderboard.run_name == "second/run"].sort_values(
        "f1_rank", ignore_index=True
    )
    actual = pd.read_csv(folder / "performance.csv")
    pd.testing.assert_frame_equal(
        actual, expected.drop(columns=["run_name", "f1_rank"])
    )
    classes = list(pd.read_csv(folder / "classes.csv").cell_type)
    assert classes == ["Alpha", "Beta, naive", "Rare", "γ/δ"]
    per_class = pd.read_csv(folder / "per_class.csv")
    assert list(zip(per_class.model, per_class.cell_type)) == list(
        product(expected.model[:3], classes)
    )
