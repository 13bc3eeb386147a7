"""Tests for running totals, medians, train/test splits and cross-validation folds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from cellmill.operators.ordering import compute_exact_medians, add_running_totals
from cellmill.operators.splits import assign_folds, split_by_label
from cellmill.queries import labels
from tests.compare import run_duckdb_query


@pytest.mark.parametrize("bucket", [None, "id div 7"])
def test_running_totals_span_buckets_of_a_skewed_key(spark, bucket):
    df = spark.range(500).selectExpr(
        "id", "IF(id % 10 = 0, 'rare', 'dominant') AS key", "id % 3 AS amount"
    )
    result = add_running_totals(
        df, ["key"], ["id"], {"so_far": col("amount")}, expr(bucket) if bucket else None
    )
    result = result.toPandas().sort_values("id")
    assert result.so_far.equals(result.groupby("key").amount.cumsum())
    assert result.so_far_total.equals(result.groupby("key").amount.transform("sum"))


def test_medians_are_exact_and_skip_nulls(spark):
    values = {
        "odd": [5, 1, 9],
        "even": [1, 2, 10, 20],
        "tied": [3, 3, 3, 8],
        "gaps": [None, 4, None],
        "one": [7],
    }
    df = spark.createDataFrame(
        [(key, value) for key, group in values.items() for value in group],
        ["key", "value"],
    )
    medians_df = compute_exact_medians(df, ["key"], {"median": "value"})
    assert dict(medians_df.collect()) == {
        "odd": 5,
        "even": 6,
        "tied": 3,
        "gaps": 4,
        "one": 7,
    }


@pytest.fixture(scope="module")
def cells(spark):
    class_sizes = {"lone": 1, "pair": 2, "half up": 5, "fifteen": 15, "common": 400}
    cell_types = [name for name, size in class_sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        pd.DataFrame(
            {"dataset": "d", "cell_id": range(len(cell_types)), "cell_type": cell_types}
        )
    )


def test_split_randomly_holds_out_30_percent_of_each_label(cells):
    split = split_by_label(cells).toPandas()
    test_cells = split[split.side == "test"]
    assert test_cells.cell_type.value_counts().to_dict() == {
        "pair": 1,
        "half up": 2,
        "fifteen": 5,
        "common": 120,
    }
    assert abs(np.corrcoef(split.cell_id, split.side == "test")[0, 1]) < 0.15


def test_split_and_folds_depend_on_seed_but_not_partitioning(cells):
    shuffled_df = cells.orderBy(desc("cell_id")).repartition(7)
    for assign in (split_by_label, assign_folds):
        rows = sorted(assign(cells).collect())
        assert rows == sorted(assign(shuffled_df).collect())
        assert rows != sorted(assign(cells, seed=1).collect())


def test_split_covers_all_filtered_cells_of_known_type(spark, odd_data):
    split = labels.stratified_split(spark, odd_data).toPandas()
    filtered_cells = run_duckdb_query("kept_cells", odd_data).to_pandas()
    assert sorted(split.cell_id) == sorted(
        filtered_cells.cell_id[filtered_cells.cell_type != "Unknown"]
    )
    for _, group in split.groupby(["dataset", "cell_type"]):
        assert set(group.n_label) == {len(group)}
        assert (
            set(group.n_label_test)
            == {(group.side == "test").sum()}
            == {(3 * len(group) + 5) // 10}
        )


def test_folds_are_balanced(spark, odd_data):
    folds = labels.cross_validation_folds(spark, odd_data).toPandas()
    for column, *keys in [
        ("plain_fold", "dataset"),
        ("stratified_fold", "dataset"),
        ("stratified_fold", "dataset", "cell_type"),
    ]:
        assert all(
            np.ptp(np.bincount(group[column], minlength=5)) <= 1
            for _, group in folds.groupby(keys)
        )
