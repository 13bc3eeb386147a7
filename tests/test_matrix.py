"""Tests for the matrix operators against hand-computed values and with broadcast joins disabled."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cellmill.operators import joins
from cellmill.operators.counts import MatrixIndex
from cellmill.operators.genes import make_gene_names_unique
from cellmill.operators.normalize import (
    stddev_from_moments,
    compute_gene_moments,
    log_normalize,
    compute_log_statistics,
    scale,
)
from cellmill.operators.variable_genes import compute_gene_dispersion
from cellmill.queries import catalog
from cellmill.settings import PipelineSettings
from tests.compare import assert_same_rows, run_duckdb_query

CONFUSABLE_SYMBOLS = ["X", "X-1", "X-2", "X-4", "X-1-1", "X-01", "", "-1"]


def create_cell_matrix(spark, counts: dict[str, list[int]], cell_types: str):
    """Build a single-dataset matrix from per-gene counts. `cell_types` holds one single-letter label per cell."""
    cells_df = spark.createDataFrame(
        [
            (cell_idx, "d", 1, cell_idx, cell_type)
            for cell_idx, cell_type in enumerate(cell_types)
        ],
        "cell_id bigint, dataset string, library_id bigint, cell_idx bigint, cell_type string",
    )
    features_df = spark.createDataFrame(
        [
            ("d", feature_idx, gene, gene, None)
            for feature_idx, gene in enumerate(counts)
        ],
        "dataset string, feature_idx bigint, feature_id string, symbol string, feature_type string",
    )
    entries_df = spark.createDataFrame(
        [
            (1, cell_idx, feature_idx, n)
            for feature_idx, gene_counts in enumerate(counts.values())
            for cell_idx, n in enumerate(gene_counts)
        ],
        "library_id bigint, cell_idx bigint, feature_idx bigint, umi_count int",
    )
    return MatrixIndex.of(cells_df, features_df).matrix(entries_df).materialized()


@pytest.fixture(scope="module")
def matrix(spark):
    counts = {
        "sparse": [2, 4, 0, 0],
        "rest": [4, 2, 6, 6],
        "even": [1, 1, 1, 1],
        "absent": [0, 0, 0, 0],
    }
    return create_cell_matrix(spark, counts, "AABB")


def test_moments_include_implicit_zeros(matrix):
    moments_df = compute_gene_moments(matrix, count=col("umi_count"))
    stats_df = moments_df.select(
        "gene",
        "mean_count",
        stddev_from_moments("count", sample=True),
        stddev_from_moments("count", sample=False),
    )
    stats_by_gene = {gene: stats for gene, *stats in stats_df.collect()}
    assert stats_by_gene["sparse"] == pytest.approx(
        [1.5, math.sqrt(11 / 3), math.sqrt(2.75)]
    )
    assert stats_by_gene["even"] == [1, 1, 1]
    assert stats_by_gene["absent"] == [0, 1, 1]


def test_zero_variance_genes_have_null_dispersion(matrix):
    genes_df = compute_gene_dispersion(log_normalize(matrix))
    null_dispersion_df = genes_df.where(
        "log_dispersion IS NULL AND dispersion_norm IS NULL"
    )
    assert {row.gene for row in null_dispersion_df.collect()} == {"even", "absent"}


def test_clipping_can_be_one_sided(matrix):
    normalized = log_normalize(matrix)
    scaled = scale(
        normalized,
        compute_log_statistics(normalized),
        PipelineSettings(z_range=(-math.inf, 0.5)),
    )
    min_z, max_z = scaled.entries().agg(F.min("z"), F.max("z")).first()
    assert min_z < -0.5 and max_z == 0.5


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(CONFUSABLE_SYMBOLS), min_size=4), min_size=25))
def test_duplicate_symbols_get_lowest_unused_suffix(spark, symbol_lists):
    expected = []
    for scope, symbols in enumerate(symbol_lists):
        names = []
        for position, symbol in enumerate(symbols):
            candidates = [symbol] + [
                name
                for n in range(1, 2 * len(symbols))
                if (name := f"{symbol}-{n}") not in symbols
            ]
            names.append(next(name for name in candidates if name not in names))
            expected.append((scope, position, symbol, names[-1]))
    features_df = joins.create_small_table(
        spark, [row[:3] for row in expected], "scope int, position int, symbol string"
    )
    assert (
        sorted(
            make_gene_names_unique(features_df, ["scope"], "position")
            .select(*features_df.columns, "gene")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("name", ["variable_genes_cutoff", "per_class_auc"])
def test_results_match_duckdb_without_broadcast_joins(
    spark, odd_data, without_broadcasts, name
):
    assert_same_rows(
        catalog()[name](spark, odd_data).toArrow(), run_duckdb_query(name, odd_data)
    )


def test_skewed_join_key_is_spread_across_partitions_without_broadcast(
    spark, without_broadcasts
):
    cells_df = spark.range(1000).selectExpr("'d' AS dataset", "id AS cell_id")
    datasets_df = joins.create_small_table(
        spark, [("d", 5)], "dataset string, value int"
    )
    joined_df = joins.join_group_rows(cells_df, datasets_df, ["dataset"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and len(partition_sizes) > 1
