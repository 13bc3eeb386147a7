"""Tests for the physical plans of core queries: pruned scans, minimal shuffles, and no Cartesian products."""

import contextlib
import io
import re

import pytest

from cellmill.operators import pca
from cellmill.queries import catalog
from cellmill.queries.inputs import Inputs
from cellmill.workspace import materialize


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_qc_metrics_use_predicate_pushdown_and_column_pruning(spark, odd_data):
    plan = get_physical_plan(catalog()["cell_qc_metrics"](spark, odd_data))
    assert "GreaterThan(umi_count,0)" in plan
    assert "delivered_at" not in plan and "collect_list" not in plan


@pytest.mark.parametrize("name", ["cell_qc_metrics"])
def test_entries_are_shuffled_once(spark, odd_data, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(catalog()[name](spark, odd_data))
    assert (
        len(re.findall(r"\) Exchange\nInput.*(umi_count|total_counts|sum#)", plan)) == 1
    )


def test_skewed_cell_is_partially_aggregated_before_shuffle(spark, odd_data):
    skewed_df = spark.range(3_000_000).selectExpr(
        "8L library_id", "1L cell_idx", "3L feature_idx", "1 umi_count"
    )
    counts_df = Inputs(spark, odd_data).index().counts(skewed_df)
    assert (
        "sum#" in re.findall(r"\) Exchange\nInput.*", get_physical_plan(counts_df))[0]
    )
    assert counts_df.select("gene", "umi_count").collect() == [("G0", 3_000_000)]


@pytest.mark.parametrize(
    "name", ["log_normalize", "scale_expression", "union_feature_vectors"]
)
def test_assembled_matrix_is_not_reshuffled(spark, odd_data, name):
    exchanges = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(catalog()[name](spark, odd_data))
    )
    assert exchanges and not any("cell_id" in exchange for exchange in exchanges)


def test_own_vectors_match_renumbered_matrix_vectors(spark, odd_data):
    matrix = Inputs(spark, odd_data).filtered()
    direct_df, renumbered_df = (
        build_vectors(lambda entry: entry["umi_count"]).select(
            "cell_id", "dataset", "vector"
        )
        for build_vectors in (matrix.own_vectors, matrix.renumbered().vectors)
    )
    assert sorted(direct_df.collect()) == sorted(renumbered_df.collect()) != []


@pytest.mark.parametrize(
    "name",
    [
        "marker_subtype_scores",
        "confusion_matrices",
        "label_overlap",
        "gene_set_overlap",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd_data, name):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        get_physical_plan(catalog()[name](spark, odd_data)),
    )


def test_gene_loadings_do_not_rebuild_entry_arrays(spark, odd_data, monkeypatch):
    matrix = Inputs(spark, odd_data).filtered().materialized()
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(pca, "materialize", spy_materialize)
    assert (
        pca.compute_gene_loadings(
            matrix, lambda entry: entry["umi_count"], n_components=2
        ).count()
        > 0
    )
    assert len(plans) == 1 and "filter(entries" not in plans[0]
