"""Find marker genes for the expert-labeled cell types and match them against the marker dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.operators import markers
from cellmill.queries.inputs import Inputs
from cellmill.workspace import materialize


def rank_sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-vs-rest rank-sum test for higher expression, for each cell type and gene."""
    return markers.rank_sums(Inputs(spark, data_dir).filtered(), "cell_type")


def top_marker_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 marker genes for each cell type."""
    top_markers = markers.top_markers(Inputs(spark, data_dir).filtered(), "cell_type")
    return top_markers.select("dataset", "cell_type", "marker_rank", "gene", "z")


def marker_subtype_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell type against every subtype in the marker dictionary and list the supporting genes."""
    inputs = Inputs(spark, data_dir)
    top_markers = materialize(markers.top_markers(inputs.filtered(), "cell_type"))
    return markers.subtype_scores(top_markers, inputs["marker_sets"], "cell_type")


def annotate_groups_by_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching dictionary subtype for each expert label, to validate the markers against the labels."""
    inputs = Inputs(spark, data_dir)
    matrix = inputs.filtered()
    group_sizes = markers.group_sizes(matrix, "cell_type")
    top_markers = markers.top_markers(matrix, "cell_type")
    return markers.name_groups(
        group_sizes, top_markers, inputs["marker_sets"], "cell_type"
    )
