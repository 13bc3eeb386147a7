"""k-NN label voting over a `neighbors` column, sorted nearest first as returned by the neighbor search."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    lit,
    size,
    struct,
    transform,
    when,
)


def _weighted_majority_vote(weight_fn: Callable[[Column], Column]) -> Column:
    """Return the `label` with the highest total weight and its `share` of all weight. The smallest label wins ties."""

    def sum_weights(neighbors: Column) -> Column:
        return aggregate(
            neighbors, lit(0.0), lambda acc, neighbor: acc + weight_fn(neighbor)
        )

    def build_sort_key(label: Column) -> Column:
        matching_neighbors = F.filter(
            "neighbors", lambda neighbor: neighbor["neighbor_type"] == label
        )
        return struct(
            (-sum_weights(matching_neighbors)).alias("deficit"), label.alias("label")
        )

    def build_result(winner: Column) -> Column:
        vote_share = -winner["deficit"] / sum_weights(col("neighbors"))
        return struct(winner["label"].alias("label"), vote_share.alias("share"))

    winner = array_min(
        transform(array_distinct("neighbors.neighbor_type"), build_sort_key)
    )
    return transform(array(winner), build_result)[0]


def majority_vote() -> Column:
    """Return the majority vote with all neighbors weighted equally."""
    return _weighted_majority_vote(lambda _: lit(1.0))


def distance_weighted_vote() -> Column:
    """Return the vote weighted by 1 / distance. If any neighbors are at distance 0, only they vote, equally."""
    has_exact_match = col("neighbors")[0]["distance"] == 0

    def compute_weight(neighbor: Column) -> Column:
        return when(
            has_exact_match, (neighbor["distance"] == 0).cast("double")
        ).otherwise(1 / neighbor["distance"])

    return _weighted_majority_vote(compute_weight)


def neighbor_label_fraction(label: Column, n: int) -> Column:
    """Return the fraction of the `n` nearest neighbors that have the given `label`."""
    nearest_labels = F.slice("neighbors.neighbor_type", 1, n)
    return size(
        F.filter(nearest_labels, lambda neighbor_label: neighbor_label == label)
    ) / size(nearest_labels)
