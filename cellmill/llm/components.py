"""Distributed connected components for graphs that need not fit on a single machine.

Each iteration first contracts the edges within each partition into stars, then applies the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond". These use
aggregations and joins, so the neighbors of a high-degree node are never collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cellmill.workspace import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    `edges` must have two long columns.
    """
    contract_fn = partial(_contract_partition, max_edges=edges_per_task)
    while True:
        edges = materialize(edges.toDF("node", "root"))
        n_partitions = edges.count() // edges_per_task + 1
        stars_df = materialize(
            edges.coalesce(n_partitions).mapInArrow(contract_fn, "node long, root long")
        )
        if _are_disjoint_stars(stars_df):
            return stars_df.distinct()
        edges = _small_star(materialize(_large_star(stars_df)))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= max_edges:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Link each root to its smallest neighboring root and compress paths until no edge connects two trees."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[parent[leaves]]})


def _add_root_self_loops(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "root"))


def _are_disjoint_stars(edges: DataFrame) -> bool:
    root_conflicts_df = (
        _add_root_self_loops(edges)
        .groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
    )
    return root_conflicts_df.where("torn").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbor. Edges point from the larger node to the smaller."""
    min_neighbors_df = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return (
        edges.join(min_neighbors_df, "root", "left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    min_neighbors_df = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    relinked_df = (
        edges.join(min_neighbors_df, "node")
        .where(col("root") != col("lowest"))
        .select("root", "lowest")
    )
    return min_neighbors_df.union(relinked_df).distinct()
