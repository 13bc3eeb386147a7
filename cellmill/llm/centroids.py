"""K-means clustering of integer-quantized embeddings, using distance bounds to skip most distance computations.

Each vector has an upper bound on the distance to its assigned centroid and a lower bound on the distance to all
others. While the upper bound is below the lower bound, its assignment cannot change. When centroids move, the
lower bound need not decrease by their full drift: each cluster has a bounding sphere, and plane geometry limits
how much closer a moved centroid can be to any point in that sphere (Rysavy and Hamerly, "Geometric methods to
accelerate k-means algorithms", 2016). Only vectors whose bounds overlap are scanned, using exact distances, so
the result matches Lloyd's algorithm under any partitioning.

Vectors are packed into blocks and partitioned once. Each iteration rewrites only the bounds and returns the
deltas that reassigned vectors contribute to the cluster sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from cellmill.functions.scalars import is_finite
from cellmill.functions.vectors import (
    CHUNK_VALUES,
    from_matrix,
    squared_norms,
    to_list_array,
    to_matrix,
)
from cellmill.operators.joins import create_small_table
from cellmill.workspace import materialize, short_lived, successive_tables

# Limit on the total number of centroid components, which are broadcast to every task (128 MB).
MAX_CENTROID_VALUES = 2**24

_BLOCK_VALUES = 2**19
_TASK_VALUES = 2**24
# Relative tolerance used to widen the bounds, far larger than their rounding error.
_BOUND_TOLERANCE = 1e-6
_BOUNDS_DTYPE = np.dtype(
    [("cluster", np.int32), ("upper", np.float64), ("lower", np.float64)]
)
_CLUSTER_DELTAS_SCHEMA = (
    "array<struct<cluster: int, radius: double, amounts: array<long>>>"
)


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`."""

    assignments: DataFrame
    """One row per vector: its id, its `cluster` and the squared `distance` to that cluster's centroid."""
    centroids: DataFrame
    """One row per `cluster`, numbered from 0, with its `centroid`."""
    n_scanned: list[int]
    """The number of vectors compared against all centroids in each iteration."""


class CentroidUpdate(NamedTuple):
    """New centroids, with each cluster's upper bound increase (`rise`) and lower bound decrease (`fall`)."""

    centroids: np.ndarray
    rise: np.ndarray
    fall: np.ndarray

    @classmethod
    def between(
        cls, old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
    ) -> CentroidUpdate:
        """Compute the update, where `radii` bound the distances from each cluster's vectors to its old centroid."""
        drift = np.linalg.norm(new_centroids - old_centroids, axis=1)
        lower_decrease = np.full(len(old_centroids), -drift.max())
        for cluster in range(len(old_centroids)):
            max_decrease = greatest_approach(
                old_centroids, radii, old_centroids[cluster], new_centroids[cluster]
            )
            lower_decrease = np.where(
                np.arange(len(old_centroids)) == cluster,
                lower_decrease,
                np.maximum(lower_decrease, max_decrease),
            )
        return cls(
            new_centroids,
            drift * (1 + _BOUND_TOLERANCE),
            lower_decrease + _BOUND_TOLERANCE * drift.max(),
        )


def greatest_approach(
    centers: np.ndarray, radii: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Bound how much closer any point in each sphere is to `end` than to `start`; negative if all are farther.

    Only the plane through `start`, `end` and the sphere's center matters. Place the origin at the midpoint of the
    displacement and use half its length as the unit. A point at distance s from the origin, with projection t onto
    the displacement, gets closer by 4t / (d + d'), where the sum of its two distances is at least 2 max(1, s) and
    at most 2 sqrt(1 + s^2). Within the sphere, t / s is largest along the tangent from the origin that makes the
    smallest angle with the displacement.
    """
    drift = np.linalg.norm(end - start)
    if not drift:
        return np.zeros(len(centers))
    offsets = (2 * centers - start - end) / drift
    direction = (end - start) / drift
    radii = 2 * radii / drift
    parallel = offsets @ direction
    perpendicular = np.linalg.norm(offsets - parallel[:, None] * direction, axis=1)
    center_dist = np.hypot(parallel, perpendicular)
    half_angle = np.where(
        center_dist > radii,
        np.arctan2(radii, np.sqrt(np.abs(center_dist**2 - radii**2))),
        np.pi,
    )
    cosine = np.cos(np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0))
    negative_bound = cosine * (center_dist - radii) / np.hypot(1, center_dist - radii)
    return drift * np.where(
        cosine < 0, negative_bound, np.minimum(cosine, parallel + radii)
    )


def quantize_embeddings(
    embeddings: DataFrame, n_components: int, scale: int = 1024
) -> DataFrame:
    """Keep rows whose `embedding` has `n_components` finite values x, and add floor(`scale` * x) as `vector`.

    Embeddings that are null, have the wrong length, or contain a null, NaN or infinite value are dropped.
    An existing `vector` column is replaced.
    """
    is_valid = (array_size("embedding") == n_components) & forall(
        "embedding", is_finite
    )
    vector = transform("embedding", lambda value: floor(value.cast("double") * scale))
    return embeddings.where(is_valid).withColumn("vector", vector)


def cluster_vectors(
    vectors: DataFrame, k: int, n_rounds: int, seed: int = 0, id_column: str = "vec_id"
) -> ClusteringResult:
    """Run k-means on a `vector` column of equal-length integer arrays, as produced by `quantize_embeddings`.

    The initial centroids are the `k` vectors with the smallest SHA-256 of `<seed>:<id>`, or all vectors if there
    are fewer. Each iteration assigns every vector to the nearest centroid (lowest index on ties) and moves each
    centroid to the floor of its cluster's mean; an empty cluster keeps its centroid. A final assignment follows
    the last iteration.

    Every row is used and returned, including duplicates. During initialization, null ids sort last and equal ids
    are ordered by vector. Other columns are ignored. Empty input produces no clusters and no assignments.
    Raises ValueError if components are so large that a squared distance could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = vectors.sparkSession
    rows = vectors.select(col(id_column).alias("id"), "vector")
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    initial_centroids = [
        row.vector
        for row in rows.withColumn("draw", seeded_hash)
        .orderBy(asc_nulls_last("draw"), "vector")
        .take(k)
    ]
    if initial_centroids:
        if len(initial_centroids) * len(initial_centroids[0]) > MAX_CENTROID_VALUES:
            raise ValueError(
                f"The centroids may have at most {MAX_CENTROID_VALUES} components in all."
            )
        assignments_df, centroids, n_scanned = _run_kmeans(
            rows, np.array(initial_centroids, np.int64), n_rounds
        )
    else:
        assignments_df = rows.selectExpr("id", "0 AS cluster", "0L AS distance")
        centroids = np.empty(0)
        n_scanned = []
    centroids_df = create_small_table(
        spark, enumerate(centroids.tolist()), "cluster int, centroid array<long>"
    )
    return ClusteringResult(
        assignments_df.toDF(id_column, "cluster", "distance"), centroids_df, n_scanned
    )


def _run_kmeans(
    rows: DataFrame, centroids: np.ndarray, n_rounds: int
) -> tuple[DataFrame, np.ndarray, list[int]]:
    spark, (k, n_dims) = rows.sparkSession, centroids.shape
    block_schema = StructType.fromDDL("vectors binary, size int, peak double").add(
        "ids", ArrayType(rows.schema[0].dataType)
    )
    with ExitStack() as resources:
        packed_df = rows.mapInArrow(_pack, block_schema).withColumn(
            "block", monotonically_increasing_id()
        )
        packed_df = resources.enter_context(short_lived(packed_df))
        n_vectors, max_abs = packed_df.agg(F.sum("size"), F.max("peak")).first()
        if 4 * n_dims * max_abs**2 >= 2**63:
            raise ValueError(
                f"A component of magnitude {max_abs:g} is too large for exact distances."
            )
        # Use at least two partitions, since Spark would reshuffle a single partition on every join.
        n_partitions = max(2, math.ceil(n_vectors * n_dims / _TASK_VALUES))
        blocks_df = packed_df.drop("peak").repartition(n_partitions, "block").persist()
        resources.callback(blocks_df.unpersist)

        checkpoint = resources.enter_context(successive_tables())
        state_df = blocks_df.withColumn("bounds", lit(None).cast("binary"))
        movement, totals, n_scanned = (
            CentroidUpdate(centroids, np.zeros(k), np.zeros(k)),
            np.zeros((k, n_dims + 1), int),
            [],
        )
        for _ in range(n_rounds):
            iteration_fn = partial(
                _run_iteration, movement=spark.sparkContext.broadcast(movement)
            )
            updates_df = checkpoint(
                state_df.drop("ids").mapInArrow(
                    iteration_fn,
                    f"block long, bounds binary, changes {_CLUSTER_DELTAS_SCHEMA}",
                )
            )
            state_df = blocks_df.join(
                updates_df.drop("changes").hint("shuffle_hash"), "block"
            )

            radii, deltas = _aggregate_cluster_deltas(updates_df, k, n_dims)
            totals += deltas[:, :-1]
            n_scanned.append(int(deltas[:, -1].sum()))
            sums, counts = totals[:, :-1], totals[:, -1:]
            centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
            movement = CentroidUpdate.between(movement.centroids, centroids, radii)
            if not movement.rise.any():
                break

        assign_fn = partial(
            _assign_clusters, movement=spark.sparkContext.broadcast(movement)
        )
        result_schema = (
            StructType([rows.schema[0]])
            .add("cluster", "integer")
            .add("distance", "long")
        )
        return (
            materialize(state_df.mapInArrow(assign_fn, result_schema)),
            centroids,
            n_scanned,
        )


def _aggregate_cluster_deltas(
    updates_df: DataFrame, k: int, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's radius and its `amounts` summed over all blocks."""
    exploded_df = updates_df.select(inline("changes")).select(
        "cluster", "radius", posexplode("amounts")
    )
    aggregated = (
        exploded_df.groupBy("cluster", "pos")
        .agg(F.max("radius"), F.sum("col"))
        .toArrow()
    )
    cluster, position, radius, delta = (
        column.to_numpy() for column in aggregated.columns
    )
    radii = np.zeros(k)
    deltas = np.zeros((k, n_dims + 2), np.int64)
    radii[cluster], deltas[cluster, position] = radius, delta
    return radii, deltas


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into one row per block, using the narrowest integer type that fits them."""
    for batch in filter(len, batches):
        block_size = 1 + _BLOCK_VALUES // len(batch["vector"][0])
        for chunk in (
            batch[start : start + block_size]
            for start in range(0, len(batch), block_size)
        ):
            matrix = to_matrix(chunk["vector"])
            max_abs = max(int(matrix.max()), -int(matrix.min()))
            data = matrix.astype(np.min_scalar_type(-min(max_abs + 1, 2**63))).tobytes()
            ids = to_list_array(chunk["id"], [len(chunk)])
            yield pa.record_batch(
                {
                    "vectors": [data],
                    "size": np.int32([len(chunk)]),
                    "peak": [float(max_abs)],
                    "ids": ids,
                }
            )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid and tight bounds, computed from exact squared distances."""
    # Floating-point products are much faster, and exact as long as they stay below 2^53.
    is_float_exact = (
        vectors.shape[1]
        * int(np.abs(vectors).max(initial=0))
        * int(np.abs(centroids).max())
        < 2**53
    )
    dot_products = (
        vectors @ centroids.T.astype(float if is_float_exact else np.int64)
    ).astype(np.int64)
    squared_distances = (
        squared_norms(vectors)[:, None] + squared_norms(centroids) - 2 * dot_products
    )
    rows = np.arange(len(vectors))
    nearest = squared_distances.argmin(axis=1)
    distances = np.sqrt(squared_distances)
    upper, distances[rows, nearest] = distances[rows, nearest], np.inf
    return np.rec.fromarrays(
        [
            nearest,
            upper * (1 + _BOUND_TOLERANCE),
            distances.min(axis=1) * (1 - _BOUND_TOLERANCE),
        ],
        _BOUNDS_DTYPE,
    )


def _reassign_block(
    block: pa.RecordBatch, movement: CentroidUpdate
) -> tuple[np.ndarray, ...]:
    """Apply a centroid update to a block and return its vectors, old bounds, new bounds and scanned indices."""
    centroids = movement.centroids
    data = block["vectors"][0].as_buffer()
    size = block["size"][0].as_py()
    vectors = np.frombuffer(
        data, f"i{len(data) // size // centroids.shape[1]}"
    ).reshape(size, -1)
    if block["bounds"][0].is_valid:
        old_bounds = np.frombuffer(block["bounds"][0].as_buffer(), _BOUNDS_DTYPE)
    else:
        old_bounds = np.full(size, np.array((-1, np.inf, 0), _BOUNDS_DTYPE))
    new_bounds = old_bounds.copy()
    new_bounds["upper"] += movement.rise[new_bounds["cluster"]]
    new_bounds["lower"] -= movement.fall[new_bounds["cluster"]]

    candidates = np.flatnonzero(new_bounds["upper"] >= new_bounds["lower"])
    assigned_distances = np.sqrt(
        squared_norms(
            vectors[candidates] - centroids[new_bounds["cluster"][candidates]]
        )
    )
    new_bounds["upper"][candidates] = assigned_distances * (1 + _BOUND_TOLERANCE)
    scan_indices = np.flatnonzero(new_bounds["upper"] >= new_bounds["lower"])
    for chunk in np.array_split(
        scan_indices, 1 + len(scan_indices) * len(centroids) // CHUNK_VALUES
    ):
        new_bounds[chunk] = _find_nearest_centroids(
            vectors[chunk].astype(np.int64), centroids
        )
    return vectors, old_bounds, new_bounds, scan_indices


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _run_iteration(
    batches: Iterator[pa.RecordBatch], movement: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each block's new bounds and per-cluster `amounts`: the sum delta, size delta and scan count."""
    for block in _iter_blocks(batches):
        vectors, old_bounds, new_bounds, scan_indices = _reassign_block(
            block, movement.value
        )
        old_labels = old_bounds["cluster"]
        new_labels = new_bounds["cluster"]
        clusters = np.union1d(old_labels, new_labels)
        is_reassigned = old_labels != new_labels
        old_labels = np.searchsorted(clusters, old_labels)
        new_labels = np.searchsorted(clusters, new_labels)
        radii = np.zeros(len(clusters))
        deltas = np.zeros((len(clusters), vectors.shape[1] + 2), np.int64)
        np.maximum.at(radii, new_labels, new_bounds["upper"])
        contributions = np.column_stack(
            [vectors[is_reassigned], np.ones(is_reassigned.sum(), np.int64)]
        )
        np.add.at(deltas[:, :-1], new_labels[is_reassigned], contributions)
        np.subtract.at(deltas[:, :-1], old_labels[is_reassigned], contributions)
        deltas[:, -1] = np.bincount(new_labels[scan_indices], minlength=len(clusters))
        changes = pa.record_batch(
            {"cluster": clusters, "radius": radii, "amounts": from_matrix(deltas)}
        )
        changes = changes.filter(clusters >= 0).to_struct_array()
        yield pa.record_batch(
            {
                "block": block["block"],
                "bounds": [new_bounds.tobytes()],
                "changes": to_list_array(changes, [len(changes)]),
            }
        )


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], movement: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        vectors, _, new_bounds, _ = _reassign_block(block, movement.value)
        clusters = new_bounds["cluster"].copy()
        distances = squared_norms(vectors - movement.value.centroids[clusters])
        yield pa.record_batch(
            {"id": block["ids"].flatten(), "cluster": clusters, "distance": distances}
        )
