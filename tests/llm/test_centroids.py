"""Test bound-pruned k-means against a naive implementation, and verify its geometric bounds."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellmill.llm import centroids, queries
from cellmill.llm.centroids import (
    cluster_vectors,
    greatest_approach,
    quantize_embeddings,
)
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import sort_rows, values


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, k, n_rounds, seed=0):
    """Run k-means without pruning and return the (id, cluster, squared distance) rows and the centroids."""
    shuffled_rows = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    points = np.array([vector for _, vector in rows])
    centers = np.array([vector for _, vector in shuffled_rows[:k]])
    for rounds_left in reversed(range(n_rounds + 1)):
        squared_distances = np.square(points[:, None] - centers).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        for cluster in set(labels) if rounds_left else ():
            centers[cluster] = (
                points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    return (
        list(
            zip(
                [row[0] for row in rows],
                labels.tolist(),
                squared_distances.min(axis=1).tolist(),
            )
        ),
        centers.tolist(),
    )


def create_vectors_df(spark, rows):
    return create_small_table(
        spark, rows, "vec_id long, vector array<long>"
    ).repartition(3)


def assert_matches_reference(result, rows, k, n_rounds):
    assignments, centers = reference_kmeans(rows, k, n_rounds)
    assert values(result.assignments) == sort_rows(assignments)
    assert sorted(map(tuple, result.centroids.collect())) == list(enumerate(centers))


@pytest.mark.parametrize("width", [1, 2, 3, 20])
def test_distance_decrease_is_bounded_for_points_on_sphere(width):
    rng = np.random.default_rng(width)
    bound_ratios = []
    for _ in range(60):
        start, end = rng.normal(size=(2, width))
        centers = rng.normal(size=(30, width)) * rng.choice([0.1, 1, 30], size=(30, 1))
        centers[:3], radii = [start, end, (start + end) / 2], rng.choice(
            [0, 0.1, 1, 5], size=30
        )
        directions = rng.normal(size=(400, 1, width))
        points = centers + radii[:, None] * directions / np.linalg.norm(
            directions, axis=2, keepdims=True
        )
        distance_decreases = np.linalg.norm(points - start, axis=2) - np.linalg.norm(
            points - end, axis=2
        )
        bounds = greatest_approach(centers, radii, start, end)
        assert np.all(distance_decreases.max(axis=0) <= bounds + 1e-9)
        bound_ratios.extend(bounds / np.linalg.norm(end - start))
    assert (
        max(bound_ratios) <= 1 and min(bound_ratios) < 0 and np.mean(bound_ratios) < 0.6
    )


def test_geometric_bound_prunes_more_scans_than_drift_bound(spark, monkeypatch):
    monkeypatch.setattr(centroids, "_TASK_VALUES", 3000)
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-5000, 5000, size=(4000, 2)).tolist()
        )
    )
    result = cluster_vectors(create_vectors_df(spark, rows), k=25, n_rounds=5)
    assert_matches_reference(result, rows, 25, 5)
    monkeypatch.setattr(
        centroids,
        "greatest_approach",
        lambda _, __, start, end: np.linalg.norm(end - start),
    )
    drift_bound_scans = cluster_vectors(
        create_vectors_df(spark, rows), k=25, n_rounds=5
    ).n_scanned
    assert result.n_scanned[0] == len(rows) and sum(result.n_scanned[1:]) < 0.95 * sum(
        drift_bound_scans[1:]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(i, [i % 3, i % 2 - 1]) for i in range(60)],
        [(1, [5, 5]), (1, [5, 5]), (1, [-4, 128]), (None, [0, -128])],
        [(i, [10**9 - i, i * i % 7 - 10**9]) for i in range(40)],
        [(7, [0, 0])],
    ],
    ids=[
        "ties and empty clusters",
        "repeated and null ids",
        "large values",
        "one vector",
    ],
)
def test_edge_case_vectors_match_reference(spark, rows):
    vectors_df = create_vectors_df(spark, rows).selectExpr(
        "*", "'x' AS cluster", "'y' AS distance", "'z' AS id"
    )
    assert_matches_reference(cluster_vectors(vectors_df, k=8, n_rounds=3), rows, 8, 3)


def test_filters_out_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = create_small_table(
        spark,
        enumerate([[0.5, -0.0001], *invalid_embeddings]),
        "vec_id long, embedding array<float>",
    )
    assert values(quantize_embeddings(embeddings_df, 2), "vec_id", "vector") == [
        (0, [512, -1])
    ]
    result = cluster_vectors(
        quantize_embeddings(embeddings_df.where("vec_id > 0"), 2), k=8, n_rounds=10
    )
    assert result.assignments.columns == ["vec_id", "cluster", "distance"]
    assert result.assignments.isEmpty() and result.centroids.isEmpty()


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(create_vectors_df(spark, [(1, [-(2**63), 0])]), k=1, n_rounds=1)


def test_query_matches_reference_kmeans(spark, medium_data):
    embeddings = pq.read_table(f"{medium_data}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(1024 * value) for value in row["embedding"]])
        for row in embeddings
    ]
    assignments, centers = reference_kmeans(rows, 8, 10, seed=3)
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, center))) for center in centers]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert values(queries.embedding_clusters(spark, medium_data)) == sort_rows(expected)
