"""Tests for neighbor search against brute force, with blocks small enough to exercise routing and merging."""

import numpy as np
import pyarrow as pa
import pytest

from cellmill.functions.vectors import from_matrix
from cellmill.functions.votes import distance_weighted_vote, majority_vote
from cellmill.operators import codes, regions
from cellmill.operators.neighbors import SearchBudget, NeighborIndex, _rank_candidates
from tests import brute_force

K = 7


def create_vectors_df(spark, groups: dict[str, np.ndarray], sparse: bool = False):
    def to_vector(row: np.ndarray):
        return (
            {"size": len(row), "indices": row.nonzero()[0], "values": row[row != 0]}
            if sparse
            else row
        )

    rows = [
        {"group": name, "cell_id": cell_id, "vector": to_vector(row)}
        for name, matrix in groups.items()
        for cell_id, row in enumerate(matrix)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_blobs(n_samples: int, n_features: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = 3 * np.random.default_rng(0).normal(size=(12, n_features))
    return centers[rng.integers(12, size=n_samples)] + rng.normal(
        size=(n_samples, n_features)
    )


def count_visited_regions(visits: pa.Array) -> int:
    return sum(
        visit["region_bits"].bit_count() for visit in visits.flatten().to_pylist()
    )


def assert_exact_neighbors(
    result_df, queries: dict[str, np.ndarray], references: dict[str, np.ndarray]
):
    rows = result_df.collect()
    assert len(rows) == sum(
        len(matrix) for name, matrix in queries.items() if name in references
    )
    expected = {
        name: brute_force.find_nearest_neighbors(queries[name], matrix, K)
        for name, matrix in references.items()
    }
    for group, cell_id, neighbors in rows:
        assert [neighbor.neighbor_id for neighbor in neighbors] == list(
            expected[group][0][cell_id]
        )
        np.testing.assert_allclose(
            [neighbor.distance for neighbor in neighbors],
            expected[group][1][cell_id],
            rtol=1e-12,
        )


@pytest.mark.parametrize("block_rows", [40, 5000])
def test_exact_search_with_ties_duplicates_and_outliers(spark, monkeypatch, block_rows):
    monkeypatch.setattr("cellmill.operators.neighbors.TILE_VALUES", 300)
    rng = np.random.default_rng(3)
    with_duplicates = make_blobs(600, 5, 1)
    with_duplicates[::3] = with_duplicates[0]
    references = {
        "copies": with_duplicates,
        "grid": rng.integers(4, size=(700, 4)).astype(float),
        "offset": 1e7 + make_blobs(200, 3, 2),
        "outlier": np.vstack([make_blobs(200, 3, 3), np.full(3, 1e30)]),
        "few": make_blobs(3, 2, 4),
    }
    queries = {
        name: np.vstack([matrix[-20:], matrix[:30] + 0.5])
        for name, matrix in references.items()
    }
    queries["no references"] = make_blobs(2, 2, 5)
    index = NeighborIndex.build(
        create_vectors_df(spark, references), "group", K, block_rows
    )
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries)), queries, references
    )


@pytest.mark.parametrize("scale", [1e-25, 1e-3, 1.0, 1e14, 1e20])
@pytest.mark.parametrize("width", [1, 50, 2000])
def test_float32_prefilter_preserves_near_ties(scale, width):
    rng = np.random.default_rng(width)
    centers = rng.normal(size=(6, width))[rng.integers(6, size=700)]
    points = scale * (centers + 1e-9 * rng.normal(size=centers.shape))
    queries = np.vstack(
        [points[:10], 1e6 * points[10:15], scale * rng.normal(size=(10, width))]
    )
    _, actual_ids, _ = regions.ReferenceBlock(points).closest(
        queries, K, np.full(len(queries), np.inf)
    )
    np.testing.assert_array_equal(
        actual_ids.reshape(-1, K),
        brute_force.find_nearest_neighbors(queries, points, K)[0],
    )


def test_small_search_radius_skips_block_ranking(monkeypatch):
    references = make_blobs(3000, 20, 1)
    queries = make_blobs(50, 20, 2)
    expected_ids, distances = brute_force.find_nearest_neighbors(queries, references, 3)
    monkeypatch.setattr(regions, "kth_smallest", None)
    query_indices, actual_ids, _ = regions.ReferenceBlock(references).closest(
        queries, K, distances[:, -1]
    )
    np.testing.assert_array_equal(
        [actual_ids[query_indices == i][:3] for i in range(len(queries))], expected_ids
    )


def test_candidate_ranking_does_not_copy_vectors(monkeypatch):
    points = make_blobs(30_000, 40, 1)
    allocated_bytes = []
    original_pair_distances = regions.pair_distances
    points[::5000] = points[0]
    ids = np.random.default_rng(0).permutation(len(points))
    references = pa.concat_tables(
        pa.table(
            {
                "neighbor_id": chunk,
                "neighbor_type": ["T"] * len(chunk),
                "vector": from_matrix(points[chunk]),
            }
        )
        for chunk in np.array_split(ids, 3)
    )
    nearest_ids = brute_force.find_nearest_neighbors(points[:20], points, 2 * K)[0]
    queries = pa.table(
        {
            "vector": from_matrix(points[:20]),
            "candidates": from_matrix(nearest_ids[:, ::-1]),
        }
    )

    def spy_pair_distances(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        return original_pair_distances(*args)

    monkeypatch.setattr(regions, "pair_distances", spy_pair_distances)
    baseline_bytes = pa.total_allocated_bytes()
    result = _rank_candidates(queries, references, K)
    np.testing.assert_array_equal(
        result.flatten().field("neighbor_id"), nearest_ids[:, :K].ravel()
    )
    assert max(allocated_bytes) - baseline_bytes < points.nbytes / 4


def test_exact_search_on_sparse_vectors_in_multi_block_regions(spark, monkeypatch):
    monkeypatch.setattr("cellmill.operators.neighbors.PIVOT_VALUES", 0)
    values = np.random.default_rng(4).poisson(0.1, size=(260, 40)).astype(float)
    references = {"all": values[:200]}
    queries = {"all": values[200:]}
    index = NeighborIndex.build(
        create_vectors_df(spark, references, sparse=True), "group", K, block_rows=10
    )
    assert index.layouts["all"].n_blocks.max() > 2
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries, sparse=True)),
        queries,
        references,
    )


def test_distance_bounds_prune_most_regions_of_clustered_data(spark):
    references = make_blobs(3000, 4, 1)
    queries = make_blobs(100, 4, 2)
    layout = NeighborIndex.build(
        create_vectors_df(spark, {"all": references}), "group", K, block_rows=150
    ).layouts["all"]
    radii = brute_force.find_nearest_neighbors(queries, references, K)[1][:, -1]
    visits = regions.regions_within_reach(layout, queries, radii)
    assert count_visited_regions(visits) < 0.15 * len(queries) * len(layout.pivots)

    # Even when no region can be pruned, a query is shuffled only once per block.
    unpruned_visits = regions.regions_within_reach(
        layout, queries[:1], np.array([np.inf])
    )
    assert count_visited_regions(unpruned_visits) == len(layout.pivots)
    assert len(unpruned_visits.flatten()) < 1.2 * len(references) / 150


@pytest.mark.parametrize("largest", [1, 40, 300])
def test_packed_regions_fit_block_size_and_have_unique_bits(largest):
    sizes = np.random.default_rng(largest).integers(1, largest + 1, size=200)
    host_regions, region_bits = regions.pack_regions_into_blocks(
        make_blobs(200, 3, 1), sizes, block_rows=100
    )
    assert (
        np.all(host_regions[host_regions] == host_regions)
        and np.all(region_bits > 0)
        and len(set(zip(host_regions, region_bits))) == len(sizes)
    )
    assert np.all(
        np.bincount(host_regions, sizes)[np.bincount(host_regions) > 1] <= 100
    )


def test_approximate_search_meets_target_recall_deterministically(spark):
    references = make_blobs(4000, 30, 1)
    queries = make_blobs(1500, 30, 2)

    def search(n_partitions: int) -> list:
        references_df = create_vectors_df(spark, {"all": references}).repartition(
            n_partitions
        )
        index = NeighborIndex.build(
            references_df, "group", K, block_rows=100, recall=0.9
        )
        return sorted(
            index.search(create_vectors_df(spark, {"all": queries})).collect()
        )

    rows = search(3)
    ids = np.array(
        [[neighbor.neighbor_id for neighbor in row.neighbors] for row in rows]
    )
    distances = np.array(
        [[neighbor.distance for neighbor in row.neighbors] for row in rows]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(queries[:, None] - references[ids], axis=2)
    )
    assert (
        0.88
        <= np.mean(
            distances
            <= brute_force.find_nearest_neighbors(queries, references, K)[1][:, -1:]
        )
        < 1
    )
    assert rows == search(5)


def test_nearest_regions_bound_candidates_from_farther_regions(spark, monkeypatch):
    candidate_counts = []
    original_visit = NeighborIndex._visit

    def spy_visit(index, *args):
        candidates_df = original_visit(index, *args)
        candidate_counts.append(
            candidates_df.selectExpr("sum(size(neighbors))").first()[0]
        )
        return candidates_df

    monkeypatch.setattr(
        NeighborIndex, "efforts", lambda *_: {"all": SearchBudget(40, 1000)}
    )
    monkeypatch.setattr(NeighborIndex, "_visit", spy_visit)
    references = {"all": make_blobs(1500, 20, 1)}
    queries = {"all": make_blobs(100, 20, 2)}
    index = NeighborIndex.build(
        create_vectors_df(spark, references), "group", K, block_rows=200, recall=0.9
    )
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries)), queries, references
    )
    assert sum(candidate_counts) < 5 * K * 100


def test_small_shifted_stratum_meets_target_recall(spark):
    references = make_blobs(3000, 20, 1)
    queries = np.vstack(
        [make_blobs(2000, 20, 2), np.random.default_rng(3).normal(size=(15, 20))]
    )
    queries_df = create_vectors_df(spark, {"all": queries}).selectExpr(
        "*", "cell_id >= 2000 AS is_shifted"
    )
    index = NeighborIndex.build(
        create_vectors_df(spark, {"all": references}), "group", K, recall=0.9
    )
    rows = (
        index.search(queries_df, strata=["is_shifted"])
        .where("is_shifted")
        .orderBy("cell_id")
        .collect()
    )
    distances = np.array(
        [[neighbor.distance for neighbor in row.neighbors] for row in rows]
    )
    assert (
        np.mean(
            distances
            <= brute_force.find_nearest_neighbors(queries[2000:], references, K)[1][
                :, -1:
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e20])
def test_quantized_codes_are_compact_and_bound_reconstruction_error(scale):
    anchors = scale * make_blobs(12, 50, 1)
    vectors = np.vstack([anchors, scale * make_blobs(500, 50, 2), np.full(50, 1e30)])
    encoded = codes.encode(anchors, vectors)
    decoded, error_bounds = codes.decode(anchors, encoded)
    assert (
        np.all(np.linalg.norm(decoded - vectors, axis=1) <= error_bounds)
        and not error_bounds[:12].any()
    )
    assert (
        encoded.nbytes < vectors.nbytes / 6 and np.median(error_bounds) < 0.25 * scale
    )


def test_search_cost_grows_sublinearly_with_reference_count(spark):
    references = {
        "small": make_blobs(4000, 20, 1),
        "tenfold": make_blobs(40_000, 20, 2),
    }
    queries_df = create_vectors_df(
        spark, dict.fromkeys(references, points := make_blobs(800, 20, 3))
    )
    index = NeighborIndex.build(
        create_vectors_df(spark, references), "group", K, recall=0.93
    )
    rows = sorted(index.search(queries_df).collect())
    n_searched = {}
    for name, budget in index.efforts(queries_df).items():
        distances = np.array(
            [
                [neighbor.distance for neighbor in row.neighbors]
                for row in rows
                if row.group == name
            ]
        )
        assert (
            np.mean(
                distances[::4]
                <= brute_force.find_nearest_neighbors(points[::4], references[name], K)[
                    1
                ][:, -1:]
            )
            >= 0.9
        )
        n_searched[name] = np.ceil(
            budget.n_patches / np.arange(1, budget.n_regions + 1)
        ).sum()
    assert n_searched["tenfold"] < 7 * n_searched["small"]


def test_sparse_blocks_are_sized_by_nonzero_count(spark):
    wide_vector_expr = "named_struct('size', 1000000, 'indices', array(int(id)), 'values', array(1D)) AS vector"
    references_df = spark.range(500).selectExpr(
        "'g' AS group", "id AS cell_id", wide_vector_expr
    )
    assert NeighborIndex.build(references_df, "group", K).layouts is None


@pytest.mark.parametrize(
    ("vote", "voters", "outcome"),
    [
        (distance_weighted_vote, [(1.0, "y"), (2.0, "x"), (2.0, "x")], ("x", 0.5)),
        (distance_weighted_vote, [(0.0, "y"), (1.0, "x"), (1.0, "x")], ("y", 1.0)),
        (majority_vote, [(0.0, "z"), (1.0, "y"), (2.0, "z"), (3.0, "y")], ("y", 0.5)),
    ],
)
def test_voting_handles_ties_and_zero_distances(spark, vote, voters, outcome):
    cell_df = spark.createDataFrame(
        [(voters,)], "neighbors array<struct<distance: double, neighbor_type: string>>"
    )
    assert cell_df.select(vote()).first()[0] == outcome
