"""Tests for sparse vector search using per-gene posting lists, compared against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from cellmill.operators import postings
from cellmill.operators.meetings import Meetings
from cellmill.operators.neighbors import NeighborIndex
from cellmill.operators.postings import SparseEntries, PostingIndex, outlines
from tests import brute_force
from tests.test_neighbors import K, assert_exact_neighbors, create_vectors_df


def counts(n_cells: int, n_genes: int, seed: int) -> np.ndarray:
    """Generate a count matrix with widely varying sequencing depth, a few frequent genes and many rare ones."""
    rng = np.random.default_rng(seed)
    return rng.poisson(
        rng.lognormal(size=(n_cells, 1)) * 3 / (1 + np.arange(n_genes))
    ).astype(float)


def to_sparse_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.array(
        [{"indices": row.nonzero()[0], "values": row[row != 0]} for row in matrix]
    )


@pytest.mark.parametrize("scale", [2.0**-90, 1.0, 2.0**70])
@pytest.mark.parametrize("n_frequent", [0, 5, 2048])
def test_matches_brute_force_with_ties_duplicates_and_empty_cells(
    monkeypatch, scale, n_frequent
):
    monkeypatch.setattr(postings, "MAX_FREQUENT", n_frequent)
    monkeypatch.setattr(postings, "CHUNK_VALUES", 4000)
    references = scale * counts(400, 300, 1)
    queries = scale * counts(60, 300, 2)
    references[::40], references[7], references[:, 280:], queries[:2] = (
        references[0],
        0,
        0,
        0,
    )
    queries[2:9] = references[:7]
    index = PostingIndex(SparseEntries.of(to_sparse_vectors(references)))
    _, actual_ids, distances = index.closest(
        SparseEntries.of(to_sparse_vectors(queries)), K, np.full(len(queries), np.inf)
    )
    np.testing.assert_array_equal(
        [actual_ids, distances],
        np.reshape(brute_force.find_nearest_neighbors(queries, references, K), (2, -1)),
    )


def test_float32_prefilter_preserves_near_ties():
    rng = np.random.default_rng(0)
    points = counts(5, 2000, 1)[rng.integers(5, size=500)] * (
        1 + 1e-9 * rng.normal(size=(500, 2000))
    )
    index = PostingIndex(SparseEntries.of(to_sparse_vectors(points)))
    _, actual_ids, _ = index.closest(
        SparseEntries.of(to_sparse_vectors(points[:20])), K, np.full(20, np.inf)
    )
    np.testing.assert_array_equal(
        actual_ids.reshape(-1, K),
        brute_force.find_nearest_neighbors(points[:20], points, K)[0],
    )


def test_only_rare_genes_have_postings_and_norm_bounds_prune_reads():
    references = counts(500, 3000, 1)
    queries = counts(50, 3000, 2)
    references[:, 0] += 200
    index = PostingIndex(SparseEntries.of(to_sparse_vectors(references)))
    is_rare = ~np.isin(np.arange(3000), index.frequent)
    assert 0 < len(index.frequent) < 150

    # The original queries have norms too small to fall within the search radius;
    # the norm-matched queries differ too much in a frequent gene.
    norm_matched_queries = queries + 200 * np.eye(3000)[1]
    for query_batch in (queries, norm_matched_queries):
        assert not len(
            index.closest(
                SparseEntries.of(to_sparse_vectors(query_batch)), K, np.full(50, 100.0)
            )[0]
        )
    assert index.n_postings_read == 0
    index.closest(SparseEntries.of(to_sparse_vectors(queries)), K, np.full(50, np.inf))
    assert (
        index.n_postings_read
        == ((queries > 0).sum(axis=0) * (references > 0).sum(axis=0))[is_rare].sum()
    )


def test_outline_distances_are_lower_bounds_on_true_distances():
    points = counts(80, 200, 1) * np.random.default_rng(0).choice(
        [-1, 1], size=(80, 200)
    )
    true_distances, lower_bounds = (
        np.linalg.norm(matrix[:, None] - matrix, axis=2)
        for matrix in (points, outlines(to_sparse_vectors(points)))
    )
    assert (
        np.all(lower_bounds <= true_distances + 1e-9)
        and lower_bounds.mean() > 0.5 * true_distances.mean()
    )


@pytest.mark.parametrize("block_rows", [60, 5000])
def test_high_dimensional_search_does_not_densify_vectors(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(
        "cellmill.operators.neighbors.TILE_VALUES", 100 * postings.MAX_FREQUENT
    )
    monkeypatch.setattr("cellmill.functions.vectors.densify", None)
    references = {"all": counts(400, 500, 1)}
    queries = {"all": counts(50, 500, 2)}
    indices_expr = "transform(vector.indices, gene -> int(1999 * gene))"
    vector_expr = f"named_struct('size', 1000000, 'indices', {indices_expr}, 'values', vector.values) AS vector"
    wide_dfs = [
        create_vectors_df(spark, groups, sparse=True).selectExpr(
            "group", "cell_id", vector_expr
        )
        for groups in (references, queries)
    ]
    assert_exact_neighbors(
        NeighborIndex.build(wide_dfs[0], "group", K, block_rows).search(wide_dfs[1]),
        queries,
        references,
    )


def test_query_replication_per_shuffle_is_bounded_across_many_blocks(
    spark, monkeypatch
):
    replication_factors = []

    def spy_meetings(visits_df, *args):
        replication_factors.append(visits_df.count() / 30)
        return Meetings(visits_df, *args)

    monkeypatch.setattr("cellmill.operators.neighbors.Meetings", spy_meetings)
    values = np.random.default_rng(0).poisson(0.2, size=(230, 300)).astype(float)
    references = {"all": values[30:]}
    queries = {"all": values[:30]}
    index = NeighborIndex.build(
        create_vectors_df(spark, references, sparse=True), "group", K, block_rows=40
    )
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries, sparse=True)),
        queries,
        references,
    )
    assert sum(replication_factors) >= 5 and max(replication_factors) <= 2
