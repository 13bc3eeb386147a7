"""Tests for exact neighbor search over large groups split into packs, compared against brute force."""

import numpy as np
import pytest

from cellmill.operators import neighbors, packs, regions
from cellmill.operators.neighbors import NeighborIndex
from tests import brute_force
from tests.test_neighbors import (
    K,
    assert_exact_neighbors,
    make_blobs,
    create_vectors_df,
)


@pytest.fixture(autouse=True)
def small_packs(monkeypatch):
    monkeypatch.setattr(neighbors, "EXACT_BLOCK_ROWS", 100)
    monkeypatch.setattr(packs, "PACK_VALUES", 4000)


@pytest.mark.parametrize("packs_per_task", [2, 128])
def test_packed_search_handles_ties_duplicates_outliers_and_labels(
    spark, monkeypatch, packs_per_task
):
    monkeypatch.setattr(packs, "PACKS_PER_TASK", packs_per_task)
    with_duplicates = make_blobs(900, 20, 1)
    with_duplicates[::3] = with_duplicates[0]
    references = {
        "copies": with_duplicates,
        "equidistant": np.eye(120),
        "offset": 1e7 + make_blobs(400, 20, 2),
        "outlier": np.vstack([make_blobs(400, 20, 3), np.full(20, 3e38)]),
        "few": make_blobs(3, 2, 4),
    }
    queries = {
        name: np.vstack([matrix[-20:], matrix[:30] + 0.5])
        for name, matrix in references.items()
    }
    queries["no references"] = make_blobs(2, 2, 5)
    labeled_df = create_vectors_df(spark, references).selectExpr(
        "*", "string(nullif(cell_id % 5, 0)) AS cell_type"
    )
    index = NeighborIndex.build(labeled_df, "group", K)
    assert index.packed.keys() == references.keys() - {"few"}
    result_df = index.search(create_vectors_df(spark, queries))
    assert_exact_neighbors(result_df, queries, references)
    exploded_df = result_df.selectExpr("inline(neighbors)")
    assert (
        exploded_df.where(
            "NOT neighbor_type <=> string(nullif(neighbor_id % 5, 0))"
        ).count()
        == 0
    )
    assert index.search(create_vectors_df(spark, queries).limit(0)).collect() == []


def test_packed_search_with_multiple_tiles_per_pack(spark, monkeypatch):
    monkeypatch.setattr(packs, "PACK_VALUES", 100_000)
    references = {"all": make_blobs(9000, 20, 1)}
    queries = {"all": make_blobs(300, 20, 2)}
    index = NeighborIndex.build(create_vectors_df(spark, references), "group", K)
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries)), queries, references
    )


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e20])
def test_projection_prunes_most_pairs_without_losing_neighbors(monkeypatch, scale):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_candidates = regions.ReferenceBlock._candidates
    direction = np.full(10, 0.5)
    references, queries = (
        scale
        * (
            rng.normal(size=(1500, 10))
            + rng.uniform(start, start + 20, (1500, 1)) * direction
        )
        for start in (19, 0)
    )

    def spy_candidates(block, reference_batch, query_batch, *args, **kwargs):
        pair_counts.append(len(reference_batch) * len(query_batch))
        return original_candidates(block, reference_batch, query_batch, *args, **kwargs)

    monkeypatch.setattr(regions.ReferenceBlock, "_candidates", spy_candidates)
    expected_ids, distances = brute_force.find_nearest_neighbors(queries, references, K)
    candidates = regions.ReferenceBlock(references).near_along(
        direction, queries, K, distances[:, -1]
    )
    np.testing.assert_array_equal(
        regions.select_top_k(*map(np.concatenate, zip(*candidates)), K)[1],
        expected_ids.ravel(),
    )
    assert sum(pair_counts) < 0.25 * len(queries) * len(references)


def generate_log_counts(n_cells: int, seed: int) -> np.ndarray:
    return np.log1p(np.random.default_rng(seed).poisson(0.3, size=(n_cells, 400)))


@pytest.mark.parametrize("block_rows", [None, 70, 5000])
def test_divisors_scale_genes_without_storing_scaled_values(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(packs, "PACK_VALUES", 15_000)
    references = {
        "many": generate_log_counts(240, 1),
        "few": generate_log_counts(30, 2),
    }
    queries = {
        name: np.vstack([matrix[:3], generate_log_counts(20, 3)])
        for name, matrix in references.items()
    }
    divisors = dict(
        zip(references, np.random.default_rng(0).uniform(0.2, 3, size=(2, 400)))
    )
    index = NeighborIndex.build(
        create_vectors_df(spark, references, sparse=True),
        "group",
        K,
        block_rows,
        divisors=divisors,
    )
    scaled = (
        {name: matrix / divisors[name] for name, matrix in groups.items()}
        for groups in (queries, references)
    )
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries, sparse=True)), *scaled
    )
    if block_rows is None:
        n_bytes = (
            index.packed["many"].packs.selectExpr("sum(length(references))").first()[0]
        )
        assert n_bytes < 4 * np.count_nonzero(references["many"])


def test_multi_pack_sparse_references_are_not_replicated_for_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "Meetings", None)
    references = {"all": generate_log_counts(90, 1)}
    queries = {"all": generate_log_counts(40, 2)}
    index = NeighborIndex.build(
        create_vectors_df(spark, references, sparse=True), "group", K
    )
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries, sparse=True)),
        queries,
        references,
    )


def test_deduplication_compares_only_vectors_with_excess_duplicates(spark, monkeypatch):
    row_counts = []
    original_top_rows = neighbors.top_rows

    def spy_top_rows(df, *args):
        row_counts.append(df.count())
        return original_top_rows(df, *args)

    monkeypatch.setattr(neighbors, "top_rows", spy_top_rows)
    points = make_blobs(90, 20, 1)
    points[:40] = points[0]
    index = NeighborIndex.build(create_vectors_df(spark, {"all": points}), "group", K)
    assert row_counts == [40] and index.references.count() == 50 + K
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, {"all": points[35:45]})),
        {"all": points[35:45]},
        {"all": points},
    )


def test_task_receives_one_pack_pair_per_batch(spark, monkeypatch):
    original_search_pairs = packs._search_pairs

    def assert_single_row_batches(batches):
        for batch in batches:
            assert len(batch) == 1
            yield batch

    monkeypatch.setattr("cellmill.workspace.SMALL_BATCH_BYTES", 1000, raising=False)
    monkeypatch.setattr(
        packs,
        "_search_pairs",
        lambda batches, **kwargs: original_search_pairs(
            assert_single_row_batches(batches), **kwargs
        ),
    )
    references = {"all": make_blobs(900, 20, 1)}
    queries = {"all": make_blobs(40, 20, 2)}
    index = NeighborIndex.build(create_vectors_df(spark, references), "group", K)
    assert_exact_neighbors(
        index.search(create_vectors_df(spark, queries)), queries, references
    )
