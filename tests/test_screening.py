"""Screening the pairs between a tile of queries and a tile of references."""

import tracemalloc

import numpy as np
import pytest

from cellmill.operators import regions
from tests import brute_force

K = 5


def closest_along(block, queries, reach):
    found = block.near_along(np.ones(queries.shape[1]), queries, K, reach)
    return regions.k_best(*map(np.concatenate, zip(*found)), K)[1]


def test_products_stay_small_enough_for_the_cache_however_large_the_tile():
    references, queries = np.split(
        np.random.default_rng(0).normal(size=(12_200, 12)), [12_000]
    )
    block, (ids, distances) = regions.Block(references), brute_force.nearest(
        queries, references, K
    )
    tracemalloc.start()
    try:
        found = closest_along(block, queries, distances[:, -1])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(found, ids.ravel())
    assert peak < 3 * 2**20


@pytest.mark.parametrize("offset", [0.0, 1e4, 1e9])
@pytest.mark.parametrize("looseness", [1.0, 3.0, np.inf])
def test_references_at_the_very_reach_are_kept(offset, looseness):
    points = np.random.default_rng(1).integers(0, 4, size=(2600, 9)) / 3
    points[::2] += offset
    references, queries = points[:2503], points[2450:]
    distances = np.sqrt(np.square(queries[:, None] - references).sum(axis=2))
    ids = distances.argsort(axis=1, kind="stable")[:, :K]
    reach = np.take_along_axis(distances, ids, 1)[:, -1]
    reach[::3] *= looseness
    np.testing.assert_array_equal(
        closest_along(regions.Block(references), queries, reach), ids.ravel()
    )
