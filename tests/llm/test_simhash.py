"""Check SimHash fingerprints, near-duplicate pairs and clusters against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from cellmill.llm import queries
from cellmill.llm.components import connected_components
from cellmill.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1000), (2, 8), (3, 40), (0, 8)]
)
def test_blocking_finds_each_close_pair_once_despite_bucket_skew(
    spark, max_distance, max_bucket
):
    rng = random.Random(1)
    flippable_bits = [0, 63, *rng.sample(range(1, 63), 12)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        for _ in range(300)
    ]
    fingerprints = {
        center ^ mask for center, mask in zip((0, 2**64 // 3) * 150, flip_masks)
    }
    fingerprints_df = create_small_table(
        spark, [(value - 2**63,) for value in fingerprints], "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [
        (b - 2**63, a - 2**63) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]
    assert values(
        find_close_pairs(fingerprints_df, max_distance, max_bucket)
    ) == sort_rows(expected)


def test_connected_components_of_chain_and_star_across_partitions(
    spark, without_broadcasts
):
    chain = random.Random(2).sample(range(-100, 100), 120)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 600))]
    components_df = connected_components(
        create_small_table(spark, edges, "a long, b long").repartition(6),
        edges_per_task=40,
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert values(components_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_clusters_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 400 + 4 * n) for n in range(40)),
        generate_text(2, 40_000),
        generate_text(2, 40_000).upper(),
    ]
    clusters = values(near_duplicate_groups(create_documents(spark, enumerate(texts))))
    expected = brute_force_clusters(enumerate(texts))
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, root)
            for doc_id, fingerprint, root in clusters
        )
        == expected
    )
    assert len({root for *_, root in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [(5, "same"), (5, "same"), (6, "SAME"), (None, "same"), (5, "other")]
    rows += [(None, "alone"), (None, "alone"), (8, None), (9, "")]
    docs = create_documents(spark, rows).withColumns(
        {name: lit(0) for name in ("fingerprint", "key", "first")}
    )
    expected_rows = [(5, "same"), (5, "other"), (None, "alone"), (8, None)]
    assert values(drop_near_duplicates(docs)) == sort_rows(
        (*row, 0, 0, 0) for row in expected_rows
    )
    expected_component_ids = [5, 5, 5, 5, 5, None, None, 8, 8]
    clusters = values(near_duplicate_groups(docs), "doc_id", "component_id")
    assert clusters == sort_rows(zip([row[0] for row in rows], expected_component_ids))


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_clusters(
        values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    actual = values(queries.near_duplicates(spark, small_data))
    assert actual == sort_rows(
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    )
