"""Check suffix sorting against `sorted`, and substring deduplication against a brute-force sliding window."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cellmill.llm import queries, repeats, spill
from cellmill.llm.induced_sort import sort_suffixes
from cellmill.llm.repeats import ShardingConfig, remove_repeats
from cellmill.llm.spill import PagedArray, PriorityQueue, SpillStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)


def assert_suffixes_sorted(store, data, max_lcp):
    blocks = np.array_split(np.frombuffer(data, np.uint8), 3)
    actual = [
        pair for block in sort_suffixes(store, blocks, max_lcp) for pair in zip(*block)
    ]
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    prefixes = [b"", *(data[start : start + max_lcp] for start in order)]
    assert actual == [
        (start, len(os.path.commonprefix(prefixes[n : n + 2])))
        for n, start in enumerate(order)
    ]


def brute_force_repeats(rows, length):
    """Yield (doc_id, removed spans, kept bytes) for each row. Rows must be in corpus order."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removed_mask)
        ], kept_bytes


def collect_results(result_df):
    rows = values(result_df, "doc_id", "removed_spans", "kept_bytes")
    return sort_rows(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(max_examples=60)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"banana", b"c" * 12])
        | st.binary(max_size=9)
    ),
    copies=st.integers(1, 3),
    memory_bytes=st.sampled_from([8000, 2**24]),
    max_common=st.sampled_from([1, 5, 1000]),
)
def test_suffix_and_lcp_arrays_match_reference(
    tmp_path_factory, parts, copies, memory_bytes, max_common
):
    with SpillStore(str(tmp_path_factory.getbasetemp()), memory_bytes) as store:
        assert_suffixes_sorted(store, b"".join(parts) * copies, max_common)


@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(250, 260)
        | st.integers(0, 2**17)
        | st.integers(0, 2**63 - 1)
    )
)
def test_radix_argsort_is_stable(keys):
    assert spill.radix_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@pytest.mark.parametrize(
    ("anchor_length", "most_per_window"), [(1, 0.3), (55, 0.036), (83, 0.075), (100, 1)]
)
def test_identical_windows_share_anchors_and_anchor_density_is_bounded(
    anchor_length, most_per_window
):
    texts = [
        generate_text(1, 2000).encode(),
        (generate_text(2, 77) + generate_text(1, 1500)).encode(),
    ]
    batch = pa.record_batch(
        {"doc": [0, 1], "variant": [0, 0], "start": [0, 0], "data": texts}
    )
    runs = pa.Table.from_batches(
        repeats._find_anchors(iter([batch]), 100, anchor_length)
    ).to_pylist()
    windows = [
        (run["doc"], run["first"] + n, run["anchor"])
        for run in runs
        for n in range(run["n_windows"])
    ]
    assert [window[:2] for window in windows] == [
        (doc, n) for doc in (0, 1) for n in range(len(texts[doc]) - 99)
    ]
    window_anchors = {
        (texts[doc][start : start + 100], anchor) for doc, start, anchor in windows
    }
    assert len(window_anchors) == len(dict(window_anchors)) and len(
        runs
    ) <= most_per_window * len(windows)


def test_shard_larger_than_memory_spills_to_disk_and_cleans_up(tmp_path):
    data = (
        generate_text(1, 1400) + generate_text(2, 500) + generate_text(1, 900)
    ).encode()
    with SpillStore(tmp_path.as_uri(), 16_000) as store:
        assert_suffixes_sorted(store, data, 100)
    assert store.memory_bytes < len(data) < store.spilled_bytes
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [4000, 40_000, 2**24])
def test_sorts_constant_and_monotonic_runs_longer_than_tuple_symbol_buffer(
    tmp_path, memory_bytes
):
    rng = np.random.default_rng(1)
    parts = [
        b"a" * 70,
        b"b" * 45,
        b"ab" * 9,
        bytes(range(40, 120)),
        bytes(range(120, 40, -1)),
        b"c",
        b"cab",
    ]
    with SpillStore(str(tmp_path), memory_bytes) as store:
        assert_suffixes_sorted(
            store, b"".join(parts[n] for n in rng.integers(len(parts), size=150)), 100
        )


def test_disk_reads_scale_linearly_for_shards_larger_than_memory(tmp_path, monkeypatch):
    bytes_read = []
    original_read = spill._SpillFile.read

    def read_and_count(*args):
        arrays = original_read(*args)
        bytes_read[-1] += arrays.nbytes
        return arrays

    monkeypatch.setattr(spill._SpillFile, "read", read_and_count)
    data = np.frombuffer(generate_text(1, 30_000).encode(), np.uint8)
    memory_bytes = 12_000
    for size in (4 * memory_bytes, 8 * memory_bytes):
        bytes_read.append(0)
        with SpillStore(str(tmp_path), memory_bytes) as store:
            assert (
                sum(
                    len(positions)
                    for positions, _ in sort_suffixes(store, [data[:size]], 100)
                )
                == size
            )
    assert 0 < bytes_read[1] <= 2.5 * bytes_read[0]


def test_queue_is_stable_across_spills_and_radix_levels(tmp_path):
    tuples = np.stack(
        [np.random.default_rng(0).integers(0, 15_000, 20_000), np.arange(20_000)]
    )
    with SpillStore(str(tmp_path), 50_000) as store:
        queue = PriorityQueue(store, np.arange(0, 15_001, 3))
        for block in np.array_split(tuples, 7, axis=1):
            queue.push(block)
        np.testing.assert_array_equal(
            np.hstack(list(queue.drain(100)))[1], np.argsort(tuples[0], kind="stable")
        )
        assert store.spilled_bytes


def test_paged_array_reads_across_pages_and_zero_pads_out_of_bounds(tmp_path):
    with SpillStore(str(tmp_path), 2000) as store:
        array = PagedArray(store, np.array_split(np.arange(1, 3001), 5), np.uint16)
        rows = array.rows(np.array([2998, 222, -2]), 4)
    assert rows.tolist() == [[2999, 3000, 0, 0], [223, 224, 225, 226], [0, 0, 1, 2]]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(shard_bytes=4000, memory_bytes=200_000, max_occurrences=2),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(spark, sharding):
    passage = generate_text(3, 60)
    long_text = generate_text(4, 11_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[passage] * 40,
        *(
            f"{generate_text(n, 9)} a line that very many documents have in common {generate_text(-n - 100, 9)}"
            for n in range(10, 60)
        ),
        *(passage[:n] + "é" + passage[n:] for n in range(0, 400, 9)),
        long_text + long_text[65_000:66_000],
        *(
            f"<{long_text[500:599]}>",
            f"[{long_text[700:800]}]",
            long_text[900:960],
            long_text[960:1020],
        ),
        *(generate_text(5, 30) + suffix for suffix in "éè"),
    ]
    rows = [(doc_id - 5, text) for doc_id, text in enumerate(texts)]
    assert collect_results(
        remove_repeats(create_documents(spark, rows), 100, sharding)
    ) == sort_rows(brute_force_repeats(rows, 100))


def test_hot_passages_are_deduplicated_across_salted_shards_without_aqe(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [
        (
            n,
            f"{generate_text(n, n % 5)} {generate_text(900, 25)} {generate_text(-n - 1, n % 3)}",
        )
        for n in range(120)
    ]
    sharding = ShardingConfig(shard_bytes=3000, max_occurrences=1)
    assert collect_results(
        remove_repeats(create_documents(spark, rows), 60, sharding)
    ) == sort_rows(brute_force_repeats(rows, 60))


def test_only_suffix_array_matches_are_removed(spark, monkeypatch):
    original_search = repeats._search
    monkeypatch.setattr(
        repeats,
        "_search",
        lambda *args, **kwargs: original_search(*args, **kwargs).where(
            "data IS NOT NULL"
        ),
    )
    rows = [(n, generate_text(3, 30)) for n in range(40)]
    assert collect_results(remove_repeats(create_documents(spark, rows))) == sort_rows(
        (n, [], text.encode()) for n, text in rows
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (7, "abcdefgh"),
        (7, "abcdefgh"),
        (None, "xabcdefx"),
        (8, "12345"),
        (8, "67890"),
    ]
    docs = create_documents(spark, rows).withColumns(
        {name: lit("own") for name in ("doc", "start", "data", "kept_bytes")}
    )
    result_df = remove_repeats(docs, 4)
    unchanged_rows = [(doc_id, [], text.encode()) for doc_id, text in rows if doc_id]
    assert collect_results(result_df) == sort_rows(
        [*unchanged_rows, (None, [(1, 7)], b"xx")]
    )
    assert set(values(result_df, "doc", "start", "data")) == {("own", "own", "own")}


def test_empty_table(spark):
    assert remove_repeats(create_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    rows = sorted(
        values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_repeats(rows, 100)
        )
    ]
    assert values(
        queries.repeated_passages(spark, small_data).drop("removed_spans")
    ) == sort_rows(expected)
