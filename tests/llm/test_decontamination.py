"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cellmill.llm import decontamination, queries
from cellmill.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_longest_matches,
    mark_contamination,
    suffix_array,
)
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)

QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, generate_text(1, 20)),
    (10, "two words"),
    (3, "ha ha"),
    (4, None),
    (5, "?!"),
    (None, "한국어"),
]
DOCUMENT_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"{generate_text(2, 247)}\n{generate_text(1, 13).upper().replace(' ', ', ')}"),
    (21, f"{generate_text(2, 248)} {generate_text(1, 13)}"),
    (22, generate_text(1, 12)),
    (23, " ".join(QUESTION.split()[12:])),
    *[(24, f"{QUESTION} und {QUESTION}")] * 2,
    (None, QUESTION),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def create_benchmark_df(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(13, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words)):
            if ngram_size and words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@given(st.lists(st.integers(0, 2)))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_mark_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    marked_df = mark_contamination(
        create_documents(spark, DOCUMENT_ROWS),
        create_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        block_bytes=block_bytes,
    )
    assert values(marked_df.drop("text")) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENT_ROWS
    )


def test_multiple_passes_materialize_only_hits_and_preserve_results(spark, monkeypatch):
    docs_df = create_documents(spark, DOCUMENT_ROWS)
    benchmark_df = create_benchmark_df(spark, BENCHMARK_ITEMS)
    materialized_columns = []
    original_materialize = decontamination.materialize
    single_pass_matches = values(find_longest_matches(docs_df, benchmark_df))
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    marked_df = mark_contamination(docs_df, benchmark_df, block_bytes=80)
    assert values(marked_df.drop("text")) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENT_ROWS
    )
    assert len(materialized_columns) > 3 and [
        columns for columns in materialized_columns if "text" in columns
    ] == [["item_id", "text"]]
    assert (
        values(find_longest_matches(docs_df, benchmark_df, block_bytes=80))
        == single_pass_matches
    )


def test_suffix_array_is_reused_across_blocks(spark, monkeypatch):
    (benchmark_pass,), build_calls = (
        decontamination._iter_benchmark_passes(
            create_benchmark_df(spark, BENCHMARK_ITEMS), 80
        ),
        [],
    )
    monkeypatch.setattr(
        decontamination,
        "suffix_array",
        lambda symbols: build_calls.append(1) or suffix_array(symbols),
    )
    matches = decontamination._find_matching_windows(
        pa.array([QUESTION]), benchmark_pass, 13
    )
    assert len(benchmark_pass.broadcasts) > 1 and len(build_calls) == 1
    assert matches.field("hit_words").to_pylist() == [list(range(30))]


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = create_documents(spark, DOCUMENT_ROWS).withColumns(
        {name: lit(1) for name in ("contaminated", "row", "n_words")}
    )
    expected = [
        (*row, 1, 1, 1)
        for row in DOCUMENT_ROWS
        if not brute_force_contamination(row[1])[-1]
    ]
    assert values(
        decontaminate(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    ) == sort_rows(expected)
    assert {21, 22} <= {row[0] for row in expected} and 20 not in {
        row[0] for row in expected
    }


def test_finds_match_at_end_of_long_document(spark):
    marked_df = mark_contamination(
        create_documents(spark, [(1, f"{generate_text(9, 700_000)} {QUESTION}")]),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert marked_df.first().hit_words == list(range(700_000, 700_030))


def test_longest_matches_report_first_occurrence(spark):
    rows = [
        (doc_id, generate_text(doc_id % 7, 40, "a b")) for doc_id in range(20, 0, -1)
    ] + [(30, None)]
    items = [
        (1, generate_text(3, 12, "a b") + " absent " + generate_text(50, 9, "a b")),
        (2, generate_text(51, 15, "a b")),
    ]
    expected = []
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for item_start in range(len(item_words)):
            matches = [
                (-length, doc_id, doc_start)
                for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows)
                for doc_start in range(len(words))
                for length in range(1, len(item_words) - item_start + 1)
                if words[doc_start : doc_start + length]
                == item_words[item_start : item_start + length]
            ]
            if matches:
                expected.append(
                    (item_id, item_start, -min(matches)[0], *min(matches)[1:])
                )
    assert values(
        find_longest_matches(
            create_documents(spark, rows), create_benchmark_df(spark, items)
        )
    ) == sort_rows(expected)


def test_queries_match_brute_force(spark, tmp_path):
    create_documents(spark, DOCUMENT_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_benchmark_df(spark, BENCHMARK_ITEMS).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = []
    for doc_id, text in DOCUMENT_ROWS:
        n_words, hit_positions, matched_ids, is_contaminated = (
            brute_force_contamination(text)
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    assert values(queries.benchmark_contamination(spark, str(tmp_path))) == sort_rows(
        expected
    )
    longest_matches_df = queries.benchmark_longest_matches(spark, str(tmp_path)).where(
        "item_id = 2 AND item_start IN (0, 12)"
    )
    assert values(longest_matches_df) == [(2, 0, 30, 24, 0), (2, 12, 18, 23, 0)]


def test_empty_tables(spark):
    assert decontaminate(
        create_documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, [])
    ).count() == len(DOCUMENT_ROWS)
    assert (
        decontaminate(
            create_documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        find_longest_matches(
            create_documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, [])
        ).count()
        == 0
    )
