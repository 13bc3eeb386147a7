"""Test Lyndon arrays and periodic runs against brute-force implementations. All texts are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmill.llm import queries
from cellmill.llm.lyndon import find_runs, compute_lyndon_groups
from cellmill.llm.periodic_runs import collapse_runs, summarize_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)

phrases = st.lists(st.integers(1, 3), min_size=1, max_size=4)
repeated_phrases = st.lists(
    st.builds(list.__mul__, phrases, st.integers(1, 5)), max_size=4
).map(lambda parts: sum(parts, []))
nested_repeat_lists = st.lists(
    st.builds(list.__mul__, repeated_phrases, st.integers(1, 4)), max_size=4
)


def brute_force_runs(words, min_exponent=4, min_length=6):
    """Return (start, length, period) for every run by checking each candidate period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_exponent * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def tokenize(text):
    return re.findall("[^ \t-\r]+", text or "")


def reference_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def joined(segments):
    text, starts = [0], []
    for segment in segments:
        starts.append(len(text))
        text += [*segment, 0]
    return np.array(text), starts


@settings(max_examples=150)
@given(nested_repeat_lists)
def test_groups_rank_longest_lyndon_words_lexicographically(segments):
    text, starts = joined(segments)
    lengths, groups = compute_lyndon_groups(text)
    for start, segment in zip(starts, segments):
        positions = range(len(segment))
        ends = [
            next(j for j in range(i + 1, len(segment) + 1) if segment[j:] < segment[i:])
            for i in positions
        ]
        assert [i + lengths[start + i] for i in positions] == ends
        words_by_group = [
            word
            for _, word in sorted(
                {(groups[start + i], tuple(segment[i : ends[i]])) for i in positions}
            )
        ]
        assert words_by_group == sorted(set(words_by_group)) and len(
            words_by_group
        ) == len(set(groups[start : start + len(segment)]))


@settings(max_examples=300)
@given(nested_repeat_lists, st.integers(2, 5), st.integers(1, 8))
def test_find_runs_matches_brute_force(segments, min_exponent, min_length):
    text, starts = joined(segments)
    expected = [
        [offset + start, period, length]
        for offset, segment in zip(starts, segments)
        for start, length, period in brute_force_runs(segment, min_exponent, min_length)
    ]
    assert find_runs(text, min_exponent, min_length).tolist() == expected


def test_nested_runs_collapse_to_first_period(spark):
    docs_df = create_documents(
        spark, [(1, "so\t" + "no no no no no no\nway " * 4 + "no No")]
    )
    runs, collapsed = collapse_runs(docs_df).select("runs", "collapsed").first()
    assert list(map(tuple, runs)) == [
        (1, 6, 1),
        (1, 29, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]
    assert collapsed == "so no way No"


def test_edge_case_rows_and_document_boundaries(spark):
    fibonacci_words = ["a ", "a b "]
    while len(fibonacci_words) < 14:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x x",
        "x x x x",
        "p " * 6 + "q " * 6,
        fibonacci_words[-1] * 4,
        (generate_text(1, 700) + "\n") * 5,
    ]
    rows = [*enumerate(texts), (None, "ä " * 7), (3, "b a " * 4), (3, "b a " * 4)]
    docs_df = create_documents(spark, rows, 1).selectExpr(
        "*", "1 AS runs", "2 AS collapsed", "3 AS longest", "4 AS start"
    )
    assert collapse_runs(docs_df).columns == docs_df.columns
    assert values(summarize_runs(collapse_runs(docs_df))) == sort_rows(
        reference_report(doc_id, tokenize(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "no word recurs")]])
def test_inputs_without_repetition(spark, rows):
    report_df = summarize_runs(collapse_runs(create_documents(spark, rows)))
    assert values(report_df) == [
        reference_report(doc_id, tokenize(text)) for doc_id, text in rows
    ]


def test_collapses_run_at_end_of_long_document(spark):
    prefix = " ".join(
        f"w{word_id}"
        for word_id in np.random.default_rng(0).integers(100_000, size=700_000)
    )
    runs, collapsed = collapse_runs(
        create_documents(spark, [(1, prefix + " to and fro" * 200_000)])
    ).first()[2:]
    assert (
        list(map(tuple, runs)) == [(700_000, 600_000, 3)]
        and collapsed == prefix + " to and fro"
    )


def test_query_matches_python_reference(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = sort_rows(
        reference_report(doc["doc_id"], tokenize(doc["text"])) for doc in docs
    )
    assert values(queries.periodic_run_report(spark, small_data)) == expected
