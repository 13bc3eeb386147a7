"""Test line deduplication against a Python reference, and compaction of its sorted runs. All texts are synthetic."""

import random
from collections import defaultdict

import pytest

from cellmill.llm.frames import MAX_DOC_ID
from cellmill.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)

RESULT_COLUMNS = ["doc_id", "n_lines", "dropped_lines", "kept_text"]
FOOTER = "All rights reserved by nobody"


def reference_line_dedup(rows, indexed_rows=None):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    cleaned_rows = []
    for doc_id, text in rows if indexed_rows is None else indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                MAX_DOC_ID if doc_id is None else doc_id
            )
    canonical_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines, effective_id = (text or "").split("\n"), (
            MAX_DOC_ID if doc_id is None else doc_id
        )
        keep_mask = [
            canonical_id_by_line.get(normalize(line), effective_id) == effective_id
            for line in lines
        ]
        dropped_indices = [i for i, keep in enumerate(keep_mask) if not keep]
        cleaned_rows.append(
            (
                doc_id,
                len(lines),
                dropped_indices,
                "\n".join(line for line, keep in zip(lines, keep_mask) if keep),
            )
        )
    return sort_rows(cleaned_rows)


def generate_docs_with_shared_lines(n_documents):
    rng = random.Random(1)
    lines = [generate_text(seed, 5) for seed in range(2 * n_documents)]
    rows = [
        (doc_id, "\n".join([*rng.choices(lines, k=5), FOOTER]))
        for doc_id in range(n_documents)
    ]
    return rng.sample(rows, len(rows))


def test_edge_case_rows_and_threshold_boundaries(spark):
    at_limit = "é" * 19 + "🙂"
    below_limit = "🙂" * 19
    accented = "Élan of a rather long line"
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *[f"{at_limit}\n{below_limit}\n\n"] * 3,
        *[accented, accented.upper(), accented.lower()],
        *["twice in each of only two\ntwice in each of only two"] * 2,
        *[
            f"\x0b {FOOTER.upper()}\t\r\nrest",
            f"{FOOTER}\xa0",
            f"{FOOTER}\n" * 50_000,
            f"{FOOTER}\n{FOOTER}",
        ],
    ]
    duplicate_id_rows = [(-1, "a row that is there three times")] * 3 + [
        (-2, f"a\n{FOOTER}"),
        (-2, f"{FOOTER}\nb"),
    ]
    rows = [*enumerate(texts), *duplicate_id_rows, (None, at_limit)]
    docs_df = create_documents(spark, rows).selectExpr(
        "*", "1 AS n_lines", "2 AS kept_text", "3 AS key", "4 AS doc", "5 AS line"
    )
    cleaned_df = drop_common_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "dropped_lines"]
    assert values(cleaned_df, *RESULT_COLUMNS) == reference_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents(spark, [])).collect() == []


def test_compacts_runs_by_level_and_deduplicates_against_all_indexed_batches(
    spark, tmp_path
):
    rows = generate_docs_with_shared_lines(70)
    index_dir = str(tmp_path / "it's an index")
    levels = []
    for offset in range(0, len(rows), 10):
        index = LineIndex(spark, index_dir, fan_out=2, n_buckets=3 + offset)
        index.add(create_documents(spark, rows[offset : offset + 10]))
        levels.append([run.level for run in index.runs()])
        if offset in (20, 60):
            assert values(
                index.clean(create_documents(spark, rows)), *RESULT_COLUMNS
            ) == reference_line_dedup(rows, rows[: offset + 10])
    assert levels == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]
    for run in index.runs():
        rows_by_file = (
            spark.read.parquet(run.path)
            .selectExpr("key", "input_file_name() AS file")
            .toPandas()
            .groupby("file")
        )
        assert len(rows_by_file) <= 3 and all(
            list(keys) == sorted(set(keys)) for _, keys in rows_by_file.key
        )
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_replayed_batch_is_idempotent_and_runs_are_not_shuffled(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = generate_docs_with_shared_lines(20)
    index = LineIndex(spark, str(tmp_path), fan_out=3, n_buckets=5)
    lines_df = hash_lines(create_documents(spark, rows[:10]), index.min_chars)
    n_shuffles = (
        index.news(lines_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
    )
    index.add_lines(lines_df)
    # Simulate the partial output of a job that was interrupted mid-write.
    (tmp_path / "run-1-to-1-level-0-buckets-5-holders-3-unfinished").mkdir()
    index.add(create_documents(spark, rows[10:]))

    new_entries_df = index.news(lines_df)
    plan = new_entries_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
        and plan.count("Exchange") == n_shuffles
    )
    assert new_entries_df.isEmpty()
    assert values(
        index.clean(create_documents(spark, rows)), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)
    with pytest.raises(ValueError, match="min_documents=3"):
        LineIndex(spark, str(tmp_path), min_documents=4).runs()
