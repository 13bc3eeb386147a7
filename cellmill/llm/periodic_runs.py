"""Detect and collapse periodic runs: a word or phrase repeated many times in a row.

Such repetition comes from broken scrapers, keyword stuffing and degenerate generated text. Runs of any period
are found using Lyndon arrays (see `lyndon`). Documents are processed within their partition, with no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from cellmill.llm.batches import (
    WordBatch,
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    split_words,
    stable_argsort,
)
from cellmill.llm.frames import private_name
from cellmill.llm.lyndon import find_runs

_WORD_BYTE_PATTERN = rb"[^\x20\x09-\x0D]"
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def collapse_runs(
    docs: DataFrame, min_exponent: int = 4, min_words: int = 6
) -> DataFrame:
    """Add `runs` and `collapsed`, the text with every run truncated to its first period.

    A run is a maximal sequence of words with smallest period q that contains at least `min_words` words and
    at least `min_exponent` * q words. Words are split on ASCII whitespace, compared exactly and indexed from 0.
    `runs` lists (start, length, period) sorted by start, then period; runs may overlap or be nested.
    `collapsed` drops the words after the first q of each run and joins the rest with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Long texts are processed in full.
    Rows are processed independently, so ids are ignored, duplicate rows get identical results and empty input
    produces empty output. Existing `runs` and `collapsed` columns are overwritten.
    """
    if min_exponent < 2:
        raise ValueError("A run has at least two periods.")
    result_col = private_name("found")
    collapse_udf = batch_udf(
        partial(_collapse_batch, min_exponent=min_exponent, min_words=min_words),
        _RESULT_SCHEMA,
    )
    return (
        docs.withColumn(result_col, collapse_udf(col("text").cast("binary")))
        .withColumns(
            {
                "runs": col(result_col)["runs"],
                "collapsed": col(result_col)["collapsed"].cast("string"),
            }
        )
        .drop(result_col)
    )


def summarize_runs(collapsed_docs: DataFrame) -> DataFrame:
    """Return the run count, the longest run, and digests of the runs and text for each row of `collapse_runs`.

    Ties for the longest run go to the first; its four columns are null if there are no runs. `exponent_milli` is
    its number of periods in thousandths. `runs_sha256` hashes one `start,length,period` line per run.
    """

    def build_sort_key(run: Column) -> Column:
        return struct((-run["length"]).alias("shortness"), run.alias("run"))

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    longest_run = array_min(transform("runs", build_sort_key))["run"]
    return collapsed_docs.select(
        "doc_id", "runs", "collapsed", longest_run.alias("longest")
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_candidate_segments(
    words: WordBatch, min_exponent: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the segments that may contain runs. No run crosses a segment boundary.

    Every word in a run occurs at least `min_exponent` times, so a text can be split at any less frequent word.
    The number of steps for a long text then depends on its longest segment rather than its total word count.
    """
    keys = offsets_to_parent_indices(words.offsets) * len(words.distinct) + words.ids
    order = stable_argsort(keys)
    counts = np.diff(np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1)))
    is_frequent = np.empty(len(keys), bool)
    is_frequent[order] = np.repeat(counts >= min_exponent, counts)
    continues_segment = np.zeros(len(keys) + 1, bool)
    continues_segment[1:-1] = is_frequent[1:] & is_frequent[:-1]
    continues_segment[words.offsets] = False
    starts = np.flatnonzero(is_frequent & ~continues_segment[:-1])
    last_indices = np.flatnonzero(is_frequent & ~continues_segment[1:])
    sizes = last_indices + 1 - starts
    return starts[sizes >= min_words], sizes[sizes >= min_words]


def _collapse_batch(
    texts: pa.Array, min_exponent: int, min_words: int
) -> pa.StructArray:
    words = split_words(texts, _WORD_BYTE_PATTERN, lower=False)
    segment_starts, segment_sizes = _find_candidate_segments(
        words, min_exponent, min_words
    )
    # Insert a zero sentinel before each segment and after the last one.
    word_indices = np.append(ranges(segment_starts - 1, segment_sizes + 1), -1)
    symbols = np.append(words.ids + 1, 0)[word_indices]
    symbols[sizes_to_offsets(segment_sizes + 1)] = 0
    positions, periods, lengths = find_runs(symbols, min_exponent, min_words).T
    starts = word_indices[positions]

    n_bounds = len(words.ids) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=n_bounds) - np.bincount(
        starts + lengths, minlength=n_bounds
    )
    is_kept = np.cumsum(coverage_deltas[:-1]) == 0
    kept_words = to_list_array(
        sizes_to_offsets(is_kept)[words.offsets],
        words.distinct.cast(pa.binary()).take(words.ids[is_kept]),
    )

    run_offsets = np.searchsorted(starts, words.offsets)
    fields = {
        "start": starts - words.offsets[offsets_to_parent_indices(run_offsets)],
        "length": lengths,
        "period": periods,
    }
    runs = to_list_array(run_offsets, pa.record_batch(fields).to_struct_array())
    return pa.StructArray.from_arrays(
        [runs, pc.binary_join(kept_words, b" ")], ["runs", "collapsed"]
    )
