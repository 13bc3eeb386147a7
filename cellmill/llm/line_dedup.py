"""Remove lines shared by many documents, such as menus, footers and license notices, using only Spark SQL.

The index is stored like an LSM tree, as leveled, sorted runs of line hashes. For each hash, a run stores
`holders`: the top few ids of the documents that contain the line. That is enough to decide whether the line
is common and which document keeps it, and merging holders is order-independent and idempotent.

A new batch is sort-merge anti-joined against the existing runs, and the remaining entries form a level-0 run.
A full level is compacted into one run at the next level, so each hash is rewritten only once per level. All
runs are bucketed and sorted by hash in the same way, so joins shuffle only the incoming batch.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from cellmill.functions.scalars import hash_bucket
from cellmill.llm.frames import document_key, let, skew_aware_lookup, private_name
from cellmill.sources import filesystem
from cellmill.workspace import materialize, get_shared_folder

_INDEX_ENTRY_SCHEMA = "key binary, holders array<bigint>"
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16
_RUN_NAME_PATTERN = re.compile(
    r"/run-(\d+)-to-(\d+)-level-(\d+)-buckets-(\d+)-holders-(\d+)-\w+$"
)


class Run(NamedTuple):
    """A sorted table of the index entries added by batches `first` through `last`."""

    first: int
    last: int
    level: int
    n_buckets: int
    n_holders: int
    path: str


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of line hashes, stored in `folder`. Supports one writer at a time.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then keyed by the first 128 bits
    of their SHA-256. A normalized line is *common* if it has at least `min_chars` code points and appears in
    at least `min_documents` documents. Each level holds fewer than `fan_out` runs. The first run fixes the
    bucket count: `n_buckets` if set, otherwise the session's number of shuffle partitions.

    A run becomes visible only once it is fully written, so an interrupted job can safely retry its batch.
    Runs superseded by compaction are no longer read and may be deleted.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 3
    min_chars: int = 20
    fan_out: int = 2
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.fan_out < 2:
            raise ValueError("min_documents and fan_out must be at least 2.")

    def runs(self) -> list[Run]:
        """Return the active runs, from the oldest and largest to the newest."""
        paths = [
            path.removesuffix("/_SUCCESS")
            for path in filesystem.find(self.spark, self.folder, "run-*/_SUCCESS")
        ]
        committed_runs = [
            Run(*map(int, _RUN_NAME_PATTERN.search(path).groups()), path)
            for path in paths
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if run.n_holders != self.min_documents:
                raise ValueError(
                    f"{self.folder} was built with min_documents={run.n_holders}."
                )
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. Batches may arrive in any order, and adding one is idempotent."""
        self.add_lines(hash_lines(docs, self.min_chars))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines as `drop_common_lines` does, based on all batches indexed so far."""
        return _remove_lines(
            docs, self.common_lines(materialize(hash_lines(docs, self.min_chars)))
        )

    def add_lines(self, lines: DataFrame) -> None:
        """Like `add`, but take the output of `hash_lines` instead of documents."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        runs.append(self._write(self.news(lines), batch_id, batch_id, level=0))
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.fan_out
        ):
            compacted = reduce(self._merged, level_runs[1:], self._read(level_runs[0]))
            runs[-len(level_runs) :] = [
                self._write(
                    compacted, level_runs[0].first, batch_id, level_runs[0].level + 1
                )
            ]

    def news(self, lines: DataFrame) -> DataFrame:
        """Return a batch's index entries (`key`, `holders`), excluding those an existing run already covers."""
        # Each task keeps only the top ids per key before the shuffle, so very frequent lines do not cause skew.
        doc_rank = dense_rank().over(Window.partitionBy("key").orderBy(desc("doc")))
        top_docs = lines.select("key", "doc", doc_rank.alias("place")).where(
            col("place") <= self.min_documents
        )
        entries = top_docs.groupBy("key").agg(
            sort_array(collect_set("doc"), asc=False).alias("holders")
        )
        entries = entries.repartition(self._bucket_count(), "key")
        for run in self.runs():
            is_indexed = (col("key") == col("stored_key")) & (
                self._largest("holders", "stored") == col("stored")
            )
            entries = entries.join(
                self._read(run).toDF("stored_key", "stored").hint("merge"),
                is_indexed,
                "left_anti",
            )
        return entries

    def common_lines(self, lines: DataFrame) -> DataFrame:
        """Given `hash_lines` output, return each document's line numbers to drop: common lines kept by another document."""
        keys = lines.groupBy("key").agg(
            count("*").alias("n_rows"), array().cast("array<bigint>").alias("holders")
        )
        keys = keys.repartition(self._bucket_count(), "key")
        for run in self.runs():
            keys = self._merged(keys, run, "left")
        common_keys = keys.where(size("holders") == self.min_documents)
        owners = materialize(
            common_keys.select("key", col("holders")[0].alias("value"), "n_rows")
        )
        duplicates = skew_aware_lookup(lines, col("key"), owners, "keeper").where(
            col("doc") != col("keeper")
        )
        return materialize(
            duplicates.groupBy("doc", "variant").agg(
                collect_set("line_no").alias("line_numbers")
            )
        )

    def _largest(self, *doc_id_arrays: Column | str) -> Column:
        return F.slice(
            sort_array(array_distinct(concat(*doc_id_arrays)), asc=False),
            1,
            self.min_documents,
        )

    def _merged(self, entries: DataFrame, run: Run, how: str = "full") -> DataFrame:
        joined = entries.join(
            self._read(run).toDF("key", "stored").hint("merge"), "key", how
        )
        top_doc_ids = coalesce(self._largest("holders", "stored"), "holders", "stored")
        return joined.withColumn("holders", top_doc_ids).drop("stored")

    def _bucket_count(self) -> int:
        runs = self.runs()
        return (
            runs[0].n_buckets
            if runs
            else self.n_buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    # Spark supports bucketing only for catalog tables. These tables are external, so dropping them keeps their files.

    def _write(
        self, entries: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        metadata = (
            first_batch,
            last_batch,
            level,
            self._bucket_count(),
            self.min_documents,
        )
        name = "run-{}-to-{}-level-{}-buckets-{}-holders-{}".format(*metadata)
        run = Run(*metadata, f"{self.folder}/{name}-{uuid.uuid4().hex}")
        table = f"line_run_{uuid.uuid4().hex}"
        entries.write.bucketBy(run.n_buckets, "key").sortBy("key").saveAsTable(
            table, "parquet", path=run.path
        )
        self.spark.sql(f"DROP TABLE {table}")
        return run

    def _read(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = re.sub(r"(['\\])", r"\\\1", run.path)
        self.spark.sql(
            f"CREATE TABLE {table} ({_INDEX_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (key) SORTED BY (key) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20, n_batches: int = 3
) -> DataFrame:
    """Remove each common line (see `LineIndex`) from every document except the one with the largest `doc_id`.

    Text is split on line feeds. Adds `n_lines`, `dropped_lines` (zero-based line numbers) and `kept_text`,
    overwriting input columns with those names. The corpus is loaded into a temporary index in `n_batches`
    batches and deduplicated only after all are loaded, so the batch count does not affect the result.

    Null or empty text counts as one empty line; texts and lines may be any length. Ids must be integers. Rows
    with the same id count as one document and are all returned, and a null id is treated as the largest. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "line-index"
    ) as folder:
        index = LineIndex(spark, folder, min_documents, min_chars)
        batched_lines = hash_lines(docs, min_chars).withColumn(
            "batch", hash_bucket(n_batches, "doc")
        )
        batched_lines.write.partitionBy("batch").parquet(f"{folder}/lines")
        lines = spark.read.schema(batched_lines.schema).parquet(f"{folder}/lines")
        for batch in range(n_batches):
            index.add_lines(lines.where(col("batch") == batch))
        return _remove_lines(docs, index.common_lines(lines))


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return `doc`, `variant`, `line_no` and the hash `key` for each trimmed line of at least `min_chars` characters."""
    split_docs = docs.select(*document_key(), _split_lines()).toDF(
        "doc", "variant", "lines"
    )
    lines = split_docs.select(
        "doc", "variant", posexplode_outer("lines").alias("line_no", "line")
    )
    line = col("line")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = length(line) == octet_length(line)
    lowercased = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    line_hash = unhex(substring(sha2(lowercased, 256), 1, 2 * _HASH_BYTES))
    trimmed = lines.withColumn("line", btrim(line, lit(_ASCII_WHITESPACE)))
    return (
        trimmed.where(length(line) >= min_chars)
        .withColumn("key", line_hash)
        .drop("line")
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    doc_col, variant_col, dropped_col = map(private_name, ("doc", "variant", "dropped"))
    dropped_indices = sort_array(coalesce(dropped_col, array().cast("array<int>")))

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
        return array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")

    kept_text = when(col(dropped_col).isNull(), coalesce("text", lit(""))).otherwise(
        let(_split_lines(), join_kept_lines)
    )
    return (
        docs.withColumns(dict(zip((doc_col, variant_col), document_key())))
        .join(
            lines_to_drop.toDF(doc_col, variant_col, dropped_col),
            [doc_col, variant_col],
            "left",
        )
        .withColumns(
            {
                "n_lines": size(_split_lines()).cast("long"),
                "dropped_lines": dropped_indices,
                "kept_text": kept_text,
            }
        )
        .drop(doc_col, variant_col, dropped_col)
    )
