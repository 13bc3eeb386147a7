"""Read and write text files as DataFrames of numbered lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    struct,
    substr,
    to_csv,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from cellmill.operators.joins import create_small_table
from cellmill.sources import filesystem
from cellmill.sources.assembly import concat_parts
from cellmill.workspace import run_concurrently, materialize, session_setting

# Standard CSV: preserve leading and trailing whitespace, and escape quotes by doubling them.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_N_PUBLISH_THREADS = 8


def normalize_file_uri(uri: Column | str) -> Column:
    """Decode the percent-encoded file URI reported by Spark to match the file system's path, preserving `+`."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_lines(
    spark: SparkSession, folder: str, paths: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read plain or compressed files at `paths`, relative to `folder`, into `path`, `line_no` and `content`.

    Large uncompressed files are read in parallel splits, so `line_no` increases within a file but has gaps.
    Lines are split on `line_sep`, or by default on LF, CR or CRLF.
    """
    if not paths:
        return create_small_table(
            spark, [], "path string, line_no bigint, content string"
        )
    (folder,) = filesystem.find(spark, folder, "")
    escaped_paths = [filesystem.escape_glob(f"{folder}/{path}") for path in paths]
    row_in_partition = monotonically_increasing_id() % 2**33
    # Cap listing parallelism; by default, Spark launches one task per path just to look up its size.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(2 * spark.sparkContext.defaultParallelism)
    ):
        text_df = spark.read.text(
            escaped_paths, lineSep=line_sep, recursiveFileLookup=True
        )
    return materialize(
        text_df.select(
            substr(
                normalize_file_uri("_metadata.file_path"), lit(len(folder) + 2)
            ).alias("path"),
            (col("_metadata.file_block_start") * 2**20 + row_in_partition).alias(
                "line_no"
            ),
            col("value").alias("content"),
        )
    )


def write_lines(lines_df: DataFrame, folder: str, compress: bool = False) -> None:
    """Write `content`, ordered by `line_no`, to the files given by `path`, relative to `folder`.

    Files are written in parallel, and each atomically replaces any existing version. With
    `compress`, they are gzipped and get a `.gz` suffix. If there is a `part` column, which must be
    non-decreasing within a file, each part is sorted and written by a single task, and the parts
    are then concatenated.
    """
    spark = lines_df.sparkSession
    part = coalesce("part", lit(0)) if "part" in lines_df.columns else lit(0)
    keyed_df = lines_df.select(
        format_string("%s %012d", "path", part).alias("piece"), "line_no", "content"
    )
    sorted_df = keyed_df.repartition("piece").sortWithinPartitions("piece", "line_no")

    with filesystem.temporary_folder(spark, folder, "_staging") as staging_folder:
        writer = sorted_df.drop("line_no").write.partitionBy("piece")
        writer.text(
            f"{staging_folder}/files", compression="gzip" if compress else "none"
        )
        parts_by_file = defaultdict(list)
        for path in filesystem.find(spark, staging_folder, "files/piece=*/part-*"):
            parts_by_file[
                filesystem.parse_partition_value(path, "piece").rpartition(" ")[0]
            ].append(path)
        suffix = ".gz" if compress else ""
        moves = [
            (path, f"{folder}/{name}{suffix}")
            for name, path in concat_parts(spark, parts_by_file).items()
        ]
        move_batches = [
            moves[offset::_N_PUBLISH_THREADS]
            for offset in range(min(_N_PUBLISH_THREADS, len(moves)))
        ]
        run_concurrently(spark, partial(filesystem.publish_all, spark), move_batches)


def encode_partition_segment(key: str, value: Column | str | None = None) -> Column:
    """Build a `key=value` path segment with the value URL-encoded. `value` defaults to the column named `key`."""
    value = col(key) if value is None else value
    return concat(lit(f"{key}="), url_encode(value.cast("string")))


def decode_partition_segment(key: str, path_col: str = "path") -> Column:
    """Decode the value of the last `key=value` segment built by `encode_partition_segment`, or null if absent."""
    pattern = f"(?s).*(?:^|/){key}=([^/]*)"
    return when(
        col(path_col).rlike(pattern),
        try_url_decode(regexp_extract(path_col, pattern, 1)),
    )


def to_report_lines(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    split_by: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Convert a summary table to CSV lines with a header, for `write_lines`.

    With `split_by`, each value of that column gets its own subfolder and file. `columns` selects
    the columns to write and defaults to all of them.
    """
    columns = list(columns or df.columns)
    path = (
        concat_ws("/", encode_partition_segment(split_by), lit(name))
        if split_by
        else lit(name)
    )
    rows = df.select(
        path.alias("path"),
        row_number().over(Window.partitionBy(path).orderBy(*order_by)).alias("line_no"),
        to_csv(struct(*columns), CSV_OPTIONS).alias("content"),
    )
    # Without `split_by`, the header is written even if there are no rows.
    files = (
        rows.where("line_no = 1")
        if split_by
        else df.sparkSession.range(1, numPartitions=1).withColumn("path", path)
    )
    return rows.unionByName(
        files.select(
            "path", lit(0).alias("line_no"), lit(",".join(columns)).alias("content")
        )
    )


def write_report(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str],
    split_by: str | None = None,
) -> None:
    """Write a summary table as CSV (see `to_report_lines`). Its size should not grow with the number of cells."""
    write_lines(to_report_lines(df, name, order_by, split_by), folder)
