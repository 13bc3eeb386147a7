"""Tests for file I/O: matrix folders, export folders and the on-disk store. All file contents are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from cellmill.operators.variable_genes import scale_variable_genes
from cellmill.sources.filesystem import find_latest_version, list_files
from cellmill.sources.text_files import read_lines, write_lines
from tests.made_up import write_text_files

MATRIX_FILES = {
    "_outs/.deep [1]/matrix.mtx.gz": "%%MatrixMarket matrix coordinate integer general\n3 2 3\n1 1 5\n2 2 1\n3 2 4\n",
    "genes.tsv": "i1\tA\ni2\tB\ni3\tA\n",
    "other/barcodes.tsv.gz": "AAA-1\r\nCCC-1\r\n",
}


def test_reading_small_files_avoids_one_task_per_file(spark, tmp_path):
    rows = [(f"folder {i}/file.txt", 0, str(i)) for i in range(100)]
    write_lines(
        spark.createDataFrame(rows, "path string, line_no bigint, content string"),
        str(tmp_path),
    )
    paths = [file.relative_path for file in list_files(spark, str(tmp_path))]
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "many files")
    try:
        lines_df = read_lines(spark, str(tmp_path), paths)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(lines_df.select("path", "content").collect()) == sorted(
        (path, text) for path, _, text in rows
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("many files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        < len(rows) / 2
    )


def test_round_trip_preserves_line_order_across_input_splits(
    spark, configure, tmp_path
):
    lines_df = spark.range(6000).selectExpr(
        "concat('a b+/', id % 2, '.txt') path", "id line_no", "string(id) content"
    )
    write_lines(lines_df.orderBy(xxhash64("line_no")), str(tmp_path))
    assert (tmp_path / "a b+" / "1.txt").read_text().split() == [
        str(i) for i in range(1, 6000, 2)
    ]

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rows = (
        read_lines(spark, str(tmp_path), ["a b+/0.txt", "a b+/1.txt"])
        .orderBy("path", "line_no")
        .collect()
    )
    assert [int(row.content) for row in rows] == [
        *range(0, 6000, 2),
        *range(1, 6000, 2),
    ]
    assert rows[0].path == "a b+/0.txt"


@pytest.mark.parametrize("compress", [False, True])
def test_part_files_are_concatenated_in_order(spark, tmp_path, compress):
    lines_df = spark.range(600).selectExpr(
        "'big.txt' path", "id DIV 50 AS part", "id line_no", "string(id) content"
    )
    write_lines(lines_df.orderBy(xxhash64("line_no")), str(tmp_path), compress)
    (output_file,) = tmp_path.glob("[!.]*")
    data = (
        gzip.decompress(output_file.read_bytes())
        if compress
        else output_file.read_bytes()
    )
    assert list(map(int, data.split())) == list(range(600))


def test_concatenated_files_overwrite_existing_paths_with_special_characters(
    spark, tmp_path
):
    paths = ["a b/100%.txt", "dataset=%C3%A9+[1]/big.txt"]
    paths_df = spark.range(1).select(explode(lit(paths)).alias("path"))
    for n_lines in (10, 600, 300):
        lines_df = paths_df.selectExpr(
            "path", f"explode(sequence(0, {n_lines - 1})) AS line_no"
        )
        write_lines(
            lines_df.selectExpr(
                "*", "line_no DIV 50 AS part", "string(line_no) AS content"
            ),
            str(tmp_path),
        )
        actual_df = (
            read_lines(spark, str(tmp_path), paths)
            .orderBy("path", "line_no")
            .select("path", "content")
        )
        assert list(map(tuple, actual_df.collect())) == [
            (path, str(n)) for path in paths for n in range(n_lines)
        ]
