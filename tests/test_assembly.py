"""Tests for partitioning count matrix entries."""

from cellmill.operators import counts


def test_entries_are_partitioned_by_row_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr(counts, "TASK_ENTRIES", 50_000, raising=False)
    entries_df = spark.range(2_000_000).selectExpr(
        "1L AS library_id",
        "id DIV 100 AS cell_idx",
        "id % 100 AS feature_idx",
        "1 AS umi_count",
    )
    partition_sizes = (
        counts._partition_by_cell(entries_df, ())
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 2_000_000
        and max(size for _, size in partition_sizes) < 100_000
    )
