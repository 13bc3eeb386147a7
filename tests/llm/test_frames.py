"""Test the shared DataFrame helpers, including their handling of skewed keys."""

import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from cellmill.llm.frames import skew_aware_lookup, split_by_bloom_filter
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import sort_rows, values


@pytest.mark.parametrize("n_hot", [0, 1, 100])
def test_lookup_matches_left_join(spark, n_hot):
    keys = ["a", "a", "a", "b", "b", "c", "missing", None]
    df = create_small_table(
        spark, [(key, "old") for key in keys], "key string, value string"
    )
    lookup_df = create_small_table(
        spark,
        [("a", 1, 3), ("b", None, 2), ("c", 3, 1)],
        "key string, value int, n_rows long",
    )
    result_df = skew_aware_lookup(df, col("key"), lookup_df, "value", n_hot)
    assert values(result_df) == sort_rows(
        (key, {"a": 1, "c": 3}.get(key)) for key in keys
    )


def test_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "24"})
    df = spark.range(0, 24_000, numPartitions=24).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )
    lookup_df = (
        df.groupBy("key")
        .agg(count("*").alias("n_rows"))
        .withColumn("value", col("key") + 1)
    )
    result_df = skew_aware_lookup(
        df, col("key"), lookup_df, "value", n_hot=5
    ).withColumn("task", spark_partition_id())
    partition_sizes = [
        n
        for _, n in result_df.groupBy("task")
        .agg(count_if(col("value") == col("key") + 1))
        .collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize(
    ("n_wanted", "n_words", "most_doubtful"),
    [(0, 100, 0), (100, 100, 170), (100, 1, 2001)],
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, n_wanted, n_words, most_doubtful
):
    keys = [None, *range(2000)]
    df = create_small_table(
        spark, [(key, "own") for key in keys], "id long, key string"
    )
    keys_df = create_small_table(
        spark, [(key,) for key in 2 * keys[:n_wanted]], "key long"
    )
    candidates, non_matches = map(
        values, split_by_bloom_filter(df, col("id"), keys_df, n_words)
    )
    assert sort_rows(candidates + non_matches) == values(df)
    assert {key for key, _ in candidates} >= set(keys[:n_wanted]) and len(
        candidates
    ) <= most_doubtful
