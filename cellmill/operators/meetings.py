"""Cogroup queries with their target reference blocks, using salting to bound group size.

Each block's queries are hashed into salt buckets (the `lane` column), and the block is replicated to
each bucket. The bucket count is high enough to bound group size even for heavily skewed blocks, and
to keep all cores busy when there are few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count, expr, greatest, least, lit
from pyspark.sql.types import StructType

from cellmill.functions.scalars import hash_bucket
from cellmill.operators.joins import broadcast_if_small
from cellmill.workspace import choose_task_count

_MIN_LANE_ROWS = 128


class Meetings:
    """Salted cogroup that hashes each `block`'s queries by `salt_cols` into buckets of up to about `bucket_size` rows."""

    def __init__(
        self,
        queries: DataFrame,
        salt_cols: Sequence[str],
        n_blocks: int,
        bucket_size: int,
    ):
        spark = queries.sparkSession
        self._spread = math.ceil(
            spark.sparkContext.defaultParallelism / max(1, n_blocks)
        )
        self._n_tasks = choose_task_count(spark, n_blocks * self._spread)
        min_buckets = least(ceil(count("*") / _MIN_LANE_ROWS), lit(self._spread))
        n_buckets = (
            greatest(ceil(count("*") / bucket_size), min_buckets)
            .cast("int")
            .alias("n_lanes")
        )
        self._lanes = broadcast_if_small(
            queries.groupBy("block").agg(n_buckets), n_blocks
        )
        self.visitors = queries.join(self._lanes, "block").withColumn(
            "lane", hash_bucket(col("n_lanes"), *salt_cols)
        )

    def copies(self, blocks: DataFrame) -> DataFrame:
        """Replicate the rows of each queried `block` once per salt bucket (`lane`)."""
        return blocks.join(self._lanes, "block").withColumn(
            "lane", expr("explode(sequence(0, n_lanes - 1))")
        )

    def hold(
        self,
        references: DataFrame,
        compute_fn: Callable[[pa.Table, pa.Table], pa.Array],
        keep_cols: list[str],
        output_ddl: str,
    ) -> DataFrame:
        """Cogroup the queries with `references` by block and salt bucket, and apply `compute_fn` to each group.

        Returns the queries' `keep_cols` and a result column whose name and type are given by `output_ddl`.
        """
        output_col = output_ddl.split()[0]

        def group_by_bucket(df: DataFrame) -> GroupedData:
            task_df = df.withColumn(
                "task", col("block") * self._spread + col("lane")
            ).drop("n_lanes")
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
            return (
                task_df.toDF(*task_df.columns)
                .repartitionById(self._n_tasks, "task")
                .groupBy("task", "block", "lane")
            )

        def process_group(query_table: pa.Table, reference_table: pa.Table) -> pa.Table:
            return query_table.select(keep_cols).append_column(
                output_col, compute_fn(query_table, reference_table)
            )

        schema = StructType(
            [*self.visitors.select(*keep_cols).schema, *StructType.fromDDL(output_ddl)]
        )
        return (
            group_by_bucket(self.visitors)
            .cogroup(group_by_bucket(references))
            .applyInArrow(process_group, schema)
        )
