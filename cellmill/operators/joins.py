"""Join helpers that broadcast a table only after checking its size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmill.functions.scalars import hash_bucket
from cellmill.workspace import materialize

# Maximum number of narrow rows or array elements to broadcast (about 100 MB).
BROADCAST_LIMIT = 1_000_000


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if it is small; otherwise return it unchanged for a shuffle join.

    `max_rows` is a known upper bound on the row count. If omitted, the rows are counted.
    """
    n_rows = df.count() if max_rows is None else max_rows
    return broadcast(df) if n_rows <= BROADCAST_LIMIT else df


def join_group_rows(
    cells: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    size_bound: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join cells to a table with a few, possibly wide, rows per group, such as a dataset or a cluster.

    `size_bound` is an upper bound on the rows and array elements in `groups`. If omitted, the table is
    materialized and counted first. Above the broadcast limit, the join is salted by `cell_id`, since a
    plain shuffle would send each group's cells to a single task.
    """
    if size_bound is None:
        groups = materialize(groups)
        size_bound = groups.count()
    if size_bound <= BROADCAST_LIMIT:
        return cells.join(broadcast(groups), list(join_keys), how)
    n_salts = cells.sparkSession.sparkContext.defaultParallelism
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_cells = cells.withColumn("_salt", hash_bucket(n_salts, "cell_id"))
    return salted_cells.join(
        replicated_groups.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_skewed(
    cells: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    max_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows with a `cell_id` to a lookup table of any size on skewed keys, such as hub nodes.

    `lookup` is broadcast if `max_rows`, an upper bound on its row count, is within the broadcast limit.
    Otherwise, the cells are salted by `cell_id` and each lookup row is replicated only for the salts
    that need it, which spreads hot keys across partitions.
    """
    if max_rows is not None and max_rows <= BROADCAST_LIMIT:
        return cells.join(broadcast(lookup), list(join_keys), how)
    n_salts = 4 * cells.sparkSession.sparkContext.defaultParallelism
    salted_cells = materialize(
        cells.withColumn("_lot", hash_bucket(n_salts, "cell_id"))
    )
    replicated_lookup = (
        salted_cells.select(*join_keys, "_lot").distinct().join(lookup, list(join_keys))
    )
    return salted_cells.join(replicated_lookup, [*join_keys, "_lot"], how).drop("_lot")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
