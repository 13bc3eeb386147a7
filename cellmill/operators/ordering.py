"""Running totals, ranks and medians within groups of any size.

A plain window processes each group in a single task. To avoid that, groups are split into buckets of
consecutive rows: the window runs per bucket, and the totals of preceding buckets are added as offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, spark_partition_id, when

from cellmill.workspace import materialize


def add_running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each name in `amounts`.

    Keys must be non-null, and `order` must be unique within each group. `bucket` must be
    non-decreasing along `order`; if omitted, buckets are assigned by range partitioning.
    """
    if bucket is None:
        frame = materialize(
            frame.repartitionByRange(*keys, *order).withColumn(
                "_bucket", spark_partition_id()
            )
        )
    else:
        frame = frame.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]

    group_window = Window.partitionBy(*keys)
    bucket_totals = frame.groupBy(*bucket_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *(
            (F.sum(name).over(group_window.orderBy("_bucket")) - col(name)).alias(
                f"_before_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )

    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        frame.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets, bucket_keys)
        .withColumns({name: col(name) + col(f"_before_{name}") for name in amounts})
        .drop("_bucket", *(f"_before_{name}" for name in amounts))
    )


def add_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as `<name>`, and the group size as `<name>_total`."""
    return add_running_totals(frame, keys, order, {name: lit(1)}, bucket)


def compute_exact_medians(
    frame: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute exact per-group medians, ignoring nulls. `columns` maps output names to input columns."""
    values = frame.select(
        *keys,
        *(col(column).cast("double").alias(name) for name, column in columns.items()),
    )
    frequencies = values.unpivot(list(keys), list(columns), "measure", "value").dropna(
        subset="value"
    )
    frequencies = frequencies.groupBy(*keys, "measure", "value").count()
    cumulative_counts = add_running_totals(
        frequencies, [*keys, "measure"], ["value"], {"up_to": col("count")}
    )
    middle_values = cumulative_counts.where(
        "2 * up_to >= up_to_total AND 2 * (up_to - count) <= up_to_total"
    )
    return middle_values.groupBy(*keys).agg(
        *(
            avg(when(col("measure") == name, col("value"))).alias(name)
            for name in columns
        )
    )


def top_rows(
    frame: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in the column named by `rank`.

    Spark limits each group to `n` rows per task before the shuffle, so large groups are safe.
    """
    ranked = frame.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank) <= n)
