"""Select genes from feature lists and give them unique names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat_ws,
    expr,
    regexp_extract,
    row_number,
    sort_array,
    when,
)

GENE_EXPRESSION = "Gene Expression"
MITO_PREFIX = "MT-"

_SUFFIXED_NAME_PATTERN = r"(?s)\A(.*)-([1-9][0-9]{0,17})\z"


def make_gene_names_unique(
    features: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a `gene` column containing `symbol`, made unique within `partition_cols`.

    Duplicates get the suffixes -1, -2, ... in `order_col` order. A suffix is skipped if the result
    would collide with another feature's symbol, so X, X, X-1 become X, X-2, X-1.
    """
    used_suffixes = (
        features.where(col("symbol").rlike(_SUFFIXED_NAME_PATTERN))
        .select(
            *partition_cols,
            regexp_extract("symbol", _SUFFIXED_NAME_PATTERN, 1).alias("symbol"),
            regexp_extract("symbol", _SUFFIXED_NAME_PATTERN, 2)
            .try_cast("bigint")
            .alias("suffix"),
        )
        .groupBy(*partition_cols, "symbol")
        .agg(sort_array(collect_set("suffix")).alias("_taken"))
    )
    occurrence = (
        row_number()
        .over(Window.partitionBy(*partition_cols, "symbol").orderBy(order_col))
        .cast("bigint")
        - 1
    )
    suffix = expr(
        "coalesce(aggregate(_taken, _repeat, (free, taken) -> free + int(taken <= free)), _repeat)"
    )
    unique_name = when(col("_repeat") == 0, col("symbol")).otherwise(
        concat_ws("-", "symbol", suffix)
    )
    return (
        features.withColumn("_repeat", occurrence)
        .join(used_suffixes, [*partition_cols, "symbol"], "left")
        .withColumn("gene", unique_name)
        .drop("_repeat", "_taken")
    )


def select_named_genes(
    features: DataFrame, partition_col: str = "dataset"
) -> DataFrame:
    """Return the gene features, each with a name that is unique within its feature list.

    If a list marks any feature as gene expression, its peaks, antibodies and untyped features are
    dropped. Otherwise, all of its features are assumed to be genes.
    """
    is_gene = col("feature_type").eqNullSafe(GENE_EXPRESSION)
    flagged_features = features.withColumn(
        "_is_typed", bool_or(is_gene).over(Window.partitionBy(partition_col))
    )
    genes = flagged_features.where(is_gene | ~col("_is_typed"))
    return make_gene_names_unique(genes, [partition_col], "feature_idx").select(
        partition_col, "gene", "feature_idx", "feature_id"
    )


def catalog(genes: DataFrame) -> DataFrame:
    """Add an `is_mito` flag and a zero-based `gene_id`, assigned in name order within each dataset."""
    return genes.withColumns(
        {
            "is_mito": col("gene").startswith(MITO_PREFIX),
            "gene_id": row_number().over(Window.partitionBy("dataset").orderBy("gene"))
            - 1,
        }
    )
