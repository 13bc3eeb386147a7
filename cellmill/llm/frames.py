"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from cellmill.workspace import materialize

MAX_DOC_ID = 2**63 - 1
MAX_HOT_KEYS = 10_000
BLOOM_FILTER_WORDS = 1_000_000


def private_name(purpose: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def document_key() -> tuple[Column, Column]:
    """Return a non-null composite key that identifies and orders documents: the id (nulls last) and a text hash.

    Rows with the same id and text are treated as the same document.
    """
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)), xxhash64("text")


def deduplicate_by_key(
    df: DataFrame, *keys: str, order: Column | None = None
) -> DataFrame:
    """Keep the first row for each key. Each task drops its duplicates before the shuffle, so hot keys are safe."""
    row_number_col = private_name("place")
    window = Window.partitionBy(*keys).orderBy(keys[0] if order is None else order)
    return (
        df.withColumn(row_number_col, row_number().over(window))
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def skew_aware_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    n_hot: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Add each row's lookup value, or null if unmatched, as `output_col`, using a left join that tolerates key skew.

    `lookup_df` is read twice. It has one row per `key`, with its `value` and `n_rows`, the key's row count in `df`.
    The `n_hot` most frequent keys are resolved by a broadcast join, and their rows are salted with the input
    partition id for the shuffle join that resolves the rest. No other key can have more than 1 / `n_hot` of the rows.
    """
    key_col, salt_col, hot_value_col, cold_value_col = map(
        private_name, ("key", "route", "hot", "cold")
    )
    hot_keys_df = (
        lookup_df.where(col("n_rows") > 1).orderBy(desc("n_rows"), "key").limit(n_hot)
    )
    hot_joined_df = df.withColumn(key_col, key).join(
        broadcast(
            hot_keys_df.select("key", struct("value")).toDF(key_col, hot_value_col)
        ),
        key_col,
        "left",
    )
    salt = when(col(hot_value_col).isNull(), F.hash(key_col)).otherwise(
        spark_partition_id()
    )
    return (
        hot_joined_df.withColumn(salt_col, salt)
        .join(
            lookup_df.select("key", F.hash("key"), "value").toDF(
                key_col, salt_col, cold_value_col
            ),
            [key_col, salt_col],
            "left",
        )
        .withColumn(output_col, coalesce(col(hot_value_col)["value"], cold_value_col))
        .drop(key_col, salt_col, hot_value_col, cold_value_col)
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for the `key` column of `keys_df`.

    Only a Bloom filter of `n_words` longs is broadcast. If more than half of its bits are set, it is not selective
    enough to justify scanning `df` once per output, so all rows are returned in the first DataFrame.
    """

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        return pmod(shiftright(hashed, 6), lit(n_words)), hashed.bitwiseAND(63).cast(
            "int"
        )

    word_index_col = private_name("number")
    bits_col = private_name("bits")
    word_index, bit_index = get_bit_position(col("key"))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter_df = materialize(
        keys_df.groupBy(word_index.alias(word_index_col)).agg(
            bit_or(mask).alias(bits_col)
        )
    )
    if (bloom_filter_df.agg(F.sum(bit_count(bits_col))).first()[0] or 0) > 32 * n_words:
        return df, df.where(lit(False))
    word_index, bit_index = get_bit_position(key)
    joined_df = df.join(
        broadcast(bloom_filter_df), word_index == col(word_index_col), "left"
    )
    is_set = bit_get(coalesce(bits_col, lit(0)), bit_index) == 1
    return joined_df.where(is_set).drop(word_index_col, bits_col), joined_df.where(
        ~is_set
    ).drop(word_index_col, bits_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` with `value` evaluated once per row, even if `body` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def safe_lower(text_col: str) -> Column:
    """Lowercase a text column, replacing any invalid UTF-8 bytes."""
    return lower(make_valid_utf8(text_col))
