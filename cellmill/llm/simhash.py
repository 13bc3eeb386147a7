"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

The bits are split into `max_distance + 2` blocks. Two fingerprints within Hamming distance `max_distance`
match exactly on at least two blocks, so a self-join on each pair of blocks finds them (Manku et al.,
"Detecting Near-Duplicates for Web Crawling"). Fingerprints are deduplicated first, so exact duplicates
add no join cost. Oversized buckets are split recursively on the bits where their members may still
differ. This finds every matching pair without a quadratic self-join on any large bucket.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    nullif,
    sequence,
    struct,
)

from cellmill.llm.batches import batch_udf
from cellmill.llm.components import connected_components
from cellmill.llm.frames import (
    MAX_DOC_ID,
    document_key,
    skew_aware_lookup,
    deduplicate_by_key,
    private_name,
    split_by_bloom_filter,
)
from cellmill.operators.joins import broadcast_if_small, create_small_table, union_all
from cellmill.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text with fewer than `shingle_words` words
    is treated as a single shingle. Null text and text with no words have fingerprint 0.
    """
    return batch_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 128,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in the connected component) for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Rows with a null id are
    grouped like any other; `component_id` is null only if every id in the group is null. Buckets with more than
    `max_bucket` fingerprints are split further, which does not change the result.
    Ids must be integers, other columns are ignored, and empty input produces empty output.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    components = materialize(
        _group_fingerprints(fingerprinted, max_distance, max_bucket)
    )
    min_doc_id = nullif(F.min("first.doc"), lit(MAX_DOC_ID)).alias("value")
    component_ids = materialize(
        components.groupBy(col("root").alias("key")).agg(
            min_doc_id, count("*").alias("n_rows")
        )
    )
    component_lookup = skew_aware_lookup(
        components, col("root"), component_ids, "value"
    ).select(col("fingerprint").alias("key"), "value", "n_rows")
    return skew_aware_lookup(
        fingerprinted.drop("key"),
        col("fingerprint"),
        materialize(component_lookup),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 128,
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_groups` group, choosing the smallest id (nulls last).

    A Bloom filter lets rows whose id is definitely not being dropped bypass the shuffle, so the shuffled
    text is mostly that of the duplicates.
    """
    key_cols = [private_name("doc"), private_name("variant")]
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    keys_to_keep = materialize(
        _group_fingerprints(fingerprinted, max_distance, max_bucket)
        .groupBy("root")
        .agg(F.min("first").alias("key"))
    )
    keys_to_drop = fingerprinted.select("key").exceptAll(keys_to_keep.select("key"))
    candidates, passthrough = split_by_bloom_filter(
        docs, document_key()[0], keys_to_drop.select(col("key.doc").alias("key"))
    )
    deduplicated = deduplicate_by_key(
        candidates.withColumns(dict(zip(key_cols, document_key()))), *key_cols
    )
    return passthrough.union(
        deduplicated.join(
            keys_to_keep.select("key.*").toDF(*key_cols), key_cols, "left_semi"
        ).drop(*key_cols)
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each pair (fingerprint, other) of distinct fingerprints within Hamming distance `max_distance` exactly once.

    Each hash table masks out its `free` bits and buckets fingerprints by the remaining bits. `passed` holds
    the masks of the preceding tables, so that a pair is only emitted by the first table it matches.
    """
    entries = fingerprints.select("fingerprint", lit(0).cast("long").alias("table"))
    tables, pair_dfs = {0: (2**64 - 1, [])}, []
    bucket_cols = ["table", "agreed"]
    n_splits = math.comb(max_distance + 2, 2)
    while tables:
        splits = {
            parent_id * n_splits + i: split
            for parent_id, table in tables.items()
            for i, split in enumerate(_split_free_bits(*table, max_distance))
        }
        mask_rows = [
            (
                table_id,
                _to_signed_int64(free_mask),
                list(map(_to_signed_int64, prior_masks)),
            )
            for table_id, (free_mask, prior_masks) in splits.items()
        ]
        table_masks = create_small_table(
            entries.sparkSession, mask_rows, "table long, free long, passed array<long>"
        )
        table_masks = broadcast_if_small(table_masks, len(mask_rows))
        first_split_id = col("table") * n_splits
        entries = (
            entries.select(
                "fingerprint",
                explode(sequence(first_split_id, first_split_id + n_splits - 1)).alias(
                    "table"
                ),
            )
            .join(table_masks, "table")
            .select(
                "fingerprint",
                "table",
                col("fingerprint").bitwiseAND(bitwise_not("free")).alias("agreed"),
            )
        )
        # Splitting leaves up to `max_distance` bits free, so small buckets must be accepted regardless of `max_bucket`.
        is_oversized = col("count") > max(max_bucket, 2 ** (max_distance + 1))
        candidate_buckets = materialize(
            entries.groupBy(*bucket_cols).count().where(col("count") > 1)
        )
        entries = materialize(
            entries.join(broadcast_if_small(candidate_buckets), bucket_cols)
        )
        pair_dfs.append(
            _find_pairs_in_buckets(
                entries.where(~is_oversized), table_masks, max_distance
            )
        )
        entries = entries.where(is_oversized)
        tables_to_split = (
            candidate_buckets.where(is_oversized).select("table").distinct().collect()
        )
        tables = {row.table: splits[row.table] for row in tables_to_split}
    return union_all(pair_dfs)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        n_shingles = len(words) - shingle_size + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            shifted_words = (
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(shingle_size)
            )
            hashes = np.fromiter(
                map(
                    xxhash.xxh64_intdigest,
                    map(b" ".join, zip(*shifted_words)),
                    repeat(_SEED),
                ),
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(bits).view("<i8"))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _split_free_bits(
    free_mask: int, prior_masks: list[int], max_distance: int
) -> list[tuple[int, list[int]]]:
    """Assign the free bits to blocks round-robin and return one table per combination of `max_distance` free blocks."""
    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    n_blocks = max_distance + 2
    masks = list(
        map(
            sum,
            combinations(
                [sum(bits[block::n_blocks]) for block in range(n_blocks)], max_distance
            ),
        )
    )
    return [(mask, prior_masks + masks[:i]) for i, mask in enumerate(masks)]


def _find_pairs_in_buckets(
    entries: DataFrame, table_masks: DataFrame, max_distance: int
) -> DataFrame:
    right_entries = entries.select("table", "agreed", col("fingerprint").alias("other"))
    differing_bits = col("fingerprint").bitwiseXOR(col("other"))
    conditions = [
        col("fingerprint") > col("other"),
        bit_count(differing_bits) <= max_distance,
        forall(
            "passed",
            lambda free_mask: differing_bits.bitwiseAND(bitwise_not(free_mask)) != 0,
        ),
    ]
    pairs = entries.join(table_masks, "table").join(right_entries, ["table", "agreed"])
    return reduce(DataFrame.where, conditions, pairs).select("fingerprint", "other")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the id, document `key` and fingerprint of each row."""
    doc, variant = document_key()
    key = struct(doc.alias("doc"), variant.alias("variant")).alias("key")
    return materialize(
        docs.select(
            "doc_id", key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )


def _group_fingerprints(
    fingerprinted: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum document key (`first`), `n_rows` and component `root` fingerprint."""
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "Blocks of a 64-bit fingerprint are selective only for distances from 0 to 8."
        )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance, max_bucket)
    ).toDF("fingerprint", "root")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
