"""Bloom filter cascade: exact set membership in a few bits per member, for keys from a known universe.

Level 0 is a Bloom filter of the members. Level 1 holds the false positives of level 0 (non-members),
level 2 the false positives of level 1 (members), and so on until a level has no false positives (Larisch
et al., "CRLite"). A key is a member if it matches an odd number of levels before the first miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, pmod, xxhash64

from cellmill.llm.batches import batch_udf, to_list_array, sizes_to_offsets, get_sizes
from cellmill.workspace import materialize

MIN_CASCADE_BYTES = 2048
MAX_CASCADE_BYTES = 128 * 2**20

# One Bloom filter: (number of hash functions, bitmap as 64-bit words).
Level = tuple[int, np.ndarray]


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Results are undefined for keys outside the universe it was built on."""

    spark: SparkSession
    levels: list[Level]
    share: tuple[int, int] = (1, 0)
    """The hash partition covered, as (n_partitions, partition_id): keys with hash % n_partitions == partition_id."""

    @classmethod
    def in_parts(
        cls, universe_df: DataFrame, max_bytes: int, partition: tuple[int, int] = (1, 0)
    ) -> Iterator[BloomCascade]:
        """Lazily build one cascade per hash partition of the keys, splitting partitions until each fits `max_bytes`."""
        if max_bytes < MIN_CASCADE_BYTES:
            raise ValueError(
                f"A cascade needs room for at least {MIN_CASCADE_BYTES} bytes."
            )
        n_partitions, partition_id = partition
        if cascade := cls.build(
            universe_df.where(_is_in_partition(partition, col("key"))), max_bytes
        ):
            yield replace(cascade, share=partition)
        else:
            for child_id in (partition_id, partition_id + n_partitions):
                yield from cls.in_parts(
                    universe_df, max_bytes, (2 * n_partitions, child_id)
                )

    @classmethod
    def build(
        cls, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
    ) -> BloomCascade | None:
        """Build a cascade from distinct, non-null `key`s with a boolean `listed`. Return None if over `max_bytes`."""
        include_df, exclude_df = (
            universe_df.where(col("listed") == flag).select("key")
            for flag in (True, False)
        )
        n_include = include_df.count()
        n_exclude = exclude_df.count()
        levels: list[Level] = []
        while n_include:
            # Target about one false positive per 16 included keys, which keeps both the depth and the size small.
            n_hashes = math.ceil(math.log2(16 * max(1.0, n_exclude / n_include)))
            n_words = max(64, math.ceil(n_include * n_hashes / math.log(2) / 64))
            max_bytes -= 8 * n_words
            if max_bytes < 0:
                return None
            levels.append(
                (
                    n_hashes,
                    _build_level_bitmap(include_df, len(levels), n_hashes, n_words),
                )
            )
            include_df, exclude_df = (
                materialize(_filter_by_level(exclude_df, len(levels) - 1, levels[-1])),
                include_df,
            )
            n_include, n_exclude = include_df.count(), n_include
        return cls(universe_df.sparkSession, levels)

    def members(self, keys: Column) -> Column:
        """Filter an array of keys to the members within this cascade's hash partition, preserving order."""
        broadcast_levels = self.spark.sparkContext.broadcast(self.levels)

        def filter_members(key_lists: pa.ListArray) -> pa.ListArray:
            flat_keys = key_lists.flatten()
            is_member = np.zeros(len(flat_keys), bool)
            candidates = np.arange(len(flat_keys))
            for depth, level in enumerate(broadcast_levels.value):
                candidates = candidates[
                    _might_contain(flat_keys.take(candidates), depth, level)
                ]
                is_member[candidates] = depth % 2 == 0
            return to_list_array(
                sizes_to_offsets(is_member)[sizes_to_offsets(get_sizes(key_lists))],
                flat_keys.filter(is_member),
            )

        return batch_udf(filter_members, "array<string>", 2**17)(
            F.filter(keys, lambda key: _is_in_partition(self.share, key))
        )


def _is_in_partition(partition: tuple[int, int], key: Column) -> Column:
    return pmod(xxhash64(key), partition[0]) == partition[1]


def _compute_bit_positions(
    keys: pa.Array, depth: int, n_hashes: int, n_words: int
) -> np.ndarray:
    """Return (n_keys, n_hashes) bit positions. Each level has its own seed, so no two keys collide on all levels."""
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(key, depth)
            for key in keys.cast(pa.large_binary()).to_pylist()
        ]
    )
    start, step = np.frombuffer(digests, "<u8").reshape(-1, 2, 1).transpose(1, 0, 2)
    return (
        (start + step * np.arange(n_hashes, dtype=np.uint64)) % np.uint64(64 * n_words)
    ).astype(np.int64)


def _might_contain(keys: pa.Array, depth: int, level: Level) -> np.ndarray:
    n_hashes, bitmap = level
    positions = _compute_bit_positions(keys, depth, n_hashes, len(bitmap))
    return (bitmap[positions >> 6] >> (positions & 63) & 1).all(axis=1)


def _filter_by_level(keys_df: DataFrame, depth: int, level: Level) -> DataFrame:
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(level)
    return keys_df.where(
        batch_udf(
            lambda batch: pa.array(_might_contain(batch, depth, broadcast_level.value)),
            "boolean",
        )("key")
    )


def _build_level_bitmap(
    keys_df: DataFrame, depth: int, n_hashes: int, n_words: int
) -> np.ndarray:
    """Build a level's bitmap. Bits are aggregated on the executors, so the driver collects each word only once."""

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = _compute_bit_positions(
                batch["key"], depth, n_hashes, n_words
            ).ravel()
            yield pa.record_batch(
                {
                    "word": (positions >> 6).astype(np.int32),
                    "bits": 1 << (positions & 63),
                }
            )

    word_table = (
        keys_df.mapInArrow(emit_bit_masks, "word int, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap.put(*(column.to_numpy() for column in word_table.columns))
    return bitmap
