"""Detect benchmark contamination in a corpus using word-level suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
suffix of every benchmark item. The search does not shuffle the corpus. Instead, the benchmark is broadcast
in blocks of bounded size, and each suffix array is reused for up to `BLOCKS_PER_PASS` blocks.
Shard size scales with the benchmark, so searching a shard costs about as much as sorting it. A benchmark
with more blocks requires additional passes over the corpus, from which only the matches are stored.

Words are runs of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    lit,
    nullif,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cellmill.llm.batches import (
    BATCH_BYTES,
    WordBatch,
    batch_udf,
    slice_by_size,
    to_list_array,
    offsets_to_parent_indices,
    ranges,
    get_sizes,
    sorted_unique,
    split_words,
    stable_argsort,
)
from cellmill.llm.frames import (
    MAX_DOC_ID,
    document_key,
    skew_aware_lookup,
    private_name,
)
from cellmill.operators.joins import union_all
from cellmill.workspace import materialize

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_PASS = 16
MAX_SHARD_BYTES = 32 * 2**20

_HIT_COLUMNS = ("hit_words", "item_ids")
_WORD_BYTE_PATTERN = rb"[0-9A-Za-z\x80-\xff]"
_LONGEST_MATCH_SCHEMA = (
    "item_id long, item_start long, n_words long, doc_id long, doc_start long"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag words covered by a match of `window` consecutive words of a benchmark item, or of an entire shorter item.

    `benchmark` has `item_id` and `text` columns. Adds `n_words`, `hit_words` (positions of the flagged words),
    `item_ids` (the matched items) and `contaminated` (true if at least one word is flagged and the flagged
    fraction is at least 1 / `one_in`).

    Null text has no words. Each row's result depends only on its text, so ids may be null or duplicated.
    An item with a null id still flags words but is not listed; duplicate item ids are listed once.
    Item ids are integers. Empty input produces empty output, and existing columns with the added names are replaced.
    """
    last_hits_col = private_name("found")
    prior_hits_col = private_name("earlier")
    *prior_searches, last_search = (
        _build_window_search(items, window)
        for items in _iter_benchmark_passes(benchmark, block_bytes)
    )
    marked_df = docs.withColumn(last_hits_col, last_search)
    hits = {name: col(last_hits_col)[name] for name in _HIT_COLUMNS}
    if prior_searches:
        marked_df = skew_aware_lookup(
            marked_df,
            sha2("text", 256),
            _aggregate_hits_by_digest(docs, prior_searches),
            prior_hits_col,
        )
        hits = {
            name: coalesce(
                sort_array(array_union(last_hits, col(prior_hits_col)[name])), last_hits
            )
            for name, last_hits in hits.items()
        }
    marked_df = marked_df.withColumns(
        {"n_words": col(last_hits_col)["n_words"], **hits}
    ).drop(last_hits_col, prior_hits_col)
    n_hits = size("hit_words").cast("long")
    return marked_df.withColumn(
        "contaminated", (n_hits > 0) & (n_hits * one_in >= col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags as contaminated and return the rest unchanged."""
    nested_df = docs.select("text", struct("*").alias("row"))
    return (
        mark_contamination(nested_df, benchmark, window, one_in)
        .where(~col("contaminated"))
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the length and first location of the longest exact corpus match starting at each word of each item.

    Columns: item_id, item_start, n_words, doc_id, doc_start. Positions are zero-based word offsets. Words absent
    from the corpus produce no row. Ties are broken by smallest `doc_id` (nulls last), then smallest `doc_start`.
    """
    texts_df = docs.select(document_key()[0].alias("doc_id"), "text")
    best_match = F.min(struct((-col("n_words")).alias("lack"), "doc_id", "doc_start"))
    doc_id = nullif(best_match["doc_id"], lit(MAX_DOC_ID))
    columns = {
        "n_words": -best_match["lack"],
        "doc_id": doc_id,
        "doc_start": best_match["doc_start"],
    }
    matches_df = union_all(
        texts_df.mapInArrow(
            partial(_find_longest_in_partition, items=items), _LONGEST_MATCH_SCHEMA
        )
        for items in _iter_benchmark_passes(benchmark, block_bytes)
    )
    return materialize(
        matches_df.groupBy("item_id", "item_start").agg(
            *(columns[name].alias(name) for name in columns)
        )
    )


class _BenchmarkPass(NamedTuple):
    """The benchmark items for one pass over the corpus, as (ids, words) broadcasts, and the shard size to use."""

    broadcasts: list[Broadcast]
    shard_bytes: int

    def blocks(self) -> list[tuple[pa.Array, WordBatch]]:
        return [
            (block.value[0], WordBatch(*block.value[1])) for block in self.broadcasts
        ]


def _iter_benchmark_passes(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkPass]:
    """Deduplicate the items, split them into blocks of up to roughly `block_bytes` of text, and yield each pass."""
    items_df = materialize(
        benchmark.select(col("item_id").cast("long"), "text").distinct()
    )
    n_bytes = (
        items_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    n_blocks = n_bytes // block_bytes + 1

    def broadcast_block(block_id: int) -> Broadcast:
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block.columns)
        return benchmark.sparkSession.sparkContext.broadcast(
            (ids, tuple(split_words(texts, _WORD_BYTE_PATTERN)))
        )

    for start in range(0, n_blocks, BLOCKS_PER_PASS):
        block_ids = range(n_blocks)[start : start + BLOCKS_PER_PASS]
        yield _BenchmarkPass(
            [broadcast_block(block_id) for block_id in block_ids],
            min(max(n_bytes, BATCH_BYTES), MAX_SHARD_BYTES),
        )


def _build_window_search(items: _BenchmarkPass, window: int) -> Column:
    result_schema = "n_words long, hit_words array<int>, item_ids array<long>"
    return batch_udf(
        partial(_find_matching_windows, items=items, window=window),
        result_schema,
        items.shard_bytes,
    )("text")


def _aggregate_hits_by_digest(docs: DataFrame, searches: list[Column]) -> DataFrame:
    """Merge the hits of several passes into a `skew_aware_lookup` table keyed by text SHA-256, omitting non-matches."""
    hits_df = union_all(
        materialize(
            docs.select(sha2("text", 256).alias("key"), search.alias("found"))
            .where(size("found.hit_words") > 0)
            .groupBy("key")
            .agg(first("found").alias("found"), count("*").alias("n_rows"))
        )
        for search in searches
    )
    merged_hits = (
        array_distinct(flatten(collect_list(f"found.{name}"))).alias(name)
        for name in _HIT_COLUMNS
    )
    return materialize(
        hits_df.groupBy("key").agg(
            struct(*merged_hits).alias("value"), F.max("n_rows").alias("n_rows")
        )
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Symbols must be non-negative, and the last one must be unique."""
    order = np.arange(len(symbols))
    rank = np.empty_like(order)
    tied = order.copy()
    suffixes = order.copy()
    keys = symbols
    prefix_length = 1
    while tied.size:
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = group_rank = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = group_rank[still_tied] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class _SuffixArrayShard:
    """A suffix array over a batch of texts, each terminated by a unique sentinel symbol.

    `heads` holds the prefix (first few words) of each sorted suffix, packed into an order-preserving integer.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts, _WORD_BYTE_PATTERN)
        self.vocabulary = words.distinct
        self.n_words = np.diff(words.offsets)
        self.offsets = words.offsets + np.arange(len(texts) + 1)
        self.symbols = np.insert(
            words.ids, words.offsets[1:], len(words.distinct) + np.arange(len(texts))
        )
        self.order = suffix_array(self.symbols)
        self.bits = (len(words.distinct) + len(texts) + 1).bit_length()
        self.head_words = min(63 // self.bits, 4)
        self.heads = self.packed(self.symbols)[self.order]

    def packed(self, symbols: np.ndarray) -> np.ndarray:
        """Return the packed prefix of the suffix at each position of `symbols`."""
        padded = np.append(symbols + 1, np.zeros(self.head_words, np.int64))
        prefixes = np.zeros(len(symbols), np.int64)
        for offset in range(self.head_words):
            prefixes <<= self.bits
            prefixes |= padded[offset : offset + len(symbols)]
        return prefixes

    def enclosing(self, prefixes: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return exclusive rank bounds of the suffixes starting with the first `prefix_lengths` words of `prefixes`."""
        order = np.argsort(prefixes)
        prefixes = prefixes[order]
        tail_mask = (1 << self.bits * (self.head_words - prefix_lengths[order])) - 1
        bounds = np.empty((2, len(prefixes)), np.int64)
        bounds[0, order] = np.searchsorted(self.heads, prefixes & ~tail_mask) - 1
        bounds[1, order] = np.searchsorted(self.heads, prefixes | tail_mask, "right")
        return bounds

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _SuffixSearch:
    """Searches a shard for the suffixes of a block of items, encoded with the shard's vocabulary.

    Each item ends in a -1 sentinel, so matches never cross item boundaries.
    """

    def __init__(self, shard: _SuffixArrayShard, items: WordBatch):
        self.shard = shard
        self.symbols = shard.symbols
        self.order = shard.order
        word_to_symbol = (
            pc.index_in(items.distinct, shard.vocabulary).fill_null(-1).to_numpy()
        )
        self.item_symbols = np.insert(word_to_symbol[items.ids], items.offsets[1:], -1)
        self.item_heads = shard.packed(self.item_symbols)
        self.item_of = offsets_to_parent_indices(items.offsets)
        self.suffixes = np.arange(len(items.ids)) + self.item_of

    def _common(
        self,
        suffixes: np.ndarray,
        ranks: np.ndarray,
        known_lcp: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each item suffix and the corpus suffix at `ranks`.

        The first `known_lcp` words are assumed to match.
        """
        lcp, starts = known_lcp.copy(), self.order[ranks]
        active = np.arange(len(lcp))
        while active.size:
            n_matched = lcp[active]
            is_equal = (
                self.item_symbols[suffixes[active] + n_matched]
                == self.symbols[starts[active] + n_matched]
            )
            active = active[is_equal & (n_matched < max_lengths[active])]
            lcp[active] += 1
        return lcp

    def _bisect(
        self, suffixes: np.ndarray, max_lengths: np.ndarray, after_equal: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item suffix's insertion rank and longest LCP with a neighbor, comparing up to `max_lengths` words.

        Searches the packed prefixes first, then compares word by word only among suffixes with an equal prefix.
        """
        prefix_lengths = np.minimum(max_lengths, self.shard.head_words)
        bounds = self.shard.enclosing(self.item_heads[suffixes], prefix_lengths)
        bound_lcps = np.zeros_like(bounds)
        for ranks, lcp in zip(bounds, bound_lcps):
            in_range = np.flatnonzero((ranks >= 0) & (ranks < len(self.order)))
            lcp[in_range] = self._common(
                suffixes[in_range],
                ranks[in_range],
                lcp[in_range],
                max_lengths[in_range],
            )
        active = np.arange(len(suffixes))
        while (active := active[bounds[1, active] - bounds[0, active] > 1]).size:
            middle = bounds[:, active].sum(axis=0) // 2
            known_lcp = np.maximum(
                bound_lcps[:, active].min(axis=0), prefix_lengths[active]
            )
            lcp = self._common(suffixes[active], middle, known_lcp, max_lengths[active])
            is_smaller = (
                self.item_symbols[suffixes[active] + lcp]
                < self.symbols[self.order[middle] + lcp]
            )
            side = np.where(
                lcp == max_lengths[active], not after_equal, is_smaller
            ).astype(int)
            bounds[side, active], bound_lcps[side, active] = middle, lcp
        return bounds[1], bound_lcps.max(axis=0)

    def longest(self) -> np.ndarray:
        """Return the length of each item suffix's longest exact match."""
        return self._bisect(
            self.suffixes, np.full(len(self.suffixes), len(self.item_symbols)), False
        )[1]

    def occurrences(
        self, suffix_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Locate the phrases formed by the first `lengths` words of the item suffixes at `suffix_indices`.

        Returns the phrase id of each suffix, followed by the phrase ids and positions of all occurrences.
        """
        start, stop = (
            self._bisect(self.suffixes[suffix_indices], lengths, after_equal)[0]
            for after_equal in (False, True)
        )
        _, unique_indices, phrase_ids = np.unique(
            lengths * len(self.order) + start, return_index=True, return_inverse=True
        )
        counts = (stop - start)[unique_indices]
        return (
            phrase_ids,
            np.repeat(np.arange(len(counts)), counts),
            self.order[ranges(start[unique_indices], counts)],
        )


def _match_block_windows(
    shard: _SuffixArrayShard, item_ids: pa.Array, words: WordBatch, window: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the shard positions covered by one block's windows and the (text, item) pairs that share a window."""
    search = _SuffixSearch(shard, words)
    min_lengths = np.minimum(np.diff(words.offsets), window)[search.item_of]
    matched = np.flatnonzero(search.longest() >= min_lengths)
    suffix_phrase_ids, hit_phrase_ids, positions = search.occurrences(
        matched, min_lengths[matched]
    )
    phrase_lengths = np.zeros(len(matched), np.int64)
    phrase_lengths[suffix_phrase_ids] = min_lengths[matched]

    phrase_texts = pa.table(
        {"phrase": hit_phrase_ids, "text": shard.text_at(positions)}
    ).group_by(["phrase", "text"], False)
    phrase_items = pa.table(
        {"phrase": suffix_phrase_ids, "item": item_ids.take(search.item_of[matched])}
    ).drop_null()
    pairs = phrase_texts.aggregate([]).join(
        phrase_items, "phrase", join_type="inner", use_threads=False
    )
    return sorted_unique(
        ranges(positions, phrase_lengths[hit_phrase_ids])
    ), pairs.group_by(["text", "item"], False).aggregate([])


def _find_matching_windows(
    texts: pa.Array, items: _BenchmarkPass, window: int
) -> pa.StructArray:
    shard = _SuffixArrayShard(texts)
    n_texts = len(texts)
    block_hits, block_pairs = zip(
        *(_match_block_windows(shard, *block, window) for block in items.blocks())
    )
    hits = sorted_unique(np.concatenate(block_hits))
    hit_words = (hits - shard.offsets[shard.text_at(hits)]).astype(np.int32)
    pairs = (
        pa.concat_tables(block_pairs)
        .group_by(["text", "item"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by([("text", "ascending"), ("item", "ascending")])
    columns = {
        "n_words": pa.array(shard.n_words),
        "hit_words": to_list_array(np.searchsorted(hits, shard.offsets), hit_words),
        "item_ids": to_list_array(
            np.searchsorted(pairs["text"].to_numpy(), np.arange(n_texts + 1)),
            pairs["item"].to_numpy(),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _update_best_matches(
    best: np.ndarray, shard: _SuffixArrayShard, doc_ids: np.ndarray, words: WordBatch
) -> None:
    """Update a block's `best` matches (rows: length, doc_id, doc_start) in place with the matches in `shard`."""
    search = _SuffixSearch(shard, words)
    lengths = search.longest()
    candidates = np.flatnonzero(lengths >= np.maximum(best[0], 1))
    suffix_phrase_ids, hit_phrase_ids, positions = search.occurrences(
        candidates, lengths[candidates]
    )
    text_indices = shard.text_at(positions)
    hit_doc_ids = doc_ids[text_indices]
    doc_starts = positions - shard.offsets[text_indices]
    first_hits = np.lexsort((doc_starts, hit_doc_ids, hit_phrase_ids))[
        np.searchsorted(hit_phrase_ids, suffix_phrase_ids)
    ]
    new = np.stack(
        [lengths[candidates], hit_doc_ids[first_hits], doc_starts[first_hits]]
    )
    old = best[:, candidates]
    is_better = (
        (new[0] > old[0]) | (new[1] < old[1]) | ((new[1] == old[1]) & (new[2] < old[2]))
    )
    best[:, candidates] = np.where(is_better, new, old)


def _find_longest_in_partition(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkPass
) -> Iterator[pa.RecordBatch]:
    """Yield each item suffix's best match across all shards of a partition."""
    blocks = [
        (item_ids, words, np.zeros((3, len(words.ids)), np.int64))
        for item_ids, words in items.blocks()
    ]
    for batch in batches:
        for row_slice in slice_by_size(get_sizes(batch["text"]), items.shard_bytes):
            shard = _SuffixArrayShard(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_numpy()
            for _, words, best in blocks:
                _update_best_matches(best, shard, doc_ids, words)
    column_names = ["item_id", "item_start", "n_words", "doc_id", "doc_start"]
    for item_ids, words, best in blocks:
        matched = np.flatnonzero(best[0])
        item_indices = offsets_to_parent_indices(words.offsets)[matched]
        yield pa.record_batch(
            [
                item_ids.take(item_indices),
                matched - words.offsets[item_indices],
                *best[:, matched],
            ],
            column_names,
        )
