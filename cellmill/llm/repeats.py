"""Exact substring deduplication using suffix arrays.

A *window* is a substring of `min_length` bytes within a document. The corpus is partitioned so
that identical windows always land in the same shard, and each shard's suffix array then identifies
the first occurrence.

Windows are partitioned by their *anchor*, a shorter substring selected by content hashing.
Identical windows have identical anchors, so a window whose anchor occurs once in the corpus is unique
and can skip sorting. Hashes are only used for partitioning: a collision adds work but never changes the result.

A hot anchor (one with many occurrences) would cause data skew, so its windows are salted across multiple
shards. Each shard's suffix array marks its local duplicates. The first occurrences from all shards are then
repartitioned by progressively longer anchors, and finally by the full window, until they are co-located too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lag,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cellmill.llm.batches import (
    slice_by_size,
    flatten_text_bytes,
    splitmix64,
    sizes_to_offsets,
    ranges,
    get_sizes,
)
from cellmill.llm.frames import (
    MAX_HOT_KEYS,
    document_key,
    let,
    deduplicate_by_key,
    private_name,
)
from cellmill.llm.induced_sort import sort_suffixes
from cellmill.llm.spill import PagedArray, PriorityQueue, SpillStore
from cellmill.operators.joins import union_all
from cellmill.sources import filesystem
from cellmill.workspace import (
    materialize,
    get_shared_folder,
    short_lived,
    eager_shuffle_cleanup,
)

# A passage is a byte range of a document (`data`), identified by the document key and its start offset.
_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start"]
_ANCHOR_SCHEMA = (
    "doc long, variant long, start long, anchor long, first int, n_windows int"
)
_SPAN_SCHEMA = "doc long, variant long, start long, end long, data binary"

_PASSAGE_WINDOWS = 2**16
_HOT_SEGMENT_LENGTH_FACTOR = 8
_SLICE_BYTES = 2**16
_MIN_SEED_LENGTH = 8
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. These affect performance only, not the result.

    `shard_bytes` is the average amount of text sorted per task, and `memory_bytes` is how much a task's queues
    buffer before spilling to the shared folder. An anchor that occurs more than `max_occurrences` times is hot.
    """

    shard_bytes: int = 2 * 2**20
    memory_bytes: int = 64 * 2**20
    max_occurrences: int = 32


def remove_repeats(
    docs: DataFrame, min_length: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset within the document. Matches may overlap
    but never cross document boundaries. Adds `removed_spans`, the maximal removed byte ranges as
    (start, end), and `kept_bytes`, which is binary because a span boundary can split a multibyte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Ids must be integers; null ids sort last, and different texts with the same id are ordered by their hash.
    Empty input produces empty output. Existing `removed_spans` and `kept_bytes` columns are overwritten.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = materialize(
            _merge_spans(
                _find_repeated_spans(
                    _split_into_passages(docs, min_length), min_length, sharding
                )
            )
        )
    doc_col, variant_col, spans_col = (
        private_name(name) for name in ("doc", "variant", "spans")
    )
    keyed_docs = docs.withColumns(dict(zip((doc_col, variant_col), document_key())))
    removed_spans = coalesce(
        spans_col, array().cast("array<struct<start: long, end: long>>")
    )
    return (
        keyed_docs.join(
            spans.toDF(doc_col, variant_col, spans_col), [doc_col, variant_col], "left"
        )
        .withColumns(
            {
                "removed_spans": removed_spans,
                "kept_bytes": _remove_spans(_text_bytes(), removed_spans),
            }
        )
        .drop(doc_col, variant_col, spans_col)
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _split_into_passages(docs: DataFrame, length: int) -> DataFrame:
    """Split documents into bounded-size passages, overlapping so that each window is contained in exactly one."""

    def split_text(data: Column) -> Column:
        starts = sequence(lit(0), F.length(data) - length, lit(_PASSAGE_WINDOWS))
        size = _PASSAGE_WINDOWS + length - 1
        return transform(
            starts,
            lambda start: struct(start.cast("long"), substring(data, start + 1, size)),
        )

    eligible_docs = docs.where(octet_length("text") >= length)
    return eligible_docs.select(
        *document_key(), inline(let(_text_bytes(), split_text))
    ).toDF(*_POSITION_COLUMNS, "data")


def _find_repeated_spans(
    passages: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows. Every span comes from a suffix array search."""
    segment_dfs, repeated_span_dfs = [], []
    for anchor_length in sorted(
        {max(1, length * 11 // 20), max(1, length * 5 // 6), length}
    ):
        candidates = _candidates(
            passages, length, anchor_length, sharding.max_occurrences
        )
        segment_dfs.append(candidates.where(~col("is_hot")))
        hot_segments = candidates.where("is_hot")
        if not (n_shards := _choose_shard_count(hot_segments, sharding)):
            break
        # Range partitioning co-locates rows with the same `home` if they fit in a shard, and otherwise splits them by salt.
        salted = hot_segments.repartitionByRange(
            n_shards, "home", xxhash64(*_POSITION_COLUMNS)
        )
        spans = materialize(_search(salted, length, sharding, with_earliest=True))
        repeated_span_dfs.append(spans.where(col("data").isNull()))
        passages = spans.where(col("data").isNotNull()).select(
            *_POSITION_COLUMNS, "data"
        )
    else:
        segment_dfs.append(
            passages.withColumns({"size": F.length("data"), "home": F.hash("data")})
        )

    segments = union_all(segment_dfs)
    shards = segments.repartition(
        max(1, _choose_shard_count(segments, sharding)), "home"
    )
    return union_all(
        [_search(shards, length, sharding, with_earliest=False), *repeated_span_dfs]
    ).drop("data")


def _choose_shard_count(segments: DataFrame, sharding: ShardingConfig) -> int:
    """Return a shard count based on total segment size, with at least one shard per core, or 0 if there is no text."""
    n_bytes = segments.agg(F.sum("size")).first()[0] or 0
    n_cores = segments.sparkSession.sparkContext.defaultParallelism
    return n_bytes and max(n_cores, -(-n_bytes // sharding.shard_bytes))


def _search(
    shards: DataFrame, length: int, sharding: ShardingConfig, with_earliest: bool
) -> DataFrame:
    """Apply `_search_shard` to each partition."""
    spark = shards.sparkSession
    folder = filesystem.to_uri(spark, get_shared_folder(spark)).replace(
        "s3a://", "s3://"
    )
    search_fn = partial(
        _search_shard,
        length=length,
        folder=folder,
        memory_bytes=sharding.memory_bytes,
        with_earliest=with_earliest,
    )
    return (
        shards.sortWithinPartitions(*_POSITION_COLUMNS)
        .select(*_POSITION_COLUMNS, "data")
        .mapInArrow(search_fn, _SPAN_SCHEMA)
    )


def _find_recurring_anchor_runs(
    passages: DataFrame, length: int, anchor_length: int, max_occurrences: int
) -> DataFrame:
    """Return runs of windows whose anchor recurs, with the anchor's partition key (`home`) and `is_hot` flag.

    The most frequent anchors use a broadcast join to avoid skew in the shuffle join.
    """
    find_fn = partial(_find_anchors, length=length, anchor_length=anchor_length)
    with short_lived(
        passages.select(*_POSITION_COLUMNS, "data").mapInArrow(find_fn, _ANCHOR_SCHEMA)
    ) as anchors:
        anchor_stats = anchors.groupBy("anchor").agg(
            count("*").alias("n"), F.min(F.hash(*_POSITION_COLUMNS)).alias("home")
        )
        is_hot = col("n") > max_occurrences
        partition_key = when(is_hot, F.hash("anchor")).otherwise(col("home"))
        recurring = materialize(
            anchor_stats.where(col("n") > 1).withColumns(
                {"home": partition_key, "is_hot": is_hot}
            )
        )
        top_anchors = broadcast(
            recurring.where("is_hot").orderBy(desc("n"), "anchor").limit(MAX_HOT_KEYS)
        )
        remaining_runs = anchors.join(top_anchors, "anchor", "left_anti").join(
            recurring.hint("shuffle_hash"), "anchor"
        )
        return materialize(
            anchors.join(top_anchors, "anchor")
            .unionByName(remaining_runs)
            .drop("anchor", "n")
        )


def _candidates(
    passages: DataFrame, length: int, anchor_length: int, max_occurrences: int
) -> DataFrame:
    """Return the segments of `passages` whose anchors recur, each with its partition key (`home`).

    A non-hot anchor's partition key is the hash of one of the passages that contain it. Adjacent anchors in
    duplicated text usually share that key, so the text is shuffled as a single segment. Hot windows do not all
    need to be co-located, so they are grouped into segments of a few window lengths and assigned the minimum
    key in the segment. Once the anchor spans the full window, each hot window becomes its own segment.
    """
    window_spec = Window.partitionBy(*_POSITION_COLUMNS).orderBy("first")
    hot_segment_windows = (
        1 if anchor_length == length else _HOT_SEGMENT_LENGTH_FACTOR * length
    )
    group_key = when(
        col("is_hot"), floor(col("first") / hot_segment_windows)
    ).otherwise(col("home"))
    end = col("first") + col("n_windows")
    # Duplicate input rows produce duplicate runs, so each copy counts as a continuation of the previous one.
    is_continuation = (
        (lag(end).over(window_spec) >= col("first"))
        & (lag("is_hot").over(window_spec) == col("is_hot"))
        & (lag(group_key).over(window_spec) == group_key)
    )
    size = (F.max(end) - F.min("first") + length - 1).cast("int")
    segments = (
        _find_recurring_anchor_runs(passages, length, anchor_length, max_occurrences)
        .withColumn("opens", when(is_continuation, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(window_spec))
        .groupBy(*_POSITION_COLUMNS, "stretch", "is_hot")
        .agg(
            F.min("first").alias("first"),
            size.alias("size"),
            F.min("home").alias("home"),
        )
    )
    return materialize(
        segments.join(
            deduplicate_by_key(passages, *_POSITION_COLUMNS), _POSITION_COLUMNS
        ).select(
            *_DOCUMENT_KEY_COLUMNS,
            (col("start") + col("first")).alias("start"),
            substring("data", col("first") + 1, col("size")).alias("data"),
            "size",
            "home",
            "is_hot",
        )
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(get_sizes(batch["data"]), size):
            yield batch[row_slice]


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every `size`-byte substring by repeatedly doubling the hashed width."""
    hashes = byte_hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
    width = 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 2**64)) + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + byte_hashes[width:]
            width += 1
    return hashes


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each run of consecutive windows that select the same anchor.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the anchor offset is the offset of the window's
    short *seed* with the lowest hash (leftmost on ties), modulo the number of possible anchor offsets. For long
    anchors, the selection changes far less often between windows than if it were based on the anchors' own hashes.
    """
    n_anchor_offsets = length - anchor_length + 1
    min_seed_length = min(_MIN_SEED_LENGTH, anchor_length)
    seed_length = min_seed_length + (anchor_length - min_seed_length) % n_anchor_offsets
    n_seeds = length - seed_length + 1
    anchor_offsets = np.arange(n_seeds) % n_anchor_offsets
    for batch in _slice_batches(batches, _SLICE_BYTES):
        data, offsets = flatten_text_bytes(batch["data"])
        hashes = _substring_hashes(data, seed_length)
        minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, n_seeds - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        window_starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
        anchor_starts = window_starts + anchor_offsets.take(
            minimizers.astype(np.uint32).take(window_starts) - window_starts
        )
        run_starts = np.flatnonzero(
            np.append(True, anchor_starts[1:] != anchor_starts[:-1])
        )
        row_indices = np.searchsorted(offsets, window_starts[run_starts], "right") - 1
        anchor_starts = anchor_starts[run_starts]
        anchor_hashes = np.zeros(len(run_starts), np.uint64)
        for seed_offset in [
            *range(0, anchor_length - seed_length, seed_length),
            anchor_length - seed_length,
        ]:
            anchor_hashes = splitmix64(
                anchor_hashes + hashes.take(anchor_starts + seed_offset)
            )
        run_columns = {
            "anchor": anchor_hashes.view(np.int64),
            "first": (window_starts[run_starts] - offsets[row_indices]).astype(
                np.int32
            ),
            "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                np.int32
            ),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _POSITION_COLUMNS}
            | run_columns
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    length: int,
    folder: str,
    memory_bytes: int,
    with_earliest: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one shard. Passages must be in corpus order, so that lower positions are earlier.

    If `with_earliest` is set, also yield the spans of first occurrences. Only those spans have non-null `data`.
    """
    with SpillStore(folder, memory_bytes) as store:
        chunks = []

        def iter_text_chunks() -> Iterator[np.ndarray]:
            for batch in _slice_batches(batches, memory_bytes // 128):
                data, offsets = flatten_text_bytes(batch["data"])
                # Insert a separator byte so that similar passages cannot merge into one very long run of the same symbol.
                data = np.insert(data, offsets[1:], 0xFF)
                offsets = offsets + np.arange(len(offsets))
                metadata = np.stack(
                    [
                        *(batch[name].to_numpy() for name in _POSITION_COLUMNS),
                        offsets[:-1],
                        offsets[1:] - 1,
                    ]
                )
                chunks.append(
                    (
                        store.put(metadata),
                        len(data),
                        store.put(data) if with_earliest else None,
                    )
                )
                yield data

        suffixes = sort_suffixes(store, iter_text_chunks(), length)
        if not chunks:
            return
        window_start_mask = PagedArray(
            store,
            (
                _window_start_mask(metadata_ref.read(), length)
                for metadata_ref, *_ in chunks
            ),
            np.uint8,
        )
        repeat_queue = PriorityQueue(
            store, np.cumsum([0, *(size for _, size, _ in chunks)])
        )
        for positions in _find_later_occurrences(suffixes, window_start_mask, length):
            repeat_queue.push(positions[None])
        for (chunk_start, _), (metadata_ref, size, text_ref) in zip(
            repeat_queue.ranges(), chunks
        ):
            metadata, is_repeat = metadata_ref.read(), np.zeros(size, bool)
            for (positions,) in repeat_queue.pop(size):
                is_repeat[positions - chunk_start] = True
            yield _positions_to_spans(np.flatnonzero(is_repeat), metadata, length)
            if with_earliest:
                is_earliest = _window_start_mask(metadata, length) & ~is_repeat
                yield _positions_to_spans(
                    np.flatnonzero(is_earliest), metadata, length, text_ref.read()
                )


def _window_start_mask(metadata: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over concatenated passages marking the positions where a full window fits within its passage."""
    *_, passage_starts, passage_ends = metadata
    return np.arange(passage_ends[-1] + 1) + length <= np.repeat(
        passage_ends, passage_ends - passage_starts + 1
    )


def _find_later_occurrences(
    suffixes: Iterator[tuple[np.ndarray, np.ndarray]],
    window_start_mask: PagedArray,
    length: int,
) -> Iterator[np.ndarray]:
    """Yield all window positions except the earliest from each run of suffixes sharing a `length`-byte prefix."""
    carryover = np.empty(0, np.int64)
    for (positions, lcp), is_window_start in window_start_mask.joined(
        map(np.stack, suffixes), lambda block: block[0], 1
    ):
        suffix_run_ids = np.cumsum(lcp < length)
        valid_indices = np.flatnonzero(is_window_start.view(bool))
        positions = np.append(carryover, positions[valid_indices])
        run_ids = np.append(0 * carryover, suffix_run_ids[valid_indices])
        run_starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
        earliest = np.minimum.reduceat(positions, run_starts)
        yield positions[
            positions != np.repeat(earliest, np.diff(run_starts, append=len(run_ids)))
        ]
        carryover = earliest[run_ids[run_starts] == suffix_run_ids[-1]]


def _positions_to_spans(
    positions: np.ndarray,
    metadata: np.ndarray,
    length: int,
    text: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Convert sorted window positions in concatenated passages to document-relative spans.

    If the passages' `text` is provided, each span includes its bytes in `data`.
    """
    doc, variant, doc_offsets, passage_starts, _ = metadata
    row_indices = np.searchsorted(passage_starts, positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    row_indices = row_indices[run_starts]
    span_starts = (
        doc_offsets[row_indices] + positions[run_starts] - passage_starts[row_indices]
    )
    sizes = np.diff(run_starts, append=len(positions)) + length - 1
    data = pa.nulls(len(row_indices), pa.binary())
    if text is not None:
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(text[ranges(positions[run_starts], sizes)]),
        ]
        data = pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers).cast(
            pa.binary()
        )
    spans = {
        "doc": doc[row_indices],
        "variant": variant[row_indices],
        "start": span_starts,
        "end": span_starts + sizes,
        "data": data,
    }
    return pa.record_batch(spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given spans removed. The spans must be sorted and disjoint."""

    def extract_gaps(text_bytes: Column) -> Column:
        gap_starts = array_prepend(spans["end"], lit(0).cast("long")).cast("array<int>")
        gap_ends = array_append(spans["start"], F.length(text_bytes).cast("long")).cast(
            "array<int>"
        )
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(let(data, extract_gaps), "").cast("binary")
