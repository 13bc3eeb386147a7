"""Exact k-nearest-neighbor search for high-dimensional data, where region pruning eliminates almost nothing.

Both sides are hash-partitioned once into *packs*: compressed rows that hold a bounded number of vectors. Spark cross
joins the checkpointed packs without a shuffle, so disk usage stays proportional to the input. Each task keeps one
query pack and its current top-k neighbors in memory while streaming a bounded number of reference packs.

Every pack is a uniform sample of its side, so the first one already gives each query a tight search radius. Within a
pack, similar vectors are grouped into *tiles*, so distance bounds can prune pairs without computing exact distances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellmill.functions.arrays import (
    stable_argsort,
    positions_within_runs,
    find_run_starts,
)
from cellmill.functions.scalars import hash_bucket
from cellmill.functions.vectors import divided, to_list_array, to_matrix
from cellmill.operators import postings, regions
from cellmill.workspace import checkpoint, materialize, single_row_batches

# Number of stored values per pack (at most 24 MB), and number of reference packs processed per task.
PACK_VALUES = 2_000_000
PACKS_PER_TASK = 128

NEIGHBOR_FIELDS = ["distance", "neighbor_id", "neighbor_type"]
NEIGHBORS_SCHEMA = "neighbors array<struct<distance: double, neighbor_id: bigint, neighbor_type: string>>"

_TILE_ROWS = 2048
_SAMPLE_PER_TILE = 256
_MIN_PACK_ROWS = 128
_SPARSE_QUERY_BATCH_SIZE = 256


def _tiles(vectors: pa.Array) -> list[np.ndarray]:
    """Return the row indices of each tile. Dense vectors are clustered; sparse vectors are binned by ascending norm."""
    n_tiles = math.ceil(len(vectors) / _TILE_ROWS)
    if pa.types.is_struct(vectors.type):
        return np.array_split(
            postings.SparseEntries.of(vectors).squared_norms().argsort(), n_tiles
        )
    points = to_matrix(vectors)
    sample = points[
        np.random.default_rng(0).permutation(len(points))[: _SAMPLE_PER_TILE * n_tiles]
    ]
    tile_ids = regions.find_nearest_pivots(
        regions.choose_pivots(sample, n_tiles), points
    )
    order = stable_argsort(tile_ids)
    return np.split(order, find_run_starts(tile_ids[order])[1:])


def _pack(divisors: np.ndarray | None, rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("_pack").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        for tile_indices in _tiles(divided(divisors, rows["vector"].chunk(0))):
            stream.write_table(rows.take(tile_indices))
    return pa.table({"tiles": [memoryview(sink.getvalue())]})


def _unpack(
    divisors: np.ndarray | None, pack: bytes | pa.Buffer
) -> Iterator[pa.RecordBatch]:
    for batch in pa.ipc.open_stream(pack):
        yield batch.drop_columns("vector").append_column(
            "vector", divided(divisors, batch["vector"])
        )


def _packed(
    rows: DataFrame, keys: list[str], n_packs: int, divisors: np.ndarray | None
) -> DataFrame:
    """Serialize the rows into checkpointed packs, one per partition."""
    bucketed = rows.withColumn("_pack", hash_bucket(n_packs, *keys)).repartitionById(
        n_packs, "_pack"
    )
    return checkpoint(
        bucketed.groupBy("_pack").applyInArrow(
            lambda group: _pack(divisors, group), "tiles binary"
        )
    )


class _QueryTile:
    """A tile of queries and their top-`k` candidates. `reach` holds each query's current search radius."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.rows = rows
        self.k = k
        self.reach = np.full(len(rows), np.inf)
        self._found = [
            (np.empty(0, int), np.empty(0), np.empty(0, int), np.empty(0, np.int32))
        ]
        self._n_new = 0

    def add(
        self,
        rows: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        self._found.append((rows, distances, ids, labels))
        self._n_new += len(rows)
        if 3 * self._n_new >= self.k * len(self.reach):
            self._narrow()

    def _narrow(self) -> None:
        rows, distances, *_ = columns = list(map(np.concatenate, zip(*self._found)))
        # Round distances up to float32 so that the query index and distance fit in a single 64-bit sort key.
        with np.errstate(over="ignore"):
            keys = np.sort(
                rows << 32
                | np.nextafter(distances.astype(np.float32), np.float32(np.inf)).view(
                    np.uint32
                )
            )
        kth_keys = keys[positions_within_runs(keys >> 32) == self.k - 1]
        self.reach[kth_keys >> 32] = kth_keys.astype(np.uint32).view(np.float32)
        in_radius = np.flatnonzero(distances <= self.reach[rows])
        self._found, self._n_new = [tuple(column[in_radius] for column in columns)], 0
        if len(in_radius) > 2 * self.k * len(self.reach):
            self._found = [self._best()]

    def _best(self) -> tuple[np.ndarray, ...]:
        rows, distances, ids, _ = columns = list(map(np.concatenate, zip(*self._found)))
        order = np.lexsort((ids, distances, rows))
        top_k = order[positions_within_runs(rows[order]) < self.k]
        return tuple(column[top_k] for column in columns)

    def answered(self, label_names: pa.Array) -> pa.RecordBatch:
        """Return the query rows with the `vector` column replaced by `neighbors`."""
        self._narrow()
        rows, distances, ids, labels = self._best()
        structs = pa.StructArray.from_arrays(
            [distances, ids, label_names.take(labels)], NEIGHBOR_FIELDS
        )
        neighbors = to_list_array(structs, np.bincount(rows, minlength=len(self.reach)))
        return self.rows.drop_columns("vector").append_column("neighbors", neighbors)


# Both searches yield (query tile, reference tile index, query indices, reference indices, distances), then resume
# with the updated search radii.
def _search_dense(queries: list[_QueryTile], tiles: list[pa.Array]) -> Iterator[tuple]:
    blocks = [regions.ReferenceBlock(to_matrix(vectors)) for vectors in tiles]
    centers = np.array([block.references.mean(axis=0) for block in blocks])
    for query_tile in queries:
        points = to_matrix(query_tile.rows["vector"])
        directions = centers - points.mean(axis=0)
        for tile_idx in np.linalg.norm(directions, axis=1).argsort():
            for matches in blocks[tile_idx].near_along(
                directions[tile_idx], points, query_tile.k, query_tile.reach
            ):
                yield query_tile, tile_idx, *matches


def _search_sparse(queries: list[_QueryTile], tiles: list[pa.Array]) -> Iterator[tuple]:
    for tile_idx, vectors in enumerate(tiles):
        index = postings.PostingIndex(postings.SparseEntries.of(vectors))
        for query_tile in queries:
            for start in range(0, len(query_tile.rows), _SPARSE_QUERY_BATCH_SIZE):
                chunk = slice(start, start + _SPARSE_QUERY_BATCH_SIZE)
                query_entries = postings.SparseEntries.of(
                    query_tile.rows["vector"][chunk]
                )
                rows, *matches = index.closest(
                    query_entries, query_tile.k, query_tile.reach[chunk]
                )
                yield query_tile, tile_idx, start + rows, *matches


def _search_pairs(
    batches: Iterator[pa.RecordBatch], k: int, divisors: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Find each query's `k` nearest neighbors across all reference packs joined to its pack in this task."""
    tiles_by_pack, label_names = {}, []
    for batch in batches:
        for references, queries, pack_id in zip(
            batch["references"], batch["queries"], batch["number"].to_pylist()
        ):
            if pack_id not in tiles_by_pack:
                tiles_by_pack[pack_id] = [
                    _QueryTile(rows, k) for rows in _unpack(divisors, queries.as_py())
                ]
            vectors, ids, labels = [], [], []
            for rows in _unpack(divisors, references.as_buffer()):
                encoded = rows["neighbor_type"].dictionary_encode(
                    null_encoding="encode"
                )
                vectors.append(rows["vector"])
                ids.append(rows["neighbor_id"].to_numpy())
                labels.append(encoded.indices.to_numpy() + sum(map(len, label_names)))
                label_names.append(encoded.dictionary)
            search = (
                _search_sparse if pa.types.is_struct(vectors[0].type) else _search_dense
            )
            for query_tile, tile_idx, rows, columns, distances in search(
                tiles_by_pack[pack_id], vectors
            ):
                query_tile.add(
                    rows, distances, ids[tile_idx][columns], labels[tile_idx][columns]
                )
    for query_tiles in tiles_by_pack.values():
        names = pa.concat_arrays(label_names)
        yield from (query_tile.answered(names) for query_tile in query_tiles)


@dataclass(frozen=True)
class PackedReferences:
    """One group's reference packs, split into `n_parts` partitions that are searched by separate tasks."""

    packs: DataFrame
    n_parts: int
    divisors: np.ndarray | None = None
    """Per-component divisors applied to sparse query and reference vectors when a pack is deserialized."""

    @classmethod
    def of(
        cls, references: DataFrame, n_values: float, divisors: np.ndarray | None = None
    ) -> PackedReferences:
        """Pack rows of `neighbor_id`, `neighbor_type` and `vector` that hold `n_values` stored values in total."""
        n_packs = math.ceil(n_values / PACK_VALUES)
        packs = _packed(
            references.select("neighbor_id", "neighbor_type", "vector"),
            ["neighbor_id"],
            n_packs,
            divisors,
        )
        n_parts = math.ceil(n_packs / PACKS_PER_TASK)
        return cls(packs.toDF("references").coalesce(n_parts), n_parts, divisors)

    def search(
        self, queries: DataFrame, k: int, n_rows: int, n_values: int
    ) -> DataFrame:
        """Return one row per query and reference partition, replacing `vector` with its `k` nearest `neighbors`."""
        passthrough = queries.drop("vector")
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_packs = math.ceil(n_values / PACK_VALUES)
        n_packs = max(
            n_packs,
            min(n_cores * math.ceil(n_packs / n_cores), n_rows // _MIN_PACK_ROWS),
        )
        packs = _packed(queries, passthrough.columns, n_packs, self.divisors)
        query_packs = packs.selectExpr(
            "tiles AS queries", "monotonically_increasing_id() AS number"
        )
        pairs = self.packs.crossJoin(query_packs.hint("shuffle_replicate_nl"))
        schema = StructType(
            [*passthrough.schema, *StructType.fromDDL(NEIGHBORS_SCHEMA)]
        )
        # Materializing the results also avoids a second Python worker per core for the downstream step.
        with single_row_batches(pairs.sparkSession):
            return materialize(
                pairs.mapInArrow(
                    partial(_search_pairs, k=k, divisors=self.divisors), schema
                )
            )
