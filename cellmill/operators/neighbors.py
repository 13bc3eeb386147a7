"""Nearest-neighbor joins by Euclidean distance, exact or approximate.

The references are cut into blocks of bounded size that cover compact regions. Queries are sent to the
blocks that matter to them, and the best of what they find is merged. Neither side is broadcast or
collected, and no table of pairs is formed. The regions' pivots are trained on the executors.

The exact search first visits one nearby region, which bounds the distance of the kth neighbor, and then the
regions that this bound cannot rule out; those that share a block get one copy of the query between them.
The approximate search visits only as many of the nearest regions, and of the nearest patches within them,
as a trial on a few queries shows to be enough; it does so at every size.

Where dense vectors would have to visit many blocks, both sides travel as short `codes`, and only the
references that these cannot rule out are fetched and measured. Sparse vectors are never expanded: they are
placed by their outlines and searched by gene `postings`. They have to travel whole, so an exact search takes
them to a few blocks at a time and frees those copies before it goes on.

In many dimensions hardly a region is out of an exact search's reach. Large groups of such vectors are therefore
not cut into regions, but searched in `packs`, for which every vector is shuffled just once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    percentile,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from cellmill.functions.arrays import order_of
from cellmill.functions.scalars import hash_bucket, per_group, uniform
from cellmill.functions.vectors import (
    CHUNK_ROWS,
    divided,
    is_dense,
    stored_size,
    to_lists,
    to_matrix,
    vector_size,
)
from cellmill.operators import codes, packs, postings, regions
from cellmill.operators.blocks import fit_in_blocks
from cellmill.operators.fitted import apply_models
from cellmill.operators.joins import broadcast_if_small, union_all
from cellmill.operators.meetings import Meetings
from cellmill.operators.ordering import top_rows
from cellmill.operators.packs import NEIGHBOR_FIELDS, NEIGHBORS, PackedReferences
from cellmill.workspace import (
    concurrently,
    materialize,
    short_lived_shuffles,
    successive_tables,
    task_count,
)

# Larger blocks mean fewer copies of each query; smaller ones let the approximate search skip more.
EXACT_BLOCK_ROWS = 131_072
APPROXIMATE_BLOCK_ROWS = 16_384
# The vectors in a patch: few, if patches may be skipped.
EXACT_PATCH_ROWS = 4096
APPROXIMATE_PATCH_ROWS = 64
# Stored values in one block (at most 200 MB), dense numbers in the tile of it that is searched at a time
# (64 MB), and numbers in the pivots of all groups, which are broadcast (64 MB). Once the pivots reach that
# size, more references mean more blocks and patches in each region.
BLOCK_VALUES = 16_000_000
TILE_VALUES = 8_000_000
PIVOT_VALUES = 8_000_000

_REGIONS_PER_BLOCK = 4
_SAMPLE_PER_PIVOT, _MIN_PIVOTS = 64, 8
_TRIAL_QUERIES = 500
_MAX_LANE_ROWS = 65_536
_QUERIES_AT_ONCE = 128
_BLOCKS_PER_WAVE = 2
_FIRST_PROBES = 2
_ALL_PATCHES = 2**62

Divisors = Mapping[str, np.ndarray]
"""Per group, what each component of its sparse vectors is divided by before distances are taken."""


class Effort(NamedTuple):
    """How far an approximate search goes. In its nth nearest region, a query searches `n_patches` / n patches."""

    n_regions: int
    n_patches: int


def _coordinates(rows: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """What places vectors in regions. These points are never farther apart than the vectors, so all bounds hold."""
    return to_matrix if is_dense(rows) else postings.outlines


def _divided(rows: DataFrame, by: str, divisors: Divisors | None) -> DataFrame:
    if not divisors:
        return rows
    output = "vector struct<size: int, indices: array<int>, values: array<double>>"
    return apply_models(
        rows, by, divisors, divided, output, expand=lambda vectors: vectors
    )


def _tiles(
    region_bits: np.ndarray, order: np.ndarray, tile_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """The bit of each region in a block, with its row numbers, cut along `order` into pieces of `tile_rows`."""
    for bit in np.unique(region_bits):
        members = order[region_bits[order] == bit]
        for first in range(0, len(members), tile_rows):
            yield bit, np.sort(members[first : first + tile_rows])


def _search_block(queries: pa.Table, references: pa.Table, k: int) -> pa.Array:
    """The neighbors that each query of one meeting has in the regions of the block that it asks for.

    The block is searched a tile at a time, and each tile narrows the reach in the next. Sparse tiles are
    bands of rising length: among many genes most cells share few, so the short ones tend to be nearest.
    """
    references = references.sort_by("neighbor_id")
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    distances = np.empty(0)
    if queries.num_rows:
        reach = queries["reach"].to_numpy().copy()
        wanted = queries["region_bits"].to_numpy()
        visiting, stored = (
            side["vector"].combine_chunks() for side in (queries, references)
        )
        if pa.types.is_struct(stored.type):
            unpack = postings.Entries.of
            prepare = postings.PostingIndex
            width = postings.MAX_FREQUENT
            order = unpack(stored).squared_norms().argsort(kind="stable")
        else:
            unpack = to_matrix
            prepare = regions.Block
            width = max(1, len(visiting[0]))
            order = np.arange(len(stored))
        for bit, members in _tiles(
            references["region_bit"].to_numpy(), order, 1 + TILE_VALUES // width
        ):
            tile = prepare(unpack(stored.take(members)))
            visitors = np.flatnonzero(wanted & bit)
            found = [(rows, columns, distances)]
            for start in range(0, len(visitors), _QUERIES_AT_ONCE):
                chunk = visitors[start : start + _QUERIES_AT_ONCE]
                in_chunk, in_tile, measured = tile.closest(
                    unpack(visiting.take(chunk)), k, reach[chunk]
                )
                found.append((chunk[in_chunk], members[in_tile], measured))
            rows, columns, distances = regions.k_best(
                *map(np.concatenate, zip(*found)), k
            )
            is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
            reach[rows[is_kth]] = np.minimum(reach[rows[is_kth]], distances[is_kth])
    return _listed(rows, columns, distances, references, queries.num_rows)


def _rank_candidates(queries: pa.Table, references: pa.Table, k: int) -> pa.Array:
    """The k nearest of each query's `candidates`, whose vectors are among the references."""
    ids = references["neighbor_id"].to_numpy()
    candidates = queries["candidates"].combine_chunks()
    rows = np.repeat(np.arange(len(candidates)), candidates.value_lengths().to_numpy())
    by_id = ids.argsort(kind="stable")
    places = np.searchsorted(ids[by_id], candidates.flatten().to_numpy())

    # The vectors are by far the largest part, so they are measured a slice at a time where they lie.
    points = to_matrix(queries["vector"])
    distances = np.empty(len(rows))
    order = order_of(by_id[places])
    columns = by_id[places[order]]
    for first in range(0, len(ids), CHUNK_ROWS):
        part = slice(*np.searchsorted(columns, [first, first + CHUNK_ROWS]))
        stored = to_matrix(references["vector"].slice(first, CHUNK_ROWS))
        distances[order[part]] = regions.pair_distances(
            points, rows[order[part]], stored, columns[part] - first
        )
    rows, places, distances = regions.k_best(rows, places, distances, k)
    return _listed(rows, by_id[places], distances, references, queries.num_rows)


def _listed(
    rows: np.ndarray,
    columns: np.ndarray,
    distances: np.ndarray,
    references: pa.Table,
    n: int,
) -> pa.Array:
    ids, labels = (
        references[name].combine_chunks().take(columns)
        for name in ("neighbor_id", "neighbor_type")
    )
    neighbors = pa.StructArray.from_arrays(
        [pa.array(distances), ids, labels], NEIGHBOR_FIELDS
    )
    return to_lists(neighbors, np.bincount(rows, minlength=n))


def _without_surplus_copies(references: DataFrame, by: str, k: int) -> DataFrame:
    """Of identical vectors only the `k` lowest ids can ever be neighbors, however many copies there are.

    Hashes tell which vectors may have more copies than that, and only those are shuffled and compared.
    """
    hashed = materialize(references.withColumn("hash", xxhash64(by, "vector")))
    crowded = hashed.groupBy("hash").count().where(col("count") > k)
    if not (n_crowded := crowded.count()):
        return hashed.drop("hash")
    crowded = broadcast_if_small(crowded, n_crowded)
    copies, others = (
        hashed.join(crowded, "hash", how) for how in ("left_semi", "left_anti")
    )
    firsts = top_rows(copies, ["hash", by, "vector"], ["neighbor_id"], k, "copy").drop(
        "copy"
    )
    return materialize(others.unionByName(firsts).drop("hash"))


def _choose_pivots(
    references: DataFrame,
    by: str,
    shapes: Mapping[str, tuple[int, int]],
    n_regions: Mapping[str, int],
) -> dict[str, np.ndarray]:
    """Pivots for each group, from a repeatable sample that grows with their number and stays on the executors."""
    fits = {}
    shares = {}
    n_blocks = {}
    points_of = _coordinates(references)
    for group, (n, width) in shapes.items():
        n_pivots = min(
            n_regions[group], _MIN_PIVOTS + PIVOT_VALUES // (len(shapes) * width)
        )
        n_sampled = min(n, n_pivots * _SAMPLE_PER_PIVOT)
        fits[group], shares[group] = (
            partial(regions.train_pivots, n_pivots, n_sampled),
            n_sampled / n,
        )
        n_blocks[group] = math.ceil(
            n_sampled / min(APPROXIMATE_BLOCK_ROWS, 1 + BLOCK_VALUES // width)
        )

    def to_block(_: str, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_by("draw")
        return points_of(rows["vector"]), rows["draw"].to_numpy()

    sample = references.where(uniform("neighbor_id") < per_group(by, shares))
    drawn = sample.selectExpr(f"{by} AS key", "xxhash64(neighbor_id) AS draw", "vector")
    return fit_in_blocks(drawn, n_blocks, to_block, fits)


def _cut_into_blocks(
    references: DataFrame,
    by: str,
    pivots: Mapping[str, np.ndarray],
    block_rows: Mapping[str, int],
    shared: bool,
) -> tuple[DataFrame, dict[str, regions.Layout]]:
    """Give every reference a `block`, numbered across all groups, and its `region_bit`, and describe the regions.

    Unless blocks are `shared`, each region has blocks of its own.
    """
    place = "place struct<region: int, distance: double>"
    n_pivots = max(map(len, pivots.values()))
    expand = _coordinates(references)
    located = apply_models(
        references,
        by,
        pivots,
        regions.locate,
        place,
        working_width=n_pivots,
        expand=expand,
    )
    located = materialize(located.select(*references.columns, "place.*"))
    sizes = located.groupBy(by, "region").agg(
        count("*").alias("size"), F.max("distance").alias("radius")
    )
    table = sizes.toArrow().to_pandas().sort_values([by, "region"], ignore_index=True)
    hosts = np.arange(len(table))
    bits = np.ones(len(table), np.int64)
    for group, part in table.groupby(by) if shared else ():
        own_pivots = pivots[group][part["region"]]
        own_hosts, bits[part.index] = regions.share_blocks(
            own_pivots, part["size"].to_numpy(), block_rows[group]
        )
        hosts[part.index] = part.index[own_hosts]
    table["n_blocks"] = np.ceil(table["size"] / table[by].map(block_rows)).astype(
        np.int32
    )
    opened = np.where(hosts == table.index, table["n_blocks"], 0)
    table["first_block"], table["region_bit"] = (opened.cumsum() - opened)[
        hosts
    ].astype(np.int32), bits

    columns = ["radius", "size", "first_block", "n_blocks", "region_bit"]
    layouts = {
        group: regions.Layout(
            pivots[group][part["region"]],
            *(part[column].to_numpy() for column in columns),
        )
        for group, part in table.groupby(by)
    }
    numbering = references.sparkSession.createDataFrame(
        pa.Table.from_pandas(table, preserve_index=False)
    )
    numbered = located.join(broadcast_if_small(numbering, len(table)), [by, "region"])
    return (
        numbered.withColumn(
            "block", col("first_block") + hash_bucket(col("n_blocks"), "neighbor_id")
        ),
        layouts,
    )


def _per_block(routed: DataFrame) -> DataFrame:
    """One row per query and `block` to visit. `probe` is the place of the block's region in its `visits`."""
    columns = routed.drop("visits").columns
    per_region = routed.select(*columns, posexplode("visits").alias("probe", "region"))
    blocks = "explode(sequence(region.first_block, region.first_block + region.n_blocks - 1)) AS block"
    return per_region.selectExpr(*columns, "probe", "region.region_bits", blocks)


def _at_first_block(routed: DataFrame) -> DataFrame:
    return routed.withColumn("block", col("visits")[0]["first_block"])


@dataclass(frozen=True)
class NeighborIndex:
    """Reference cells, prepared once for any number of searches."""

    by: str
    k: int
    references: DataFrame
    block_rows: Mapping[str, int]
    """Per group that has references, the most vectors that a block may hold."""
    layouts: Mapping[str, regions.Layout] | None = None
    """None for an exact index in which every group fits into one block or is `packed`."""
    patches: DataFrame | None = None
    """The coded references; only dense ones that have a layout are coded."""
    recall: float | None = None
    packed: Mapping[str, PackedReferences] = field(default_factory=dict)
    divisors: Divisors | None = None

    @classmethod
    def build(
        cls,
        references: DataFrame,
        by: str,
        k: int,
        block_rows: int | None = None,
        recall: float | None = None,
        divisors: Divisors | None = None,
    ) -> NeighborIndex:
        """Index rows with `by`, `cell_id`, `vector` and, optionally, `cell_type`.

        Searches are exact, unless `recall` says what share of the true neighbors they should find.
        `block_rows` asks for regions in blocks of that size, however many dimensions the vectors have.
        `divisors` are applied as late as possible: a cell's counts repeat and compress well, their quotients don't.
        """
        may_pack = not recall and not block_rows
        block_rows = block_rows or (
            APPROXIMATE_BLOCK_ROWS if recall else EXACT_BLOCK_ROWS
        )
        label = "cell_type" if "cell_type" in references.columns else "string(NULL)"
        named = references.selectExpr(
            by, "cell_id AS neighbor_id", f"{label} AS neighbor_type", "vector"
        )
        rows = _without_surplus_copies(named, by, k)

        n_coordinates = (
            vector_size(rows) if is_dense(rows) else lit(postings.OUTLINE_WIDTH)
        )
        sizes = (
            count("*"),
            greatest(F.max(n_coordinates), lit(1)),
            avg(stored_size(rows) + 1),
        )
        shapes = {}
        limits = {}
        n_regions = {}
        n_values = {}
        is_spacious = False
        for group, n, width, n_stored in sorted(rows.groupBy(by).agg(*sizes).collect()):
            # Regions keep neighbors apart from the rest only if there are enough vectors to halve every dimension.
            is_wide = n_stored - 1 > math.log2(n)
            # A block is copied for every lane of its visitors, which long sparse vectors are too large for.
            block_values = (
                packs.PACK_VALUES
                if may_pack and is_wide and not is_dense(rows)
                else BLOCK_VALUES
            )
            shapes[group], limits[group] = (n, width), min(
                block_rows, math.ceil(block_values / n_stored)
            )
            n_regions[group] = (
                math.ceil(_REGIONS_PER_BLOCK * n / limits[group])
                if recall or n > limits[group]
                else 1
            )
            n_values[group] = n * n_stored
            is_spacious |= n > limits[group] and is_wide
            if recall and not is_dense(rows):
                # Without patches, regions are all that a search can skip.
                n_regions[group] = max(
                    n_regions[group], math.ceil(math.sqrt(n) / _REGIONS_PER_BLOCK)
                )
        index = cls(by, k, _divided(rows, by, divisors), limits, divisors=divisors)
        if not shapes or not recall and max(n_regions.values()) == 1:
            return index
        if may_pack and is_spacious:

            def pack(group: str) -> PackedReferences:
                own_divisors = divisors[group] if divisors else None
                return PackedReferences.of(
                    rows.where(col(by) == group), n_values[group], own_divisors
                )

            large = [group for group in shapes if n_regions[group] > 1]
            return replace(
                index,
                packed=dict(zip(large, concurrently(rows.sparkSession, pack, large))),
            )
        pivots = _choose_pivots(index.references, by, shapes, n_regions)
        blocks, layouts = _cut_into_blocks(
            index.references, by, pivots, limits, not recall
        )
        index = replace(index, references=blocks, layouts=layouts, recall=recall)
        return replace(index, patches=index._patched()) if is_dense(rows) else index

    def search(self, queries: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
        """Replace each query's `vector` by `neighbors`, its k nearest references of the same group.

        They are listed nearest first, ties by lower id, as (distance, neighbor_id, neighbor_type).
        `cell_id` and the other columns must tell the queries apart. Queries of a group without
        references are dropped. An approximate search reaches its recall in each group, and within
        it for each value of the `strata` columns, however few queries have it.
        """
        queries = queries.where(col(self.by).isin(list(self.block_rows)))
        columns = queries.drop("vector").columns
        if self.packed:
            return self._search_packed(queries)
        points = _divided(queries, self.by, self.divisors)
        if self.layouts is None:
            return self._visit(self._in_only_block(points, "region_bits"), columns)
        keys = sorted(columns, key=lambda column: column != "cell_id")
        if self.recall:
            routed, found = self._visit_nearest_first(
                points, keys, self.efforts(queries, strata)
            )
        else:
            routed, found = self._visit_all_in_reach(points, keys)
        if self.patches is not None:
            return self._refined(routed, found, keys).select(*columns, "neighbors")
        neighbors = sort_array(collect_list(struct(*NEIGHBOR_FIELDS))).alias(
            "neighbors"
        )
        return (
            self._best(found, keys)
            .groupBy(*keys)
            .agg(neighbors)
            .select(*columns, "neighbors")
        )

    def efforts(
        self, queries: DataFrame, strata: Sequence[str] = ()
    ) -> dict[str, Effort]:
        """Per group, what it takes to reach the recall, judged by a few queries that search everywhere."""
        keys = queries.drop("vector").columns
        trial = top_rows(
            queries, [self.by, *strata], [uniform(*keys)], _TRIAL_QUERIES, "place"
        ).drop("place")
        trial = _divided(trial, self.by, self.divisors)
        everywhere = {
            group: Effort(len(layout.pivots), _ALL_PATCHES)
            for group, layout in self.layouts.items()
        }
        true_neighbors = self._best(
            self._visit_nearest(trial, keys, everywhere)[1], keys
        )
        if self.patches is None:
            needs = [ceil(percentile("probe", self.recall)) + 1, lit(_ALL_PATCHES)]
        else:
            # Half of what may be missed is left to the choice of regions, and half to that of patches.
            ranks = col("probe"), expr("bigint(depth) * (probe + 1)")
            needs = [
                ceil(percentile(rank, (1 + self.recall) / 2)) + 1 for rank in ranks
            ]
        needed = (
            true_neighbors.groupBy(self.by, *strata)
            .agg(*needs)
            .toDF(self.by, *strata, *Effort._fields)
        )
        return {
            group: Effort(*most)
            for group, *most in needed.groupBy(self.by).max(*Effort._fields).collect()
        }

    @property
    def _n_blocks(self) -> int:
        if self.layouts is None:
            return len(self.block_rows)
        return max(
            int(max(layout.first_blocks + layout.n_blocks))
            for layout in self.layouts.values()
        )

    def _search_packed(self, queries: DataFrame) -> DataFrame:
        def search(size: tuple[str, int, int]) -> DataFrame:
            group, n_rows, n_values = size
            found = self.packed[group].search(
                queries.where(col(self.by) == group), self.k, n_rows, n_values
            )
            return (
                merge_neighbors([found], self.k)
                if self.packed[group].n_parts > 1
                else found
            )

        by_group = queries.where(col(self.by).isin(list(self.packed))).groupBy(self.by)
        sizes = by_group.agg(count("*"), F.sum(stored_size(queries) + 1)).collect()
        found = concurrently(queries.sparkSession, search, sizes)
        small = {
            group: limit
            for group, limit in self.block_rows.items()
            if group not in self.packed
        }
        if small or not found:
            found.append(replace(self, block_rows=small, packed={}).search(queries))
        return union_all(found)

    def _patched(self) -> DataFrame:
        patch_rows = APPROXIMATE_PATCH_ROWS if self.recall else EXACT_PATCH_ROWS
        placed = self.references.select("block", "region_bit", "neighbor_id", "vector")
        n_tasks = task_count(placed.sparkSession, self._n_blocks)
        parts = placed.repartitionById(n_tasks, "block").groupBy("block", "region_bit")
        return materialize(
            parts.applyInArrow(
                lambda rows: codes.cut_into_patches(rows, patch_rows), codes.PATCHES
            )
        )

    def _in_only_block(self, rows: DataFrame, bits_column: str) -> DataFrame:
        block = per_group(
            self.by, {group: block for block, group in enumerate(self.block_rows)}
        )
        return rows.withColumns({"block": block.cast("int"), bits_column: lit(1)})

    def _routed(
        self, queries: DataFrame, route: Callable, models: Mapping, *more: Column | str
    ) -> DataFrame:
        """The queries with the `visits` that `route` plans, and with a `code` if the references have them."""
        pivots = {group: layout.pivots for group, layout in self.layouts.items()}
        options = {
            "working_width": max(map(len, pivots.values())),
            "expand": _coordinates(queries),
        }
        if self.patches is not None and "code" not in queries.columns:
            queries = apply_models(
                queries, self.by, pivots, codes.code_column, "code binary", **options
            )
        return materialize(
            apply_models(
                queries,
                self.by,
                models,
                route,
                f"visits {regions.VISITS}",
                *more,
                **options,
            )
        )

    def _visit_all_in_reach(
        self, queries: DataFrame, keys: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        at_home = _per_block(
            self._routed(queries, regions.home_block, self.layouts, uniform(*keys))
        ).drop("probe")
        kth_distance = coalesce(get("neighbors", self.k - 1)["distance"], lit(math.inf))
        bounded = self._visit(at_home, at_home.columns).withColumn(
            "reach", kth_distance
        )
        routed = self._routed(
            bounded, regions.regions_within_reach, self.layouts, "reach"
        )
        onward = (
            _per_block(
                routed.drop("neighbors").withColumnsRenamed(
                    {"block": "home", "region_bits": "searched"}
                )
            )
            .withColumn(
                "region_bits",
                expr("IF(block = home, region_bits & ~searched, region_bits)"),
            )
            .where("region_bits != 0")
        )
        found = routed.select(*keys, "neighbors")
        if self.patches is None:
            return routed, self._visit_in_waves(onward, found, keys)
        return routed, found.unionByName(self._visit(onward, keys))

    def _visit_in_waves(
        self, visits: DataFrame, found: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Improve the `found` neighbors by the visits, with a fixed number of copies of each query on disk."""
        with short_lived_shuffles(visits.sparkSession), successive_tables() as stored:
            for first in range(0, self._n_blocks, _BLOCKS_PER_WAVE):
                wave = visits.where(
                    col("block").between(first, first + _BLOCKS_PER_WAVE - 1)
                )
                found = stored(
                    merge_neighbors(
                        [found, self._visit(wave, keys, _BLOCKS_PER_WAVE)], self.k
                    )
                )
            return materialize(found)

    def _visit_nearest(
        self, queries: DataFrame, keys: list[str], efforts: Mapping[str, Effort]
    ) -> tuple[DataFrame, DataFrame]:
        routed = self._routed_to_nearest(queries, efforts)
        return _at_first_block(routed), self._visit(
            self._probes(routed, efforts), [*keys, "probe"]
        )

    def _visit_nearest_first(
        self, queries: DataFrame, keys: list[str], efforts: Mapping[str, Effort]
    ) -> tuple[DataFrame, DataFrame]:
        """`_visit_nearest`, in which the first regions set a reach, so that the others don't each report k finds."""
        if (
            self.patches is None
            or max(effort.n_regions for effort in efforts.values()) <= 2 * _FIRST_PROBES
        ):
            return self._visit_nearest(queries, keys, efforts)
        routed = self._routed_to_nearest(queries, efforts)
        is_first = col("probe") < _FIRST_PROBES
        first_finds = self._visit(self._probes(routed, efforts).where(is_first), keys)
        bounded = materialize(
            self._shortlisted(routed.select(*keys, "code", "visits"), first_finds, keys)
        )
        onward = self._probes(bounded.drop("neighbors"), efforts).where(~is_first)
        return _at_first_block(routed), bounded.select(*keys, "neighbors").unionByName(
            self._visit(onward, keys)
        )

    def _routed_to_nearest(
        self, queries: DataFrame, efforts: Mapping[str, Effort]
    ) -> DataFrame:
        models = {
            group: (self.layouts[group], effort.n_regions, self.k)
            for group, effort in efforts.items()
        }
        return self._routed(queries, regions.nearest_regions, models)

    def _probes(self, routed: DataFrame, efforts: Mapping[str, Effort]) -> DataFrame:
        n_patches = per_group(
            self.by, {group: effort.n_patches for group, effort in efforts.items()}
        )
        return _per_block(routed).withColumn(
            "n_patches", ceil(n_patches / (col("probe") + 1))
        )

    def _shortlisted(
        self, queries: DataFrame, found: DataFrame, keys: list[str]
    ) -> DataFrame:
        """The queries with the `reach` that holds k of their coded `neighbors`, and those that may lie within it."""
        heard = union_all([queries, found.where("size(neighbors) > 0")])
        gathered = heard.groupBy(*keys).agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in queries.drop(*keys).columns
            ),
            sort_array(flatten(collect_list("neighbors"))).alias("neighbors"),
        )
        reach = coalesce(get("neighbors", self.k - 1)["distance"], lit(math.inf))
        within = F.filter("neighbors", lambda candidate: candidate["least"] <= reach)
        return gathered.withColumns({"reach": reach, "neighbors": within})

    def _best(self, found: DataFrame, keys: list[str]) -> DataFrame:
        candidates = found.select(*found.drop("neighbors").columns, inline("neighbors"))
        return top_rows(candidates, keys, ["distance", "neighbor_id"], self.k, "place")

    def _visit(
        self, visits: DataFrame, kept_columns: list[str], n_blocks: int | None = None
    ) -> DataFrame:
        """Search each row's `block`, within its `reach` if it has one. Gives the kept columns and `neighbors`.

        Among coded references, those are the candidates, in the order of an upper bound on their `distance`.
        """
        by = self.by
        k = self.k
        is_coded = self.patches is not None
        unlimited = {"reach": math.inf, "n_patches": _ALL_PATCHES}
        visits = visits.withColumns(
            {
                name: lit(unlimited[name])
                for name in unlimited.keys() - set(visits.columns)
            }
        )
        needed = [
            "block",
            "region_bits",
            "reach",
            *(["code", "n_patches"] if is_coded else ["vector"]),
        ]
        visits = visits.select(*dict.fromkeys([*kept_columns, *needed]))
        keys = [column for column in kept_columns if column not in ("vector", "code")]
        meetings = Meetings(
            visits,
            keys,
            n_blocks or self._n_blocks,
            min([_MAX_LANE_ROWS, *self.block_rows.values()]),
        )
        if is_coded:
            pivots = {group: layout.pivots for group, layout in self.layouts.items()}
            shared = visits.sparkSession.sparkContext.broadcast(pivots)

            def screen(visiting: pa.Table, block: pa.Table) -> pa.Array:
                return codes.screen(
                    visiting, block, shared.value[visiting[by][0].as_py()], k
                )

            return meetings.hold(
                meetings.copies(self.patches),
                screen,
                kept_columns,
                f"neighbors {codes.CANDIDATES}",
            )
        references = (
            self.references
            if self.layouts
            else self._in_only_block(self.references, "region_bit")
        )
        hosts = meetings.copies(
            references.select(
                "block", "region_bit", "neighbor_id", "neighbor_type", "vector"
            )
        )
        return meetings.hold(
            hosts, partial(_search_block, k=k), kept_columns, NEIGHBORS
        )

    def _refined(
        self, routed: DataFrame, found: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Measure the candidates that no k others surely beat.

        Queries that are at home in one `block` want much the same references, so a lane of them fetches each once.
        """
        gathered = self._shortlisted(
            routed.select(*keys, "block", "vector"), found, keys
        )
        candidates = col("neighbors.neighbor_id").alias("candidates")
        shortlists = materialize(gathered.select(*keys, "block", "vector", candidates))

        n_values = (
            shortlists.agg(
                avg(F.size("candidates") * F.size("vector").cast("long"))
            ).first()[0]
            or 1
        )
        meetings = Meetings(
            shortlists, keys, self._n_blocks, math.ceil(BLOCK_VALUES / n_values)
        )
        wanted = meetings.visitors.select(
            "block", "lane", self.by, explode("candidates").alias("neighbor_id")
        )
        stored = self.references.select(
            "neighbor_id", self.by, "neighbor_type", "vector"
        )
        hosts = wanted.distinct().join(stored, ["neighbor_id", self.by])
        return meetings.hold(
            hosts, partial(_rank_candidates, k=self.k), keys, NEIGHBORS
        )


def nearest_neighbors(
    queries: DataFrame,
    references: DataFrame,
    by: str,
    k: int,
    recall: float | None = None,
    divisors: Divisors | None = None,
) -> DataFrame:
    """Build a `NeighborIndex` and search it once. `queries` is read more than once."""
    return NeighborIndex.build(
        references, by, k, recall=recall, divisors=divisors
    ).search(queries)


def merge_neighbors(parts: Sequence[DataFrame], k: int) -> DataFrame:
    """Each query's `k` nearest `neighbors`, from its few lists among references that don't overlap."""
    found = union_all(parts)
    keys = sorted(
        found.drop("neighbors").columns, key=lambda column: column != "cell_id"
    )
    listed = sort_array(flatten(collect_list(F.slice("neighbors", 1, k))))
    return (
        found.groupBy(*keys)
        .agg(F.slice(listed, 1, k).alias("neighbors"))
        .select(*found.columns)
    )


def neighbor_rows(found: DataFrame) -> DataFrame:
    """One row per query and neighbor, numbered from 1 in `neighbor_rank`."""
    keys = found.drop("neighbors").columns
    listed = found.select(*keys, posexplode("neighbors").alias("position", "neighbor"))
    return listed.select(
        *keys, (col("position") + 1).alias("neighbor_rank"), "neighbor.*"
    )
