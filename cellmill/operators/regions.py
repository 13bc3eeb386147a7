"""The geometry of neighbor search: regions around pivots, and the search within one block of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmill.functions.vectors import CHUNK_VALUES, squared_norms, to_lists
from cellmill.operators.blocks import Fit

_LLOYD_ITERATIONS = 6
_MAX_SHARERS = 63
# These few queries stay in the fastest cache while references pass by, and their products stay in the next.
_QUERIES_ABREAST, _REFERENCES_IN_TURN = 64, 2048
_CACHE_LINE = 64
# The ranges of blocks that a query visits, each with the bits of the regions to search there.
VISITS = "array<struct<first_block: int, n_blocks: int, region_bits: bigint>>"


class Layout(NamedTuple):
    """How one group's reference vectors are cut up. Every array has an element per region.

    A region holds the vectors nearest to its pivot. A crowded region is dealt into several blocks, and
    small ones may share a block.
    """

    pivots: np.ndarray
    radii: np.ndarray
    """The greatest distance of a vector in the region from its pivot."""
    sizes: np.ndarray
    first_blocks: np.ndarray
    n_blocks: np.ndarray
    bits: np.ndarray
    """A power of two that tells apart the regions of one block."""


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.maximum(
        squared_norms(rows)[:, None] + squared_norms(others) - 2 * rows @ others.T, 0
    )


def nearest_pivots(pivots: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The number of each row's nearest pivot."""
    chunks = np.array_split(rows, 1 + len(rows) * len(pivots) // CHUNK_VALUES)
    return np.concatenate(
        [squared_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )


def _sums_by(
    owners: np.ndarray, n_owners: int, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.column_stack([np.bincount(owners, column, n_owners) for column in rows.T])
    return sums, np.bincount(owners, minlength=n_owners)


def _means(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _sums_around(
    pivots: np.ndarray, rows: np.ndarray, *_
) -> tuple[np.ndarray, np.ndarray]:
    return _sums_by(nearest_pivots(pivots, rows), len(pivots), rows)


def choose_pivots(rows: np.ndarray, n_pivots: int) -> np.ndarray:
    """Pivots that divide shuffled rows into compact regions, by a few steps of k-means within a task."""
    pivots = rows[:n_pivots]
    for _ in range(_LLOYD_ITERATIONS):
        pivots = _means(*_sums_around(pivots, rows))
    return pivots


def train_pivots(n_pivots: int, n_rows: int) -> Fit[np.ndarray]:
    """About `n_pivots` such pivots, by distributed sums over blocks of about `n_rows` rows with their draws."""
    # Rows draw lots for the first pivots, of which a share 1 / e stays empty. All other rows make one more.
    n_lots = round((n_pivots - 1) / (1 - 1 / np.e))
    pivots = _means(
        *(
            yield lambda rows, draws: _sums_by(
                np.minimum(draws % n_rows, n_lots), n_lots + 1, rows
            )
        )
    )
    for _ in range(_LLOYD_ITERATIONS):
        pivots = _means(*(yield partial(_sums_around, pivots)))
    return pivots


def locate(pivots: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Each row's region and its distance from that region's pivot."""
    regions = nearest_pivots(pivots, rows)
    distances = np.linalg.norm(rows - pivots[regions], axis=1)
    return pa.StructArray.from_arrays(
        [regions.astype(np.int32), distances], ["region", "distance"]
    )


def share_blocks(
    pivots: np.ndarray, sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per region, the region whose block it joins, and its bit there.

    From the largest down, each region takes in the nearest ones that still fit. A query then travels
    once to all of them, instead of once to each.
    """
    hosts = np.arange(len(sizes))
    bits = np.ones(len(sizes), np.int64)
    is_free = sizes < block_rows
    for host in np.argsort(-sizes, kind="stable"):
        if not is_free[host]:
            continue
        is_free[host], room, guests = False, block_rows - sizes[host], []
        fitting = np.flatnonzero(is_free & (sizes <= room))
        by_distance = squared_distances(pivots[[host]], pivots[fitting])[0].argsort(
            kind="stable"
        )
        for guest in fitting[by_distance[: _MAX_SHARERS - 1]]:
            if sizes[guest] <= room:
                room -= sizes[guest]
                guests.append(guest)
        hosts[guests], bits[guests], is_free[guests] = (
            host,
            2 << np.arange(len(guests)),
            False,
        )
    return hosts, bits


def _visits(
    first_blocks: np.ndarray,
    n_blocks: np.ndarray,
    bits: np.ndarray,
    per_query: np.ndarray,
) -> pa.Array:
    fields = [first_blocks.astype(np.int32), n_blocks.astype(np.int32), bits]
    return to_lists(
        pa.StructArray.from_arrays(fields, ["first_block", "n_blocks", "region_bits"]),
        per_query,
    )


def home_block(layout: Layout, queries: np.ndarray, draws: np.ndarray) -> pa.Array:
    """One block of each query's nearest region, chosen by its draw from [0, 1)."""
    home = squared_distances(queries, layout.pivots).argmin(axis=1)
    ones = np.ones(len(queries))
    return _visits(
        layout.first_blocks[home] + np.floor(draws * layout.n_blocks[home]),
        ones,
        layout.bits[home],
        ones,
    )


def regions_within_reach(
    layout: Layout, queries: np.ndarray, reach: np.ndarray
) -> pa.Array:
    """The regions that may hold a vector within each query's reach, with one visit for those that share a block.

    A region is out of reach if its ball is, or the plane halfway between its pivot and the nearest one.
    """
    to_pivots = squared_distances(queries, layout.pivots)
    between = np.sqrt(
        squared_distances(layout.pivots[to_pivots.argmin(axis=1)], layout.pivots)
    )
    reach = np.minimum(reach, 1e150)[:, None]
    at_least = to_pivots - 1e-6 * (
        squared_norms(queries)[:, None] + squared_norms(layout.pivots) + reach**2
    )
    crosses_plane = (
        at_least - to_pivots.min(axis=1, keepdims=True) <= 2 * reach * between
    )
    wanted = crosses_plane & (at_least <= (reach + layout.radii) ** 2)
    by_block = np.argsort(layout.first_blocks)
    starts = np.flatnonzero(np.diff(layout.first_blocks[by_block], prepend=-1))
    bits = np.bitwise_or.reduceat((wanted * layout.bits)[:, by_block], starts, axis=1)
    chosen = by_block[starts][bits.nonzero()[1]]
    return _visits(
        layout.first_blocks[chosen],
        layout.n_blocks[chosen],
        bits[bits > 0],
        (bits > 0).sum(axis=1),
    )


def nearest_regions(model: tuple[Layout, int, int], queries: np.ndarray) -> pa.Array:
    """Each query's `n_probes` nearest regions in order, or as many more as it takes to hold `k` vectors."""
    layout, n_probes, k = model
    order = squared_distances(queries, layout.pivots).argsort(axis=1, kind="stable")
    held_before = layout.sizes[order].cumsum(axis=1) - layout.sizes[order]
    wanted = (np.arange(order.shape[1]) < n_probes) | (held_before < k)
    chosen = order[wanted]
    return _visits(
        layout.first_blocks[chosen],
        layout.n_blocks[chosen],
        layout.bits[chosen],
        wanted.sum(axis=1),
    )


class Block:
    """Reference vectors, prepared for exact search.

    A matrix product in single precision narrows the field, with room for its worst-case error. The
    few that remain are measured directly in double precision, so equal vectors tie exactly.
    """

    def __init__(self, references: np.ndarray):
        self.references = references
        self.center = np.median(references[:: 1 + len(references) // 64], axis=0)
        centered = references - self.center
        norms = squared_norms(centered)
        self.screen = np.ones(
            (len(references), references.shape[1] + 2), precision_for(norms)
        )
        self.screen[:, :-2], self.screen[:, -2] = centered, norms
        self._error = 6 * (references.shape[1] + 5) * float(np.finfo(np.float32).eps)

    def _near_kth(
        self,
        screen: np.ndarray,
        queries: np.ndarray,
        k: int,
        reach: np.ndarray,
        slack: np.ndarray | float,
    ) -> tuple:
        centered = queries - self.center
        own = squared_norms(centered)
        # Squared distances, less each query's own squared length.
        screened = (
            np.column_stack([-2 * centered, np.ones(len(own))]).astype(
                precision_for(own)
            )
            @ screen[:, :-1].T
        )

        def within(bound: np.ndarray) -> np.ndarray:
            bound = bound + self._error * (own + np.abs(bound)) + 1e-30
            with np.errstate(over="ignore"):
                limit = bound + (1 + self._error) * slack * (
                    2 * np.sqrt(np.abs(own + bound)) + slack
                )
                return screened <= limit.astype(screened.dtype)[:, None]

        # Away from a query's home its reach lets few through, and then looking for its kth would be wasted.
        is_near = within(reach**2 - own) if np.isfinite(reach).all() else None
        if is_near is None or np.count_nonzero(is_near) > k * len(queries):
            is_near = within(np.minimum(kth_smallest(screened, k), reach**2 - own))
        return np.divmod(_true_places(is_near), len(screen))

    def near(
        self, queries: np.ndarray, k: int, reach: np.ndarray, slack: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """(query, reference, distance) for at least all that are within `slack` of both a query's kth and its reach."""
        rows, columns = self._near_kth(self.screen, queries, k, reach, slack)
        return rows, columns, pair_distances(queries, rows, self.references, columns)

    def _probes(
        self, queries: np.ndarray, asking: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """Per query that is `asking`, a row whose product with a row of the screen is positive only beyond reach."""
        centered = queries.take(asking, axis=0)
        centered -= self.center
        own = squared_norms(centered)
        squared_reach = reach[asking] ** 2
        precision = np.result_type(self.screen, precision_for(own + squared_reach))
        probes = np.ones((len(asking), self.screen.shape[1]), precision)
        np.multiply(centered, -2, out=probes[:, :-2])
        probes[:, -1] = (
            own - squared_reach - self._error * (own + squared_reach) - 1e-30
        )
        return probes

    def _candidates(
        self, screen: np.ndarray, probes: np.ndarray, room: np.ndarray
    ) -> np.ndarray:
        """The pairs that may be within reach, as places in a table with a row per reference and a column per probe."""
        panel = room[: probes.size].reshape(probes.T.shape)
        products = room[probes.size :]
        panel[:], places = probes.T, []
        for first in range(0, len(screen), _REFERENCES_IN_TURN):
            passing = screen[first : first + _REFERENCES_IN_TURN]
            screened = np.matmul(
                passing,
                panel,
                out=products[: len(passing) * len(probes)].reshape(len(passing), -1),
            )
            places.append(first * len(probes) + _true_places(screened <= 0))
        return np.concatenate(places)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.sqrt(squared_norms(self.references))

    def near_along(
        self, direction: np.ndarray, queries: np.ndarray, k: int, reach: np.ndarray
    ) -> Iterator[tuple]:
        """What `near` gives without slack, if anything, for queries from which the block lies in about one `direction`.

        Two points are at least as far apart as their places along any line. With both sides in that order, a query
        meets only the references that lie no farther ahead than its reach.
        """
        direction = direction / max(np.linalg.norm(direction), 1e-150)
        # A query that is within reach of a reference is longer by at most that reach, so this covers all rounding.
        places = self.references @ direction - 1e-9 * self._lengths
        limits = queries @ direction + (1 + 1e-9) * reach
        met = np.flatnonzero(places <= limits.max())
        asking = np.flatnonzero(limits >= places.min())
        met = met[places[met].argsort()]
        asking = asking[limits[asking].argsort()]
        if not len(met) or not len(asking):
            return
        screen = self.screen.take(met, axis=0)
        probes = self._probes(queries, asking, reach)
        room = _aligned(
            _QUERIES_ABREAST * (probes.shape[1] + _REFERENCES_IN_TURN), probes.dtype
        )
        n_met = np.searchsorted(places[met], limits[asking], "right")
        found = []
        for first in range(0, len(asking), _QUERIES_ABREAST):
            part = slice(first, first + _QUERIES_ABREAST)
            chunk = asking[part]
            ahead = screen[: n_met[part][-1]]
            pairs = (
                self._candidates(ahead, probes[part], room)
                if np.isfinite(limits[chunk[-1]])
                else None
            )
            if pairs is None or len(pairs) > 2 * k * len(chunk):
                rows, columns = self._near_kth(
                    ahead, queries[chunk], k, reach[chunk], slack=0
                )
            else:
                columns, rows = np.divmod(pairs, len(chunk))
            found.append((chunk[rows], met[columns]))
        rows, columns = map(np.concatenate, zip(*found))
        yield rows, columns, pair_distances(queries, rows, self.references, columns)

    def closest(
        self, queries: np.ndarray, k: int, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's `k` closest within its reach, as (query, reference, distance) in order, ties to the earlier."""
        return k_best(*self.near(queries, k, reach, slack=0), k)


def _aligned(size: int, precision: np.dtype) -> np.ndarray:
    """An empty array that begins on a cache line, where vector instructions read and write fastest."""
    room = np.empty(size + _CACHE_LINE, precision)
    return room[-room.ctypes.data % _CACHE_LINE // room.itemsize :][:size]


def _true_places(flags: np.ndarray) -> np.ndarray:
    """`np.flatnonzero` for flags of which few are set: it looks at eight at a time."""
    if flags.size % 8:
        return np.flatnonzero(flags)
    words = flags.reshape(-1).view(np.uint64)
    busy = (words != 0).nonzero()[0]
    places = words[busy].view(bool).nonzero()[0]
    return busy[places >> 3] << 3 | places & 7


def pair_distances(
    queries: np.ndarray, rows: np.ndarray, references: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The distances from the queries `rows` to the references `columns`, measured directly."""
    squares = np.empty(len(rows))
    step = 1 + CHUNK_VALUES // 64 // max(1, queries.shape[1])
    for first in range(0, len(rows), step):
        part = slice(first, first + step)
        gaps = queries.take(rows[part], axis=0) - references.take(columns[part], axis=0)
        squares[part] = np.square(gaps, out=gaps).sum(axis=1)
    return np.sqrt(squares)


def kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Per row, a tight upper bound on its kth smallest value, or its last: the kth smallest of many group minima."""
    n_rows, n_columns = values.shape
    n_groups = min(n_columns, max(512, 8 * k))
    depth = n_columns // n_groups
    kth = min(k, n_groups) - 1
    minima = values[:, : depth * n_groups].reshape(n_rows, depth, n_groups).min(axis=1)
    return np.partition(minima, kth, axis=1)[:, kth]


def k_best(
    rows: np.ndarray, columns: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Of (query, reference, distance) triples, each query's `k` closest in order, ties to the earlier reference."""
    order = np.lexsort((columns, distances, rows))
    best = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[best], columns[best], distances[best]


def precision_for(norms: np.ndarray) -> type:
    """Single precision, unless these squared lengths could overflow it."""
    return np.float32 if norms.max() < 1e30 else np.float64
