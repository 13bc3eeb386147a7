"""Build the suffix array and LCP (longest common prefix) array of one shard by external-memory induced sorting.

The algorithm follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory". An LMS (leftmost S-type) suffix, or "valley", is smaller than both its neighbors in the text.
Given the sorted LMS suffixes, an ascending and a descending pass induce the order of all others: each
suffix popped from the priority queue pushes the one that starts a symbol earlier. The LMS suffixes are
sorted by recursing on a much shorter text: the LMS substrings are split into pieces of a few symbols,
which are sorted as packed integers and replaced by their ranks (their "names").

Each suffix is a tuple of its first symbol (the sort key), its position, its LCP with the previous tuple,
a trace field used to complete that LCP across blocks, and its preceding symbols. A pass therefore only
rereads the text within an LMS substring that is longer than the symbols carried in the tuple. All other
reads are sorted and served by one sequential scan. Tuples are processed in blocks, so memory is bounded
by the store's budget, and disk I/O grows like that of an external sort.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np

from cellmill.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from cellmill.llm.spill import (
    MAX_ROW_WIDTH,
    PagedArray,
    PriorityQueue,
    SpillStore,
    radix_argsort,
)

# Row indices of a tuple block. COMMON is the LCP, and the rows from BEFORE on hold the packed preceding symbols.
# From its lowest bits up, TRACE packs the run length of the first symbol, the minimum LCP after the inducing
# tuple in its block, and that block's index.
KEY, POSITION, COMMON, TRACE, BEFORE = range(5)

_CARRIED_SYMBOLS = 12
_PIECE_SYMBOLS = 6
_INITIAL_COMPARE_LENGTH = 8
_SAMPLES_PER_BLOCK = 16


def sort_suffixes(
    store: SpillStore, blocks: Iterable[np.ndarray], max_common: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of the bytes in `blocks`, which are consumed eagerly.

    Returns blocks of (positions, lcp) in descending suffix order. `lcp` is the length of the prefix
    shared with the previous suffix, capped at `max_common`.
    """
    counts = np.zeros(257, np.int64)

    def iter_symbols() -> Iterator[np.ndarray]:
        for block in blocks:
            counts[1:] += np.bincount(block, minlength=256)
            yield block.astype(np.uint16) + 1

    text = PagedArray(store, iter_symbols(), np.uint16)
    quantiles = np.searchsorted(
        np.cumsum(counts),
        np.arange(0, text.length, _choose_block_size(store, text.length)),
        "right",
    )
    return _RecursionLevel(store, text, 256, quantiles, max_common).suffixes()


def _choose_block_size(store: SpillStore, length: int) -> int:
    """Choose a small fraction of the text length, so that few suffixes are induced from within their own block."""
    return min(max(length // 10, 8192), store.block_size)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift `values` right by one, inserting `fill_value` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key. `keys` must not be empty."""
    order = radix_argsort(keys)
    sorted_keys = keys.take(order)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries on `values` for the inclusive ranges [first, last], using a sparse table."""
    # A range's level is floor(log2(length)), read from the exponent bits of its length as a double.
    levels = ((last - first + 1.0).view(np.int64) >> 52) - 1023
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + first), table.take(offsets + last + 1 - (1 << levels))
    ).astype(np.int64)


def _compute_range_bounds(quantiles: np.ndarray, low: int, high: int) -> np.ndarray:
    """Range-partition keys from `low` to `high` at `quantiles`. A key that spans two quantiles gets its own range."""
    skewed_keys = quantiles[1:][quantiles[1:] == quantiles[:-1]]
    return np.unique(np.concatenate([[low, high], quantiles, skewed_keys + 1]))


def _external_sort_by_row(
    store: SpillStore, blocks: Iterable[np.ndarray], row: int
) -> Iterator[np.ndarray]:
    """Stably sort tuples by one row, using a priority queue whose range bounds are sampled from that row."""
    rng = np.random.default_rng(0)
    step = min(_SAMPLES_PER_BLOCK, store.block_size)
    pending, sample = deque(), [np.empty(0, np.int64)]
    for block in blocks:
        pending.append(store.put(np.roll(block, -row, axis=0)))
        sample.append(
            rng.choice(
                block[row], rng.binomial(block.shape[1], step / store.block_size), False
            )
        )
    queue = PriorityQueue(
        store,
        _compute_range_bounds(
            np.sort(np.concatenate(sample))[::step], 0, np.iinfo(np.int64).max
        ),
    )
    while pending:
        queue.push(pending.popleft().read())
    return (np.roll(block, row, axis=0) for block in queue.drain(store.block_size))


def _expand_counts(
    counts: np.ndarray, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand item `i` into `counts[i]` parts. Yield at least one block of (parent index, index within the parent)."""
    offsets = sizes_to_offsets(counts)
    for start in range(0, max(offsets[-1], 1), block_size):
        parents = offsets_to_parent_indices(np.clip(offsets, start, start + block_size))
        yield parents, start + np.arange(len(parents)) - offsets[parents]


def _flatten_pair_positions(pairs: np.ndarray) -> np.ndarray:
    return pairs[:2].ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP of each row in the first half of `rows` with the corresponding row in the second half."""
    mismatches = rows[: len(rows) // 2] != rows[len(rows) // 2 :]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch == 0) & ~mismatches[:, 0], rows.shape[1], first_mismatch
    )


class _RecursionLevel:
    """One level of the recursion, which sorts the suffixes of a text with symbols from 1 to `n_symbols`.

    `quantiles` are the text's symbols in sorted order, sampled once per block. They partition the alphabet
    into ranges that either fit in memory or consist of a single symbol.
    """

    def __init__(
        self,
        store: SpillStore,
        text: PagedArray,
        n_symbols: int,
        quantiles: np.ndarray,
        max_common: int,
    ):
        self.store = store
        self.text = text
        self.max_common = max_common
        self.top = n_symbols + 1
        self.bits = max(1, n_symbols.bit_length())
        self.mask = (1 << self.bits) - 1
        self.symbols_per_row = min(63 // self.bits, 7)
        self.before_rows = (
            1 if text.is_one_page else -(-_CARRIED_SYMBOLS // self.symbols_per_row)
        )
        self.n_carried = self.before_rows * self.symbols_per_row
        self.no_tuples = np.empty((BEFORE + self.before_rows, 0), np.int64)
        self.common_bits = max_common.bit_length()
        self.common_mask = (1 << self.common_bits) - 1
        self.block_size = _choose_block_size(store, text.length)
        self.bounds = _compute_range_bounds(quantiles, 1, self.top)

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of positions and LCP values in descending suffix order."""
        if self.text.length:
            for tuples, _ in self._induce(self._turned(self._sorted_valleys())):
                yield tuples[POSITION], tuples[COMMON]

    def preceding(self, positions: np.ndarray) -> np.ndarray:
        """Read the symbols preceding `positions` from the text and return them as packed rows."""
        return self._packed(self.text.rows(positions - self.n_carried, self.n_carried))

    def _packed(self, symbols: np.ndarray) -> np.ndarray:
        """Pack preceding symbols into integer rows, with the nearest symbol in the lowest bits of the first row."""
        return self._digits_joined(symbols, self.symbols_per_row)[::-1]

    def _digits_joined(self, symbols: np.ndarray, n_digits: int) -> np.ndarray:
        """Bit-pack every `n_digits` columns of symbols into one integer row, the first column in the highest bits."""
        packed = np.zeros((symbols.shape[1] // n_digits, len(symbols)), np.int64)
        for digit in range(n_digits):
            packed <<= self.bits
            packed |= symbols.T[digit::n_digits]
        return packed

    def _compared(self, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """For blocks with rows (left, right, limit, ...), cap each limit at the LCP of the suffixes at those positions.

        One scan resolves most pairs from their first symbols. A second compares the rest in full, in fixed windows.
        """
        pending = deque()

        def iter_window_requests() -> Iterator[np.ndarray]:
            for block, rows in self.text.joined(
                blocks, _flatten_pair_positions, _INITIAL_COMPARE_LENGTH
            ):
                (left, right, limit), lcp = block[:3], _common_prefix_lengths(rows)
                remaining = self.text.length - np.maximum(left, right)
                np.minimum(
                    limit,
                    np.where(lcp < _INITIAL_COMPARE_LENGTH, lcp, remaining),
                    out=limit,
                )
                unresolved = np.flatnonzero(limit > _INITIAL_COMPARE_LENGTH)
                counts = -(
                    (_INITIAL_COMPARE_LENGTH - limit[unresolved]) // MAX_ROW_WIDTH
                )
                pending.append(
                    (self.store.put(block), max(1, -(-counts.sum() // self.block_size)))
                )
                for parents, window_indices in _expand_counts(counts, self.block_size):
                    pairs = unresolved[parents]
                    offsets = _INITIAL_COMPARE_LENGTH + MAX_ROW_WIDTH * window_indices
                    yield np.stack(
                        [left[pairs] + offsets, right[pairs] + offsets, offsets, pairs]
                    )

        results = self.text.joined(
            iter_window_requests(), _flatten_pair_positions, MAX_ROW_WIDTH
        )
        for result in results:
            chunk, n_results = pending.popleft()
            block = chunk.read()
            for (_, _, offsets, pairs), rows in chain(
                [result], islice(results, n_results - 1)
            ):
                lcp = _common_prefix_lengths(rows)
                np.minimum.at(
                    block[2],
                    pairs[lcp < MAX_ROW_WIDTH],
                    (offsets + lcp)[lcp < MAX_ROW_WIDTH],
                )
            yield block

    def _tuples(self, fields: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Build tuples from the rows POSITION to TRACE and the symbols up to and including each suffix's first."""
        return np.vstack(
            [symbols[:, -1].astype(np.int64), fields, self._packed(symbols[:, :-1])]
        )

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in text order, with the run length of the symbol at each."""
        run_starts = np.empty(0, np.int64)
        is_rising = np.empty(0, bool)
        for start in range(1, self.text.length, 2 * self.block_size):
            diffs = np.diff(
                self.text[
                    np.arange(
                        start - 1, min(start + 2 * self.block_size, self.text.length)
                    )
                ]
            )
            changes = np.flatnonzero(diffs)
            run_starts = np.append(run_starts[-1:], changes + start)
            is_rising = np.append(is_rising[-1:], diffs[changes] > 0)
            lms = np.flatnonzero(is_rising[1:] & ~is_rising[:-1])
            yield np.stack(
                [
                    run_starts[lms],
                    np.minimum(run_starts[lms + 1] - run_starts[lms], self.max_common),
                ]
            )

    def _induce(
        self, lms_blocks: Iterator[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Induce all suffixes in descending order, with a mask of those induced by the descending pass (S-type)."""
        ascending_pass = _InductionPass(self, downwards=False)
        last_position = np.array([self.text.length - 1])
        symbols = self.text.rows(last_position - self.n_carried, self.n_carried + 1)
        ascending_pass.queue.push(
            self._tuples(np.stack([last_position, [1], [1]]), symbols)
        )
        l_type_blocks = (
            tuples.compress(is_induced, axis=1)
            for tuples, is_induced in ascending_pass.run(lms_blocks)
        )
        return _InductionPass(self, downwards=True).run(self._turned(l_type_blocks))

    def _turned(self, blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Store sorted tuples and replay them in reverse, with mirrored keys, for a pass in the opposite direction."""
        stack = [self.store.put(block[:, ::-1]) for block in blocks if block.size]
        carry_lcp = 0
        while stack:
            tuples = stack.pop().read()
            tuples[KEY] = self.top - tuples[KEY]
            tuples[TRACE] &= self.common_mask
            carry_lcp, tuples[COMMON] = tuples[COMMON, -1], _shift_right(
                tuples[COMMON], carry_lcp
            )
            yield tuples

    def _pieces(self, n_keys: int, symbols_per_key: int) -> Iterator[np.ndarray]:
        """Split the LMS substrings into pieces of a few symbols, and yield their sort key rows and an entry row.

        The keys pack the leading symbols and, in the last bit, whether the piece ends at an LMS position. So
        pieces with equal keys have equal lengths, and all others sort in suffix order. An entry packs the position
        and, in the lowest bits, the run length at an LMS position or 0 elsewhere.
        """
        step = n_keys * symbols_per_key - 1
        lms = np.empty((2, 0), np.int64)
        for block in chain(self._valleys(), [[[self.text.length], [0]]]):
            starts, run_lengths = lms = np.hstack([lms[:, -1:], block])
            counts = -(-np.diff(starts) // step)
            for parents, piece_indices in _expand_counts(counts, self.block_size):
                positions = starts[parents] + step * piece_indices
                keys = (
                    self._digits_joined(
                        self.text.rows(positions, step + 1), symbols_per_key
                    )
                    << 1
                )
                keys[-1] |= (piece_indices == counts[parents] - 1) & (
                    run_lengths[parents + 1] > 0
                )
                yield np.vstack(
                    [
                        *keys,
                        positions << self.common_bits
                        | run_lengths[parents] * (piece_indices == 0),
                    ]
                )

    def _reduce(self) -> tuple[PagedArray, _RecursionLevel]:
        """Return the entries of all pieces and the next recursion level, whose text names each piece by its rank."""
        symbols_per_key = min(62 // self.bits, _PIECE_SYMBOLS)
        n_keys = -(-_PIECE_SYMBOLS // symbols_per_key)
        pieces = self._pieces(n_keys, symbols_per_key)
        for row in reversed(range(n_keys)):
            pieces = _external_sort_by_row(self.store, pieces, row)

        step = 4 * self.block_size
        stride = _choose_block_size(self.store, self.text.length // 3)
        position_queue = PriorityQueue(
            self.store, np.arange(0, self.text.length + step, step) << self.common_bits
        )
        n_names = n_seen = 0
        quantiles = [np.empty(0, np.int64)]
        prev_keys = np.zeros((n_keys, 1), np.int64)
        for block in pieces:
            ranks = n_names + np.cumsum(
                np.diff(block[:-1], prepend=prev_keys).any(axis=0)
            )
            position_queue.push(np.stack([block[-1], ranks]))
            quantiles.append(ranks[-n_seen % stride :: stride].copy())
            n_names = int(ranks[-1])
            n_seen = n_seen + len(ranks)
            prev_keys = block[:-1, -1:]

        chunks = [
            self.store.put(block) for block in position_queue.drain(self.block_size)
        ]
        entry_dtype = np.min_scalar_type(self.text.length << self.common_bits)
        entries = PagedArray(
            self.store, (chunk.read()[0] for chunk in chunks), entry_dtype
        )
        names = PagedArray(
            self.store,
            (chunk.read()[1] for chunk in chunks),
            np.min_scalar_type(n_names),
        )
        # Two consecutive names cover at least four symbols, so the next level only needs half the LCP cap.
        return entries, _RecursionLevel(
            self.store,
            names,
            n_names,
            np.concatenate(quantiles),
            (self.max_common + 1) // 2,
        )

    def _distinct_suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Handle the base case of the recursion: like `suffixes`, for a text whose symbols are all distinct."""
        queue = PriorityQueue(self.store, self.top + 1 - self.bounds[::-1])
        for start in range(0, self.text.length, self.block_size):
            positions = np.arange(start, min(start + self.block_size, self.text.length))
            queue.push(np.stack([self.top - self.text[positions], positions]))
        for _, positions in queue.drain(self.block_size):
            yield positions, np.zeros_like(positions)

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in descending order, converting the next level's LCP values from names to symbols."""
        entries, reduced = self._reduce()
        sorted_suffixes = (
            reduced.suffixes()
            if reduced.top <= entries.length
            else reduced._distinct_suffixes()
        )
        prefix_ranges = (
            np.stack([indices, indices + n_names])
            for indices, n_names in sorted_suffixes
        )

        def iter_adjacent_pairs() -> Iterator[np.ndarray]:
            prev_position, carry_lcp = self.text.length, 0
            for _, entry_pairs in entries.joined(
                prefix_ranges, _flatten_pair_positions, 1
            ):
                start_entries, end_entries = entry_pairs.astype(np.int64).reshape(2, -1)
                lms = np.flatnonzero(start_entries & self.common_mask)
                lcp = (end_entries >> self.common_bits) - (
                    start_entries >> self.common_bits
                )
                lcp = np.concatenate(
                    [[carry_lcp], np.minimum(lcp, self.max_common), [self.max_common]]
                )
                minima = np.minimum.reduceat(lcp, np.append(0, lms + 2))
                start_entries = start_entries[lms]
                known_lcp = minima[:-1]
                carry_lcp = minima[-1]
                if lms.size:
                    positions = start_entries >> self.common_bits
                    comparisons = (
                        positions + known_lcp,
                        _shift_right(positions, prev_position) + known_lcp,
                        self.max_common - known_lcp,
                    )
                    yield np.stack(
                        [
                            *comparisons,
                            positions,
                            known_lcp,
                            start_entries & self.common_mask,
                        ]
                    )
                    prev_position = positions[-1]

        fields = (
            np.stack([positions, known_lcp + extra_lcp, run_lengths])
            for _, _, extra_lcp, positions, known_lcp, run_lengths in self._compared(
                iter_adjacent_pairs()
            )
        )
        for block, symbols in self.text.joined(
            fields, lambda block: block[0] - self.n_carried, self.n_carried + 1
        ):
            tuples = self._tuples(block, symbols)
            tuples[KEY] = self.top - tuples[KEY]
            yield tuples


class _InductionPass:
    """One induced sorting pass. A descending pass mirrors the keys, so both directions pop the smallest key first."""

    def __init__(self, level: _RecursionLevel, downwards: bool):
        self.level, self.downwards = level, downwards
        self.queue = PriorityQueue(
            level.store,
            level.top + 1 - level.bounds[::-1] if downwards else level.bounds,
        )
        self._unread = level.no_tuples
        self._last_key = self._last_trace = 0
        self._block_minima = [0]

    def run(
        self, seeds: Iterator[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge sorted `seeds` with the suffixes they induce. Yield tuple blocks with masks of the induced tuples."""
        for low, high in self.queue.ranges():
            queued, range_seeds = self.queue.pop(
                self.level.block_size
            ), self._seeds_below(seeds, high)
            if high - low == 1:
                for tuples in queued:
                    yield self._place(self._close_seams(tuples), low), np.ones(
                        tuples.shape[1], bool
                    )
                for tuples in range_seeds:
                    yield self._place(self._close_seams(tuples), high), np.zeros(
                        tuples.shape[1], bool
                    )
            else:
                queued, range_seeds = (
                    np.hstack([self.level.no_tuples, *blocks])
                    for blocks in (queued, range_seeds)
                )
                if queued.size or range_seeds.size:
                    yield self._settle(queued, range_seeds, high)

    def _seeds_below(
        self, seeds: Iterator[np.ndarray], key: int
    ) -> Iterator[np.ndarray]:
        while self._unread is not None:
            split = np.searchsorted(self._unread[KEY], key)
            if split:
                yield self._unread[:, :split]
            if split < self._unread.shape[1]:
                self._unread = self._unread[:, split:]
                return
            self._unread = next(seeds, None)

    def _preceding_keys(self, tuples: np.ndarray) -> np.ndarray:
        symbols = tuples[BEFORE] & self.level.mask
        return self.level.top - symbols if self.downwards else symbols

    def _predecessors(self, tuples: np.ndarray, indices: np.ndarray) -> np.ndarray:
        level = self.level
        predecessors = tuples.take(indices, axis=1)
        keys = self._preceding_keys(predecessors)
        in_run = np.flatnonzero(keys == predecessors[KEY])
        run_lengths = np.minimum(
            (predecessors[TRACE, in_run] & level.common_mask) + 1, level.max_common
        )
        predecessors[KEY], predecessors[TRACE] = keys, 1
        predecessors[TRACE, in_run] = run_lengths
        predecessors[POSITION] -= 1
        predecessors[BEFORE] >>= level.bits
        exhausted = np.flatnonzero(predecessors[BEFORE] == 0)
        if exhausted.size and level.before_rows > 1:
            predecessors[BEFORE:, exhausted] = np.roll(
                predecessors[BEFORE:, exhausted], -1, axis=0
            )
            exhausted = exhausted[predecessors[BEFORE, exhausted] == 0]
        if exhausted.size:
            predecessors[BEFORE:, exhausted] = level.preceding(
                predecessors[POSITION, exhausted]
            )
        return predecessors

    def _settle(
        self, queued: np.ndarray, seeds: np.ndarray, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process a multi-key range. Each key lists its queued tuples, those induced within the range, then seeds."""
        inputs = np.hstack([queued, seeds])
        is_seed = np.arange(inputs.shape[1]) >= queued.shape[1]
        in_range = self._induced_within(inputs, is_seed, high)
        tuples = np.hstack([queued, in_range, seeds])
        order = radix_argsort(tuples[KEY])
        tuples = self._close_seams(tuples.take(order, axis=1))
        is_induced = order < queued.shape[1] + in_range.shape[1]
        if in_range.size:
            self._raise_inner(
                tuples,
                np.flatnonzero(is_induced & (order >= queued.shape[1])),
                ~is_induced,
                high,
            )
        return self._place(tuples, high), is_induced

    def _raise_inner(
        self,
        tuples: np.ndarray,
        induced_indices: np.ndarray,
        is_seed: np.ndarray,
        high: int,
    ) -> None:
        """Compute the LCP values of tuples induced within their own block.

        The values depend on each other, so they start at 1 and are increased until they reach a fixed point.
        """
        keys = self._preceding_keys(tuples)
        lcp = tuples[COMMON]
        sources = np.flatnonzero((keys < high) & (keys >= tuples[KEY] + is_seed))
        sources = sources[radix_argsort(keys[sources])]
        pairs = np.flatnonzero(
            (np.diff(keys[sources]) == 0) & (np.diff(tuples[KEY, sources]) == 0)
        )
        targets = induced_indices[pairs + 1]
        first = sources[pairs] + 1
        last = sources[pairs + 1]
        while targets.size:
            new_lcp = np.minimum(
                _range_minima(lcp, first, last) + 1, self.level.max_common
            )
            changed = np.append(targets[new_lcp > lcp[targets]], len(lcp))
            lcp[targets] = new_lcp
            stale = changed[np.searchsorted(changed, first)] <= last
            targets = targets[stale]
            first = first[stale]
            last = last[stale]

    def _induced_within(
        self, inputs: np.ndarray, is_seed: np.ndarray, high: int
    ) -> np.ndarray:
        """Return the chains of predecessors whose keys stay below `high`, sorted by key and then by successor rank."""
        keys = self._preceding_keys(inputs)
        heads = np.flatnonzero((keys < high) & (keys >= inputs[KEY] + is_seed))
        if not heads.size:
            return self.level.no_tuples
        layers = [self._predecessors(inputs, heads)]
        links = [np.full(len(heads), -1)]
        successor_keys = [
            (3 * inputs[KEY, heads] + 2 * is_seed[heads]) * len(is_seed) + heads
        ]
        layer_offset = 0
        while (layer := layers[-1]).size:
            keys = self._preceding_keys(layer)
            sources = np.flatnonzero((keys < high) & (keys >= layer[KEY]))
            layers.append(self._predecessors(layer, sources))
            links.append(layer_offset + sources)
            successor_keys.append((3 * layer[KEY, sources] + 1) * len(is_seed))
            layer_offset += layer.shape[1]
        induced = np.hstack(layers)
        link = np.concatenate(links)
        rank = _dense_ranks(
            induced[KEY] * len(link) + _dense_ranks(np.concatenate(successor_keys))
        )
        while rank.max() < len(link) - 1:
            rank = _dense_ranks(rank * len(link) + rank[link] * (link >= 0))
            link = np.where(link >= 0, link[link], -1)
        induced[COMMON] = 1
        return induced.take(radix_argsort(rank), axis=1)

    def _close_seams(self, tuples: np.ndarray) -> np.ndarray:
        """Fix up the LCP values of a sorted block where adjacent tuples were not pushed together.

        A key's last induced suffix and its first seed share only a run of that symbol. For suffixes pushed by
        different blocks, the range minimum also covers the end of the earlier block and the blocks in between.
        """
        bits = self.level.common_bits
        mask = self.level.common_mask
        lcp = tuples[COMMON]
        trace = tuples[TRACE]
        prev_trace = _shift_right(tuples[TRACE], self._last_trace)
        same_key = tuples[KEY] == _shift_right(tuples[KEY], self._last_key)
        self._last_key, self._last_trace = tuples[KEY, -1], trace[-1]
        lcp *= same_key
        first_seeds = np.flatnonzero(same_key & (lcp == 0))
        cross_block = np.flatnonzero(
            (lcp > 1) & ((trace ^ prev_trace) >= 1 << 2 * bits)
        )
        lcp[first_seeds] = np.minimum(
            trace[first_seeds] & mask, prev_trace[first_seeds] & mask
        )
        min_lcp = prev_trace[cross_block] >> bits & mask
        first = (prev_trace[cross_block] >> 2 * bits) + 1
        last = (trace[cross_block] >> 2 * bits) - 1
        if (gaps := np.flatnonzero((first <= last) & (min_lcp > 0))).size:
            low = first[gaps].min()
            minima = np.array(self._block_minima[low : last[gaps].max() + 1])
            min_lcp[gaps] = np.minimum(
                min_lcp[gaps],
                _range_minima(minima, first[gaps] - low, last[gaps] - low),
            )
        lcp[cross_block] = np.minimum(lcp[cross_block], min_lcp + 1)
        return tuples

    def _place(self, tuples: np.ndarray, min_key: int) -> np.ndarray:
        """Push a finished block's predecessors with keys of at least `min_key` onto the queue, and return the block.

        The LCP of two suffixes pushed with the same key is one more than the minimum LCP between the two that
        induced them. A key's first suffix takes that minimum from the start of the block, and its last stores
        the minimum up to the end of the block in TRACE.
        """
        level = self.level
        keys = self._preceding_keys(tuples)
        sources = np.flatnonzero((keys >= min_key) & (keys < level.top))
        sources = sources[radix_argsort(keys[sources])]
        induced = self._predecessors(tuples, sources)
        lcp = np.append(tuples[COMMON], level.max_common)
        if sources.size:
            same_key = induced[KEY] == _shift_right(induced[KEY], 0)
            bucket_ends = np.flatnonzero(np.append(~same_key[1:], True))
            first = np.append(
                same_key * (_shift_right(sources, 0) + 1), sources[bucket_ends] + 1
            )
            minima = _range_minima(
                lcp, first, np.append(sources, np.full(len(bucket_ends), len(lcp) - 1))
            )
            induced[COMMON] = np.minimum(minima[: len(sources)] + 1, level.max_common)
            induced[TRACE] |= len(self._block_minima) << 2 * level.common_bits
            induced[TRACE, bucket_ends] |= minima[len(sources) :] << level.common_bits
            self.queue.push_sorted(induced)
        self._block_minima.append(int(lcp.min()))
        return tuples
