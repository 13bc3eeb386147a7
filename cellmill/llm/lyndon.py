"""Compute Lyndon arrays with the first phase of Baier's suffix sorting algorithm, and use them to find runs.

This phase (Baier, "Linear-time Suffix Sorting", 2016) partitions the positions of a text into ordered groups
that share a *context*, initially a single symbol. Groups are processed in descending order. Each chain of
adjacent members is appended to the context on its left, whose position then moves to a new group directly
above its old one. Once a position is processed, its context is the longest Lyndon word starting there, so the
Lyndon array is built without sorting any suffixes.

Under one of two opposite alphabet orders, the Lyndon roots of a run are longest Lyndon words (Bannai
et al., "The 'Runs' Theorem", 2017). Extending each chain of roots in both directions therefore finds every run.

A text is an array of positive symbols, split into *segments* by zero sentinels, with a sentinel at each end.
Each vectorized step processes the highest remaining group of every segment.
"""

from __future__ import annotations

import numpy as np

from cellmill.llm.batches import ranges, stable_argsort

_MAX_COMPARISONS_PER_BATCH = 2**20


def _blocks_from_start_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of the blocks that begin where `is_start` is true."""
    bounds = np.concatenate([is_start, [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _find_equal_key_blocks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _blocks_from_start_mask(np.concatenate([[True], keys[1:] != keys[:-1]]))


class _SuffixGroups:
    """Ordered groups of positions. Each covers a range of suffix array slots and uses the first slot as its id.

    A group's member list is written once, on creation; members that have since moved are filtered out on read.
    """

    def __init__(self, keys: np.ndarray):
        self.of, self._stop, self._list_start, self._list_size, self.below = np.empty(
            (5, len(keys) + 1), np.int64
        )
        self._lists = np.empty(2 * len(keys), np.int64)
        self._n_listed = 0
        positions = stable_argsort(keys)
        starts, sizes = _find_equal_key_blocks(keys[positions])
        self._found(starts, positions, starts, sizes)

    def _found(
        self,
        group_ids: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[positions] = group_ids.repeat(sizes)
        self._stop[group_ids], self.below[group_ids + sizes] = (
            group_ids + sizes,
            group_ids,
        )
        self._list_start[group_ids], self._list_size[group_ids] = (
            self._n_listed + starts,
            sizes,
        )
        self._lists[self._n_listed : self._n_listed + len(positions)] = positions
        self._n_listed += len(positions)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the positions in each of the given groups, from left to right."""
        sizes = self._list_size[group_ids]
        candidates = self._lists[ranges(self._list_start[group_ids], sizes)]
        return candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def lift(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move positions into new groups directly above their old ones, one per (old group, rank) pair."""
        keys = self.of[positions] * (ranks.max() + 1) + ranks
        order = stable_argsort(keys)
        positions = positions[order]
        starts, sizes = _find_equal_key_blocks(keys[order])
        source_ids = self.of[positions]
        old_ids = source_ids[starts]
        new_ids = self._stop[old_ids] - (
            source_ids.searchsorted(old_ids, "right") - starts
        )
        np.minimum.at(self._stop, old_ids, new_ids)
        old_ids = old_ids[self._stop[old_ids] > old_ids]
        self.below[self._stop[old_ids]] = old_ids
        self._found(new_ids, positions, starts, sizes)


def compute_lyndon_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per position, the length of the longest Lyndon word starting there within its segment, and its group id.

    Within a segment, group ids compare the same way as those words. Values at sentinel positions are undefined.
    """
    groups = _SuffixGroups(np.cumsum(text == 0) * (text.max() + 1) + text)
    lengths = np.ones(len(text), np.int64)
    prev_positions = np.arange(len(text)) - 1
    # Each segment starts with a sentinel, which is its lowest group, so every chain has a context to append to.
    sentinels = np.flatnonzero(text == 0)
    lowest_groups = sentinels[:-1]
    current_groups = groups.below[sentinels[1:]]
    while (is_active := current_groups > lowest_groups).any():
        lowest_groups = lowest_groups[is_active]
        current_groups = current_groups[is_active]
        members = groups.members(current_groups)
        chain_starts, n_repeats = _blocks_from_start_mask(
            groups.of[prev_positions[members]] != groups.of[members]
        )
        heads = members[chain_starts]
        parents = prev_positions[heads]
        ends = heads + n_repeats * lengths[heads]
        lengths[parents], prev_positions[ends] = ends - parents, parents
        groups.lift(parents, n_repeats)
        current_groups = groups.below[current_groups]
    return lengths, groups.of[:-1].copy()


def longest_common_extensions(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, direction: int
) -> np.ndarray:
    """Count the matching symbols from each pair of positions, scanning right (1) or left (-1) up to a sentinel.

    For pairs that still match, the comparison window doubles at each step.
    """
    match_lengths, pending, width = (
        np.zeros(len(first), np.int64),
        np.arange(len(first)),
        1,
    )
    while len(pending):
        offsets = direction * (match_lengths[pending, None] + np.arange(width))
        window_a, window_b = (
            text.take(positions[pending, None] + offsets, mode="clip")
            for positions in (first, second)
        )
        n_matched = np.logical_and.accumulate(
            (window_a == window_b) & (window_a > 0), axis=1
        ).sum(axis=1)
        match_lengths[pending] += n_matched
        pending = pending[n_matched == width]
        width = min(2 * width, 1 + _MAX_COMPARISONS_PER_BATCH // (1 + len(pending)))
    return match_lengths


def _find_lyndon_rooted_runs(
    text: np.ndarray, min_exponent: int, min_length: int
) -> np.ndarray:
    """Find the runs whose roots are longest Lyndon words under the numeric order of the symbols in `text`."""
    lengths, groups = compute_lyndon_groups(text)
    roots = stable_argsort(groups)
    roots = roots[text[roots] > 0]
    continues_chain = (groups[roots[1:]] == groups[roots[:-1]]) & (
        np.diff(roots) == lengths[roots[1:]]
    )
    chain_starts, n_repeats = _blocks_from_start_mask(
        np.append(True, ~continues_chain)[: len(roots)]
    )
    # The left and right extensions are each shorter than one period.
    is_candidate = n_repeats >= min_exponent - 1
    heads = roots[chain_starts[is_candidate]]
    n_repeats = n_repeats[is_candidate]
    periods = lengths[heads]
    starts = heads - longest_common_extensions(text, heads - 1, heads + periods - 1, -1)
    ends = heads + n_repeats * periods
    ends += longest_common_extensions(text, ends - periods, ends, 1)
    runs = np.column_stack([starts, periods, ends - starts])
    return runs[ends - starts >= np.maximum(min_length, min_exponent * periods)]


def find_runs(text: np.ndarray, min_exponent: int, min_length: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for the maximal repetitions that meet `min_exponent` and `min_length`."""
    inverted_text = np.where(text > 0, text.max() + 1 - text, 0)
    runs_per_order = [
        _find_lyndon_rooted_runs(symbols, min_exponent, min_length)
        for symbols in (text, inverted_text)
    ]
    return np.unique(np.concatenate(runs_per_order), axis=0)
