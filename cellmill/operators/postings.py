"""Exact neighbor search among sparse vectors, with work and memory that don't grow with the number of genes.

Two cells differ by their own lengths and by the genes that both detect. For most genes few cells do, so an
inverted index lists for each gene the cells that have it, and a query reads only the postings of its own
genes. The few frequent genes, whose lists would hold nearly every cell, are one small matrix product instead.

Norms bound what has not been computed yet. A cell's *outline*, its length within each of a few sets of
genes, decides which blocks it visits at all. A query passes over a band of cells whose lengths differ from
its own by more than its reach, and skips the postings if not even a perfect match there could help.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmill.functions.arrays import order_of, rows_of, run_starts, spans
from cellmill.functions.vectors import CHUNK_VALUES
from cellmill.operators.regions import k_best, kth_smallest, precision_for

OUTLINE_WIDTH = 32
# At most this many genes count as frequent. In rarer ones than this share, postings beat the matrix product.
MAX_FREQUENT = 2048
_FREQUENT_SHARE = 0.06


class Entries(NamedTuple):
    """The stored values of some sparse vectors, row after row."""

    n_rows: int
    rows: np.ndarray
    genes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> Entries:
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        genes = vectors.field("indices")
        values = vectors.field("values")
        rows = np.repeat(np.arange(len(vectors)), genes.value_lengths().to_numpy())
        return cls(
            len(vectors), rows, genes.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def where(self, chosen: np.ndarray) -> Entries:
        return Entries(
            self.n_rows, self.rows[chosen], self.genes[chosen], self.values[chosen]
        )

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, self.n_rows)


def outlines(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Each vector's length within each of a few sets of genes. Outlines are never farther apart than their vectors."""
    entries = Entries.of(vectors)
    places = entries.rows * OUTLINE_WIDTH + entries.genes % OUTLINE_WIDTH
    return np.sqrt(
        np.bincount(places, entries.values**2, entries.n_rows * OUTLINE_WIDTH)
    ).reshape(-1, OUTLINE_WIDTH)


def _in_chunks(sizes: np.ndarray) -> list[np.ndarray]:
    """Item numbers in consecutive chunks, of whose sizes only the last can take the sum beyond a fixed limit."""
    return np.split(
        np.arange(len(sizes)),
        run_starts(8 * (sizes.cumsum() - sizes) // CHUNK_VALUES)[1:],
    )


class PostingIndex:
    """A band of sparse reference vectors, prepared for exact search.

    Bounds on all distances, with room for the worst rounding error, narrow the field. The few pairs that
    remain are measured gene by gene in double precision, so equal vectors tie exactly.
    """

    def __init__(self, references: Entries):
        self._references = references
        self._norms = references.squared_norms()
        n_cells = np.bincount(references.genes)
        frequent = np.flatnonzero(n_cells > _FREQUENT_SHARE * references.n_rows)
        self.frequent = frequent[
            np.argsort(-n_cells[frequent], kind="stable")[:MAX_FREQUENT]
        ]
        # Both lookups end with an entry for all higher genes.
        self._column = np.full(len(n_cells) + 1, -1, np.int16)
        self._column[self.frequent] = np.arange(len(self.frequent))
        self._n_postings = np.where(self._column < 0, np.append(n_cells, 0), 0)
        self._first_posting = self._n_postings.cumsum() - self._n_postings

        self._matrix, rare = self._split(references)
        self._postings = rare.where(order_of(rare.genes))
        self._rare_lengths = np.sqrt(rare.squared_norms())
        self.n_postings_read = 0

    def _split(self, vectors: Entries) -> tuple[np.ndarray, Entries]:
        """The frequent genes as a matrix, and the entries of all others."""
        columns = self._column.take(vectors.genes, mode="clip")
        matrix = np.zeros(
            (vectors.n_rows, len(self.frequent) + 1),
            precision_for(vectors.squared_norms()),
        )
        matrix[vectors.rows, columns] = vectors.values
        return matrix[:, :-1], vectors.where(columns < 0)

    def _rare_products(self, rare: Entries) -> np.ndarray:
        """The products of queries and references over the rare genes, from the postings."""
        firsts, sizes = (
            lookup.take(rare.genes, mode="clip")
            for lookup in (self._first_posting, self._n_postings)
        )
        products = np.zeros((rare.n_rows, len(self._norms)))
        for chunk in _in_chunks(sizes):
            read = spans(firsts[chunk], sizes[chunk])
            pairs = (
                np.repeat(rare.rows[chunk] * len(self._norms), sizes[chunk])
                + self._postings.rows[read]
            )
            terms = (
                np.repeat(rare.values[chunk], sizes[chunk])
                * self._postings.values[read]
            )
            np.add.at(products.ravel(), pairs, terms)
        self.n_postings_read += int(sizes.sum())
        return products

    def _candidates(
        self, queries: Entries, k: int, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        own = queries.squared_norms()
        error = 4 * (len(self.frequent) + 4) * float(np.finfo(np.float32).eps)
        limit = reach**2 + 1e-30
        most_alike = np.clip(own, self._norms.min(), self._norms.max())
        asking = np.flatnonzero(
            (1 - error) * (own + most_alike) - 2 * np.sqrt(own * most_alike) <= limit
        )
        (matrix, rare), limit = self._split(queries), limit[asking, None]

        lengths = own[asking, None] + self._norms
        lower = (1 - error) * lengths - 2 * (matrix[asking] @ self._matrix.T)
        at_best = lower - np.outer(
            2 * np.sqrt(rare.squared_norms()[asking]), self._rare_lengths
        )
        is_open = (at_best <= limit).any(axis=1)
        asking = asking[is_open]
        lengths = lengths[is_open]
        limit = limit[is_open]

        lower = (
            lower[is_open]
            - 2 * self._rare_products(rare.where(np.isin(rare.rows, asking)))[asking]
        )
        if len(self._norms) >= k:
            limit = np.minimum(
                limit, kth_smallest(lower + 2 * error * lengths, k)[:, None] + 1e-30
            )
        rows, columns = np.divmod(np.flatnonzero(lower <= limit), len(self._norms))
        return asking[rows], columns

    def _distances(
        self, queries: Entries, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """The distances of pairs, by merging the entries of both sides."""
        (ours, our_pairs), (theirs, their_pairs) = rows_of(queries.rows, rows), rows_of(
            self._references.rows, columns
        )
        genes = np.append(queries.genes[ours], self._references.genes[theirs])
        keys = (
            np.append(our_pairs, their_pairs) * (width := int(genes.max(initial=0)) + 1)
            + genes
        )
        order = order_of(keys)
        starts = run_starts(keys[order])
        gaps = np.add.reduceat(
            np.append(queries.values[ours], -self._references.values[theirs])[order],
            starts,
        )
        return np.sqrt(np.bincount(keys[order[starts]] // width, gaps**2, len(rows)))

    def closest(
        self, queries: Entries, k: int, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's `k` closest within its reach, as (query, reference, distance) in order, ties to the earlier."""
        rows, columns = self._candidates(queries, k, reach)
        n_own, n_theirs = (
            np.bincount(side.rows, minlength=side.n_rows)
            for side in (queries, self._references)
        )
        chunks = _in_chunks(n_own[rows] + n_theirs[columns])
        distances = [
            self._distances(queries, rows[chunk], columns[chunk]) for chunk in chunks
        ]
        return k_best(rows, columns, np.concatenate(distances), k)
