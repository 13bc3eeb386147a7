"""Scalar quantization of dense vectors, and candidate pruning for nearest-neighbor search.

A code stores a vector's residual from a nearby *anchor* in one byte per component, along with the norm
of the quantization error. The distance between two decoded vectors is therefore within a known margin of
the true distance, so a reference can be safely pruned without reading its full-precision vector.

A query's anchor is the pivot of its nearest region. Each region's references are further clustered, in the
task that holds them, into *patches* whose centers serve as their anchors. This second index level is never
collected in one place, so it can grow with the data while the patch size stays constant.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from cellmill.functions.arrays import (
    positions_within_runs,
    to_structured_array,
    salted_hash,
)
from cellmill.functions.vectors import CHUNK_VALUES, to_list_array, to_matrix
from cellmill.operators import regions

PATCHES_SCHEMA = "block int, region_bit bigint, centers binary, codes binary, neighbor_ids array<bigint>"
# `distance` and `least` are upper and lower bounds on the true distance. `depth` is the number of nearer patches.
CANDIDATES_TYPE = (
    "array<struct<distance: double, neighbor_id: bigint, least: double, depth: int>>"
)

_RING_GROWTH_FACTOR = 8


def _code_dtype(width: int) -> np.dtype:
    return np.dtype(
        [
            ("anchor", np.int32),
            ("unit", np.float64),
            ("loss", np.float32),
            ("steps", np.int8, (width,)),
        ]
    )


def encode(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Quantize each vector's residual from its nearest anchor to int8."""
    anchor_idx = regions.find_nearest_pivots(anchors, vectors)
    residuals = vectors - anchors[anchor_idx]
    scales = np.maximum(np.abs(residuals).max(axis=1) / 127, 1e-150)
    codes = to_structured_array(
        _code_dtype(vectors.shape[1]),
        anchor_idx,
        scales,
        0,
        np.rint(residuals / scales[:, None]),
    )
    codes["loss"] = 1.001 * np.linalg.norm(
        (vectors - decode(anchors, codes)[0]) / scales[:, None], axis=1
    )
    return codes


def decode(anchors: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the reconstructed vectors and an upper bound on the reconstruction error of each."""
    return (
        anchors[codes["anchor"]] + codes["unit"][:, None] * codes["steps"],
        codes["unit"] * codes["loss"],
    )


def code_column(anchors: np.ndarray, vectors: np.ndarray) -> pa.Array:
    """Encode the vectors as an Arrow binary array with one code per vector."""
    codes = encode(anchors, vectors)
    return pa.Array.from_buffers(
        pa.binary(codes.itemsize), len(codes), [None, pa.py_buffer(codes)]
    ).cast(pa.binary())


def build_patches(references: pa.Table, patch_rows: int) -> pa.Table:
    """Cluster and encode the references of one region in one block into a single `PATCHES_SCHEMA` row."""
    ids = references["neighbor_id"].to_numpy()
    hash_order = np.lexsort((ids, salted_hash(ids)))
    vectors = to_matrix(references["vector"])[hash_order]
    centers = regions.choose_pivots(vectors, math.ceil(len(ids) / patch_rows))
    data_columns = (
        [centers.tobytes()],
        [encode(centers, vectors).tobytes()],
        [ids[hash_order]],
    )
    group_key = references.select(["block", "region_bit"])[:1]
    return pa.table(
        [*group_key.columns, *data_columns],
        [*group_key.column_names, "centers", "codes", "neighbor_ids"],
    )


class _CandidateLists:
    """Tracks each query's candidate neighbors and its `reach`, an upper bound on its `k`-th nearest distance."""

    def __init__(self, reach: np.ndarray, k: int):
        self.reach, self.k = reach.copy(), k
        self._found = [
            (
                np.empty(0, int),
                np.empty(0),
                np.empty(0, int),
                np.empty(0),
                np.empty(0, np.int32),
            )
        ]

    def add(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        distances: np.ndarray,
        margins: np.ndarray,
        depths: np.ndarray,
    ) -> None:
        # Round the bounds outward to a few digits, which also makes them cheap to shuffle.
        resolution = np.ldexp(1.0, np.frexp(margins + 1e-9 * distances + 1e-300)[1] - 5)
        upper = np.floor((distances + margins) / resolution + 1.5)
        lower = np.floor((distances - margins) / resolution - 0.5)
        self._found.append((rows, upper * resolution, ids, lower * resolution, depths))

    def narrow(self) -> None:
        rows, upper, _, lower, _ = columns = list(
            map(np.concatenate, zip(*self._found))
        )
        order = np.lexsort((upper, rows))
        kth_idx = order[positions_within_runs(rows[order]) == self.k - 1]
        self.reach[rows[kth_idx]] = np.minimum(
            self.reach[rows[kth_idx]], upper[kth_idx]
        )
        keep_idx = order[lower[order] <= self.reach[rows[order]]]
        self._found = [tuple(column[keep_idx] for column in columns)]

    def as_column(self) -> pa.Array:
        rows, *fields = self._found[0]
        candidates = pa.StructArray.from_arrays(
            fields, ["distance", "neighbor_id", "least", "depth"]
        )
        return to_list_array(candidates, np.bincount(rows, minlength=len(self.reach)))


class _DecodedRegion:
    """The decoded references of one `PATCHES_SCHEMA` row, grouped by patch."""

    def __init__(self, row: pa.Table, width: int):
        self.bit = row["region_bit"][0].as_py()
        self._ids = row["neighbor_ids"][0].values.to_numpy()
        self._centers = np.frombuffer(row["centers"][0].as_py()).reshape(-1, width)
        codes = np.frombuffer(row["codes"][0].as_buffer(), _code_dtype(width))
        points, self._margins = decode(self._centers, codes)
        self._sizes = np.bincount(codes["anchor"], minlength=len(self._centers))
        self._members = np.split(
            codes["anchor"].argsort(kind="stable"), self._sizes.cumsum()[:-1]
        )
        self._tiles = {
            patch: regions.ReferenceBlock(points[self._members[patch]])
            for patch in np.flatnonzero(self._sizes)
        }

    def screen(
        self,
        candidates: _CandidateLists,
        rows: np.ndarray,
        points: np.ndarray,
        margins: np.ndarray,
        n_patches: np.ndarray,
    ) -> None:
        """Probe each point's `n_patches` nearest patches, or more if needed to cover k references.

        Nearer patches are probed first to tighten the search radius early.
        """
        order = regions.squared_distances(points, self._centers).argsort(
            axis=1, kind="stable"
        )
        depths = order.argsort(axis=1).astype(np.int32)
        n_patches = np.maximum(
            n_patches,
            1 + (self._sizes[order].cumsum(axis=1) < candidates.k).sum(axis=1),
        )
        rings = np.where(
            depths < n_patches[:, None],
            np.ceil(np.emath.logn(_RING_GROWTH_FACTOR, depths + 1)),
            -1,
        )
        for ring in range(int(rings.max()) + 1):
            for patch, tile in self._tiles.items():
                members, patch_queries = self._members[patch], np.flatnonzero(
                    rings[:, patch] == ring
                )
                chunk_size = 1 + CHUNK_VALUES // max(tile.references.shape)
                for chunk in (
                    patch_queries[start : start + chunk_size]
                    for start in range(0, len(patch_queries), chunk_size)
                ):
                    tolerance = 2 * (margins[chunk] + self._margins[members].max())
                    chunk_idx, tile_idx, distances = tile.near(
                        points[chunk],
                        candidates.k,
                        candidates.reach[rows[chunk]],
                        tolerance,
                    )
                    query_idx = chunk[chunk_idx]
                    reference_idx = members[tile_idx]
                    pair_margins = margins[query_idx] + self._margins[reference_idx]
                    candidates.add(
                        rows[query_idx],
                        self._ids[reference_idx],
                        distances,
                        pair_margins,
                        depths[query_idx, patch],
                    )
            candidates.narrow()


def screen(queries: pa.Table, block: pa.Table, pivots: np.ndarray, k: int) -> pa.Array:
    """Return a `CANDIDATES_TYPE` list for each query's `code`, searching one block's `PATCHES_SCHEMA` rows.

    A query searches the regions in its `region_bits`, probing `n_patches` in each, within the radius `reach`.
    Its candidates are guaranteed to include its k nearest neighbors among the references searched.
    """
    width = pivots.shape[1]
    results = [_CandidateLists(np.empty(0), k).as_column()]
    block = block.sort_by("region_bit")
    block_regions = [
        _DecodedRegion(block[row : row + 1], width) for row in range(len(block))
    ]
    for batch in queries.combine_chunks().to_batches(
        1 + CHUNK_VALUES // (width + 8 * k)
    ):
        points, margins = decode(
            pivots,
            np.frombuffer(b"".join(batch["code"].to_pylist()), _code_dtype(width)),
        )
        candidates = _CandidateLists(batch["reach"].to_numpy(), k)
        n_patches = batch["n_patches"].to_numpy()
        for region in block_regions:
            if len(
                rows := np.flatnonzero(batch["region_bits"].to_numpy() & region.bit)
            ):
                region.screen(
                    candidates, rows, points[rows], margins[rows], n_patches[rows]
                )
        results.append(candidates.as_column())
    return pa.concat_arrays(results)
