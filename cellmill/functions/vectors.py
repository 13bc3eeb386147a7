"""Vector columns, and their passage to and from numpy inside tasks.

A vector column is either dense, `array<double>`, or sparse,
`struct<size: int, indices: array<int>, values: array<double>>`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.types import ArrayType

# A task expands vectors to at most this many numbers, and this many rows, at a time.
CHUNK_VALUES = 2_000_000
CHUNK_ROWS = 2048


def is_dense(frame: DataFrame, column: str = "vector") -> bool:
    """Whether a vector column is dense."""
    return isinstance(frame.schema[column].dataType, ArrayType)


def vector_size(frame: DataFrame, column: str = "vector") -> Column:
    """The length of the vectors in a dense or sparse column."""
    return size(column) if is_dense(frame, column) else col(f"{column}.size")


def stored_size(frame: DataFrame, column: str = "vector") -> Column:
    """How many values the vectors in a dense or sparse column hold."""
    return size(column if is_dense(frame, column) else f"{column}.indices")


def _is_sparse(vectors: pa.Array) -> bool:
    return pa.types.is_struct(vectors.type)


def _get_vector_width(vectors: pa.Array, row: int = 0) -> int:
    return (
        vectors.field("size")[row].as_py() if _is_sparse(vectors) else len(vectors[row])
    )


def nonzeros(vectors: pa.Array) -> tuple[tuple[int, int], np.ndarray, np.ndarray]:
    """Equally long vectors as the shape of their matrix, and flat positions and values within it."""
    shape = len(vectors), _get_vector_width(vectors)
    if not _is_sparse(vectors):
        return shape, np.arange(shape[0] * shape[1]), vectors.flatten().to_numpy()
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_starts = np.repeat(
        shape[1] * np.arange(shape[0], dtype=np.int32),
        indices.value_lengths().to_numpy(),
    )
    return shape, row_starts + indices.flatten().to_numpy(), values.flatten().to_numpy()


def densify(
    shape: tuple[int, int], positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The inverse of `nonzeros`."""
    matrix = np.zeros(shape)
    matrix.ravel()[positions] = values
    return matrix


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more equally long vectors as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if _is_sparse(vectors):
        return densify(*nonzeros(vectors))
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), _get_vector_width(vectors))
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as a list column."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a dense vector column."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def divided(divisors: np.ndarray | None, vectors: pa.Array) -> pa.Array:
    """Sparse vectors with each value over the divisor of its component, if there are any."""
    if divisors is None:
        return vectors
    indices = vectors.field("indices")
    values = vectors.field("values")
    quotients = values.flatten().to_numpy() / divisors[indices.flatten().to_numpy()]
    fields = [
        vectors.field("size"),
        indices,
        to_list_array(quotients, indices.value_lengths().to_numpy()),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "indices", "values"])


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def chunks_by_key(
    keys: pa.Array, vectors: pa.Array, min_width: int = 1
) -> Iterator[tuple[str, np.ndarray]]:
    """The row numbers that share a key, in chunks that are safe to expand to their width or to `min_width`."""
    encoded = keys.dictionary_encode()
    for code, key in enumerate(encoded.dictionary.to_pylist()):
        rows = np.flatnonzero(encoded.indices.to_numpy() == code)
        step = min(
            CHUNK_ROWS,
            1 + CHUNK_VALUES // max(min_width, _get_vector_width(vectors, rows[0])),
        )
        for start in range(0, len(rows), step):
            yield key, rows[start : start + step]
