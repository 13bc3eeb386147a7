"""Broadcast fitted models to the executors and apply them to vectors.

There is one model per key, such as a dataset or a fold. A model's size depends on the number of
genes or features, never on the number of cells.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from cellmill.functions.vectors import CHUNK_VALUES, chunks_by_key, to_matrix
from cellmill.operators.joins import union_all
from cellmill.workspace import materialize

BROADCAST_BYTES = 256 * 2**20


def serialize_model_chunks(models: Mapping[str, Any]) -> Iterator[dict[str, bytes]]:
    """Serialize the models and yield them in one or more chunks, each small enough to broadcast."""
    chunk, chunk_bytes = {}, 0
    for key, model in models.items():
        data = cloudpickle.dumps(model)
        if chunk and chunk_bytes + len(data) > BROADCAST_BYTES:
            yield chunk
            chunk, chunk_bytes = {}, 0
        chunk[key], chunk_bytes = data, chunk_bytes + len(data)
    yield chunk


def make_model_loader(broadcast_models: Broadcast) -> Callable[[str], Any]:
    """Return a function, for use within a task, that lazily deserializes and caches models by key."""
    return cache(lambda key: pickle.loads(broadcast_models.value[key]))


def _slice_batches(
    batches: Iterator[tuple[pa.Array, ...]], n_rows: int
) -> Iterator[list[pa.Array]]:
    for columns in batches:
        for start in range(0, len(columns[0]), n_rows):
            yield [column.slice(start, n_rows) for column in columns]


def apply_models(
    rows: DataFrame,
    key: Column | str,
    models: Mapping[str, Any],
    function: Callable[..., pa.Array],
    output: str,
    *extra_columns: Column | str,
    working_width: int = 1,
    output_width: int = 1,
    expand: Callable[[pa.Array], np.ndarray] = to_matrix,
) -> DataFrame:
    """Apply the model for each row's key to its `vector`. Rows without a model are dropped.

    `function(model, matrix, *extra_columns)` receives a chunk of vectors as a matrix and the extra columns
    as NumPy arrays, and returns one value per row. `output` is the name and type of the new column.
    Set `working_width` if the function holds many values per row in memory, so that it gets smaller chunks.
    Set `output_width` if it returns many values per row, so that results are emitted in small batches.
    `expand` converts the vectors to the matrix; by default it includes every component.
    """
    output_name, output_type = output.split(maxsplit=1)
    key = col(key) if isinstance(key, str) else key

    def apply_model_chunk(model_chunk: dict[str, bytes]) -> DataFrame:
        broadcast_models = rows.sparkSession.sparkContext.broadcast(model_chunk)

        def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            load_model = make_model_loader(broadcast_models)
            for keys, vectors, *extras in _slice_batches(
                batches, 1 + CHUNK_VALUES // output_width
            ):
                row_order, results = [], []
                for chunk_key, row_indices in chunks_by_key(
                    keys, vectors, working_width
                ):
                    inputs = expand(vectors.take(row_indices)), *(
                        extra.to_numpy()[row_indices] for extra in extras
                    )
                    results.append(function(load_model(chunk_key), *inputs))
                    row_order.append(row_indices)
                yield pa.concat_arrays(results).take(
                    np.argsort(np.concatenate(row_order))
                )

        # Mark the UDF nondeterministic so the optimizer evaluates it once instead of duplicating it in filters.
        apply_udf = arrow_udf(apply, output_type).asNondeterministic()
        return rows.where(key.isin(list(model_chunk))).withColumn(
            output_name, apply_udf(key, "vector", *extra_columns)
        )

    chunk_outputs = [
        apply_model_chunk(model_chunk) for model_chunk in serialize_model_chunks(models)
    ]
    return (
        chunk_outputs[0]
        if len(chunk_outputs) == 1
        else union_all(map(materialize, chunk_outputs))
    )
