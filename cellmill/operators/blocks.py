"""Iterative model fitting as a series of distributed aggregations.

A fit is a generator. It yields a function that computes a statistic on one block of its rows, receives
that statistic summed over all its blocks, and finally returns its model. Rows stay on the executors; the
driver collects only one model-sized sum per fit. Multiple fits, such as cross-validation folds, share
each pass over the data. A fit with a single block runs the same steps inside one task. A fit with only
a few blocks can do so too, which avoids launching a Spark job for every step.
"""

from __future__ import annotations

import json
import math
import pickle
import uuid
from collections.abc import Callable, Generator, Iterator, Mapping
from itertools import accumulate, groupby, islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod

from cellmill.functions.scalars import lookup_by_group
from cellmill.functions.vectors import to_list_array
from cellmill.operators.fitted import serialize_model_chunks, make_model_loader
from cellmill.workspace import checkpoint, single_row_batches

# Maximum number of fits per pass. Limits how many model parameters are in memory at once.
MAX_CONCURRENT_FITS = 24
# Large statistics are split into slices of this many values so that tasks can sum them in parallel.
MAX_VALUES_PER_SLICE = 2**16

_SERIALIZED_BLOCK_SCHEMA = "key string, data binary"


class BlockTransform(NamedTuple):
    """A step that a fit yields instead of a statistic to replace each of its blocks with `of_block(*block)`."""

    of_block: Callable[..., tuple]


Model = TypeVar("Model")
Statistic = Callable[..., tuple]
"""Maps the arrays of one block to a tuple of scalars or arrays that can be summed across blocks."""
Fit = Generator[Statistic | BlockTransform, tuple | None, Model]


def fit_in_blocks(
    rows: DataFrame,
    n_blocks: Mapping[str, int],
    to_block: Callable[[str, pa.Table], tuple],
    fits: Mapping[str, Callable[[], Fit[Model]]],
    max_concurrent_fits: int = MAX_CONCURRENT_FITS,
    task_blocks: int = 1,
) -> dict[str, Model]:
    """Partition each `key`'s rows into blocks by the `draw` hash column and run that key's fit on them.

    Fits with at most `task_blocks` blocks run inside a single task.
    """

    def fit_locally(key: str, table: pa.Table) -> Model:
        block_ids = table["draw"].to_numpy() % n_blocks[key]
        block_tables = (
            (table.filter(block_ids == block_id) for block_id in np.unique(block_ids))
            if block_ids.any()
            else [table]
        )
        fit, blocks, step_result = (
            fits[key](),
            [to_block(key, block_table) for block_table in block_tables],
            None,
        )
        try:
            while True:
                if isinstance(step := fit.send(step_result), BlockTransform):
                    blocks, step_result = [
                        step.of_block(*block) for block in blocks
                    ], None
                else:
                    step_result = _total(step(*block) for block in blocks)
        except StopIteration as stop:
            return stop.value

    def serialize_block(table: pa.Table) -> pa.Table:
        key = table["key"][0].as_py()
        return pa.table(_packed(key, to_block(key, table)))

    models = fit_in_tasks(
        rows, [key for key in fits if n_blocks[key] <= task_blocks], fit_locally
    )
    pending_keys = (key for key in fits if n_blocks[key] > task_blocks)
    while keys := list(islice(pending_keys, max_concurrent_fits)):
        blocks = _partition_by_block(
            rows, {key: n_blocks[key] for key in keys}
        ).applyInArrow(serialize_block, _SERIALIZED_BLOCK_SCHEMA)
        with single_row_batches(rows.sparkSession):
            models |= _run_batched_fits(blocks, {key: fits[key]() for key in keys})
    return models


def fit_in_tasks(
    rows: DataFrame, keys: list[str], fit: Callable[[str, pa.Table], Model]
) -> dict[str, Model]:
    """Run `fit(key, rows)` for each key in its own task. The caller must limit the number of rows per `key`."""

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        key = table["key"][0].as_py()
        return pa.table(_packed(key, fit(key, table)))

    serialized_models = (
        _partition_by_block(rows, dict.fromkeys(keys, 1))
        .applyInArrow(fit_and_serialize, _SERIALIZED_BLOCK_SCHEMA)
        .collect()
        if keys
        else []
    )
    return {key: pickle.loads(data) for key, data in serialized_models}


def _partition_by_block(rows: DataFrame, n_blocks: Mapping[str, int]) -> GroupedData:
    block_offsets = dict(zip(n_blocks, accumulate(n_blocks.values(), initial=0)))
    block_id = lookup_by_group("key", block_offsets) + pmod(
        "draw", lookup_by_group("key", n_blocks).cast("long")
    )
    total_blocks = sum(n_blocks.values())
    n_tasks = max(
        min(total_blocks, rows.sparkSession.sparkContext.defaultParallelism),
        total_blocks // 16,
        len(n_blocks),
    )
    with_block_id = rows.where(col("key").isin(list(n_blocks))).withColumn(
        "block", block_id.cast("int")
    )
    return with_block_id.repartitionById(n_tasks, "block").groupBy("block")


def _total(statistics: Iterator[tuple]) -> tuple:
    """Sum statistics term by term, holding at most one in memory besides the running total."""
    total = list(next(statistics))
    for terms in map(list, statistics):
        for i in range(len(total)):
            total[i] = np.add(total[i], terms.pop(0))
    return tuple(total)


def _packed(key: str, value: object) -> pa.RecordBatch:
    return pa.record_batch({"key": [key], "data": [cloudpickle.dumps(value)]})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, tuple]]:
    for batch in batches:
        for key, data in zip(batch["key"], batch["data"]):
            yield key.as_py(), pickle.loads(data.as_buffer())


def _run_batched_fits(
    blocks: DataFrame, fits: dict[str, Fit[Model]]
) -> dict[str, Model]:
    models, step_results = {}, {}
    # A unique literal stops Spark from sharing one cache between identical plans, where either could unpersist it.
    blocks = blocks.withColumn("owner", lit(uuid.uuid4().hex)).persist()
    try:
        # Populate the cache now: building the blocks during the first pass would need a second Python worker per core.
        blocks.count()
        while len(models) < len(fits):
            statistics, transforms = {}, {}
            for key in sorted(fits.keys() - models.keys()):
                try:
                    step = fits[key].send(step_results.get(key))
                    (transforms if isinstance(step, BlockTransform) else statistics)[
                        key
                    ] = step
                except StopIteration as stop:
                    models[key] = stop.value
            step_results = dict(
                total
                for chunk in serialize_model_chunks(statistics)
                if chunk
                for total in _add_up(blocks, chunk)
            )
            for chunk in filter(None, serialize_model_chunks(transforms)):
                previous_blocks, blocks = (
                    blocks,
                    _transform_blocks(blocks, chunk).persist(),
                )
                previous_blocks.unpersist()
    finally:
        blocks.unpersist()
    return models


def _transform_blocks(blocks: DataFrame, transforms: dict[str, bytes]) -> DataFrame:
    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, block in _unpacked(batches):
            yield _packed(
                key,
                (
                    pickle.loads(transforms[key]).of_block(*block)
                    if key in transforms
                    else block
                ),
            )

    return checkpoint(blocks.mapInArrow(apply_transforms, _SERIALIZED_BLOCK_SCHEMA))


def _iter_statistic_slices(key: str, terms: tuple) -> Iterator[pa.RecordBatch]:
    """Yield a statistic as rows of flattened slices, one term at a time to avoid copying all of it at once."""
    shapes = json.dumps([np.shape(term) for term in terms])
    offset = 0
    for term in filter(np.size, terms):
        flat = np.ravel(term).astype(float, copy=False)
        starts = np.arange(0, len(flat), MAX_VALUES_PER_SLICE)
        key_columns = {
            "key": [key] * len(starts),
            "shapes": [shapes] * len(starts),
            "start": offset + starts,
        }
        yield pa.record_batch(
            key_columns
            | {"values": to_list_array(flat, np.diff(starts, append=len(flat)))}
        )
        offset += len(flat)


def _add_up(
    blocks: DataFrame, statistics: dict[str, bytes]
) -> Iterator[tuple[str, tuple]]:
    """Sum each key's statistic over its blocks. Each task computes partial sums, which Spark then aggregates."""
    broadcast_statistics = blocks.sparkSession.sparkContext.broadcast(statistics)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_statistic = make_model_loader(broadcast_statistics)
        for key, key_blocks in groupby(_unpacked(batches), key=lambda item: item[0]):
            if key in broadcast_statistics.value:
                yield from _iter_statistic_slices(
                    key, _total(load_statistic(key)(*block) for _, block in key_blocks)
                )

    slices = blocks.mapInArrow(
        compute_partial_sums,
        "key string, shapes string, start long, values array<double>",
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("values"))).alias(
        "values"
    )
    try:
        totals = (
            slices.groupBy("key", "shapes", "start")
            .agg(vector_sum)
            .toArrow()
            .to_pandas()
        )
    finally:
        broadcast_statistics.destroy()
    for (key, shapes), key_slices in totals.sort_values("start").groupby(
        ["key", "shapes"]
    ):
        shapes = json.loads(shapes)
        terms = np.split(
            np.concatenate(list(key_slices["values"])),
            np.cumsum([math.prod(shape) for shape in shapes]),
        )
        yield key, tuple(term.reshape(shape)[()] for term, shape in zip(terms, shapes))
