"""Utilities for intermediate tables on shared storage, session config overrides and concurrent Spark jobs."""

from __future__ import annotations

import contextvars
import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cellmill.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SMALL_BATCH_BYTES = 4 * 2**20

_lock = threading.RLock()
_process_scratch: dict[str, str] = {}
# Maps (session, setting) to the number of active `session_setting` contexts and the original value to restore.
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_step_scratch: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "step_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellmill-"))
        return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _step_scratch.get():
        return folder
    root = get_shared_folder(spark)
    with _lock:
        if root not in _process_scratch:
            _process_scratch[root] = filesystem.create_temp_folder(
                spark, root, "scratch"
            )
        return _process_scratch[root]


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder that is deleted on exit. Write or collect all results inside the block."""
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "scratch"
    ) as folder:
        token = _step_scratch.set(folder)
        try:
            yield
        finally:
            _step_scratch.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` as Parquet to the shared folder and read it back, so that it is computed only once.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table is compact,
    supports column pruning, and gives the optimizer accurate size statistics. It is deleted when the
    process or an enclosing `own_scratch` block exits.
    """
    spark = frame.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits. Intended for large tables."""
    spark = frame.sparkSession
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "scratch"
    ) as folder:
        frame.write.parquet(f"{folder}/table")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/table")


@contextmanager
def successive_tables(n_kept: int = 1) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for iterative algorithms that retains only the latest `n_kept` tables."""
    with ExitStack() as outer_stack:
        table_stacks: deque[ExitStack] = deque()

        def materialize_iteration(frame: DataFrame) -> DataFrame:
            table_stacks.append(outer_stack.enter_context(ExitStack()))
            materialized_df = table_stacks[-1].enter_context(short_lived(frame))
            if len(table_stacks) > n_kept:
                table_stacks.popleft().close()
            return materialized_df

        yield materialize_iteration


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide setting. Contexts may overlap across threads; the last exit restores it."""
    with _lock:
        ref_count, original_value = _conf_overrides.get(
            (spark, setting), (0, spark.conf.get(setting))
        )
        _conf_overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def single_row_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size so that large rows reach Python one at a time, keeping task memory bounded."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SMALL_BATCH_BYTES)
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame`. Use instead of `materialize` to preserve partitioning and row order within partitions."""
    sc = frame.sparkSession.sparkContext
    with _lock:
        folder = get_shared_folder(frame.sparkSession)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return frame.checkpoint()


def choose_task_count(spark: SparkSession, n_blocks: int) -> int:
    """Choose a task count for bounded-size blocks: one per block until cores are saturated, then one per eight."""
    n_tasks_for_cores = min(n_blocks, 2 * spark.sparkContext.defaultParallelism)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_tasks_for_cores,
        n_blocks // 8,
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run the independent Spark jobs `job(item)` in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
