"""Create a Spark session with the recommended configuration for this library."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Count tables compress about 20x, so even a small file is worth splitting across several scan tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative training runs many short stages; these settings reduce the per-stage overhead.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.buffer.pageSize": "8m",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let sort-merge joins use the existing order of tables that were written sorted, with one file per bucket.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state grows with the number of cells, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("cellmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
