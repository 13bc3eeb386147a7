"""A persistent cache of completed predictions, so that a benchmark can be stopped and resumed.

Folder layout:

    model=.../version=N/digest=.../     one model's predictions for one run

The digest is a hash of all inputs to the predictions, so changing cells, labels or settings causes a cache miss
rather than a stale hit. An entry is visible only once its version is complete. Files are never overwritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.types import StructType

from cellmill.operators.joins import create_small_table
from cellmill.sources import filesystem

PREDICTIONS_SCHEMA = (
    "model string, run_name string, stage string, fold int, cell_id bigint, true_label string, predicted_label string,"
    " scores array<struct<cell_type: string, probability: double>>"
)


def compute_digest(*inputs: object) -> str:
    """Return a truncated SHA-256 hash of the inputs, which must be fully described by their `repr`."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class PredictionStore:
    """A prediction cache stored in `folder`."""

    spark: SparkSession
    folder: str

    def predictions(
        self,
        model: str,
        digests: Mapping[str, str],
        predict: Callable[[tuple[str, ...]], DataFrame],
    ) -> DataFrame:
        """Return a model's predictions for {run name: digest}, calling `predict` only for uncached runs."""
        folder = f"{self.folder}/model={quote(model, safe='')}"
        cached_paths = self._entries(folder)
        if missing := {
            run: digest
            for run, digest in sorted(digests.items())
            if digest not in cached_paths
        }:
            digest = map_from_arrays(lit(list(missing)), lit(list(missing.values())))[
                col("run_name")
            ]
            new_df = (
                predict(tuple(missing))
                .to(StructType.fromDDL(PREDICTIONS_SCHEMA))
                .withColumn("digest", digest)
            )
            new_df.write.partitionBy("digest").parquet(
                filesystem.new_version_path(self.spark, folder)
            )
            cached_paths = self._entries(folder)
        paths = [
            cached_paths[digest]
            for digest in digests.values()
            if digest in cached_paths
        ]
        if not paths:
            return create_small_table(self.spark, [], PREDICTIONS_SCHEMA)
        return self.spark.read.schema(PREDICTIONS_SCHEMA).parquet(*paths)

    def _entries(self, folder: str) -> dict[str, str]:
        versions = filesystem.list_complete_versions(self.spark, folder)
        paths = [
            path
            for version in versions
            for path in filesystem.find(self.spark, version, "digest=*")
        ]
        return {
            filesystem.parse_partition_value(path, "digest"): path for path in paths
        }
