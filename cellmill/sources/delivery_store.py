"""Incrementally load delivered matrix folders into cell, gene and count tables.

Directory layout:

    status/version=N/                      each delivery's status and the ID of the load containing its rows
    manifest/version=N/                    the file listing from the last scan
    cells|genes|counts/load=.../           the rows added by one run

Each run parses and appends only new or changed deliveries. The status table is written last, so an interrupted
run has no visible effect. Existing files are never overwritten.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from cellmill.operators.genes import select_named_genes
from cellmill.operators.joins import broadcast_if_small, create_small_table, union_all
from cellmill.sources import filesystem, manifest
from cellmill.sources.matrix_folders import (
    Deliveries,
    delivery_of,
    file_kind,
    list_deliveries,
)
from cellmill.sources.tables import read_latest_table
from cellmill.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "cells": "delivery string, cell_idx bigint, barcode string",
    "genes": "delivery string, gene string, feature_idx bigint, feature_id string",
    "counts": "delivery string, cell_idx bigint, gene string, umi_count double",
}
_STATUS_SCHEMA = (
    "delivery string, status string, n_cells bigint, n_genes bigint, n_detected bigint, total_counts double,"
    " digest bigint, load string"
)


@dataclass(frozen=True)
class DeliveryStore:
    """An append-only store of deliveries, rooted at `folder`."""

    spark: SparkSession
    folder: str

    def status(self) -> DataFrame:
        """Return every delivery seen so far with its latest `status`: 'ok' or the rejection reason."""
        return read_latest_table(self.spark, f"{self.folder}/status", _STATUS_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table listed in `TABLE_SCHEMAS`."""
        loads = self.status().where("status = 'ok'").select("delivery", "load")
        paths = [
            f"{self.folder}/{name}/load={row.load}"
            for row in loads.select("load").distinct().collect()
        ]
        if not paths:
            return create_small_table(self.spark, [], TABLE_SCHEMAS[name])
        reader = self.spark.read.schema(f"{TABLE_SCHEMAS[name]}, load string").option(
            "basePath", f"{self.folder}/{name}"
        )
        return (
            reader.parquet(*paths)
            .join(broadcast_if_small(loads), loads.columns, "left_semi")
            .drop("load")
        )

    def load(self, root: str) -> DataFrame:
        """Validate each folder in `root`, store the valid ones, and return every folder's status and summary counts."""
        deliveries = list_deliveries(self.spark, root, depth=1)
        is_input_file = file_kind().isNotNull()
        previous_status = self.status()
        previous_manifest = read_latest_table(
            self.spark, f"{self.folder}/manifest", manifest.MANIFEST
        )
        files = manifest.scan(
            self.spark, root, previous_manifest, examined=is_input_file
        )
        files.write.parquet(
            filesystem.new_version_path(self.spark, f"{self.folder}/manifest")
        )
        files = files.where(is_input_file).withColumn("delivery", delivery_of(depth=1))
        digests = files.groupBy("delivery").agg(
            bit_xor(xxhash64("path", "content_digest")).alias("digest")
        )
        incoming = deliveries.join(digests, "delivery", "left").fillna(0)
        join_keys = ["delivery", "digest"]

        results = [previous_status.join(incoming, join_keys)]
        pending = materialize(incoming.join(previous_status, join_keys, "left_anti"))
        if not pending.isEmpty():
            results.append(
                self._add(
                    Deliveries.read(root, pending.select("delivery"), files)
                ).join(pending, "delivery")
            )
        load_status = materialize(union_all(results))
        status = union_all(
            [load_status, previous_status.join(load_status, "delivery", "left_anti")]
        ).to(StructType.fromDDL(_STATUS_SCHEMA))
        status.write.parquet(
            filesystem.new_version_path(self.spark, f"{self.folder}/status")
        )

        if not any_loaded(load_status):
            log.error("No folder in %s could be loaded.", root)
        return load_status.select(*status.drop("digest", "load").columns)

    def _add(self, deliveries: Deliveries) -> DataFrame:
        """Write the valid deliveries as a new load. Return all statuses, with summary counts for valid deliveries."""
        load_id = uuid.uuid4().hex
        genes = select_named_genes(deliveries.features(), "delivery")
        tables = {
            "cells": deliveries.cells(),
            "genes": genes,
            "counts": deliveries.gene_counts(),
        }

        def write_and_reload(name: str) -> DataFrame:
            path = f"{self.folder}/{name}/load={load_id}"
            tables[name].write.parquet(path)
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

        stats = (
            union_all(run_concurrently(self.spark, write_and_reload, TABLE_SCHEMAS))
            .groupBy("delivery")
            .agg(
                count("barcode").alias("n_cells"),
                count("feature_idx").alias("n_genes"),
                count("umi_count").alias("n_detected"),
                F.sum("umi_count").alias("total_counts"),
            )
        )
        valid = (
            deliveries.checks.where("status = 'ok'")
            .select("delivery", "status")
            .join(stats, "delivery", "left")
        )
        rejected = deliveries.rejected().select("delivery", "status")
        return union_all([valid.fillna(0).withColumn("load", lit(load_id)), rejected])


def any_loaded(load_status: DataFrame) -> bool:
    """Return whether the load succeeded, meaning at least one delivery has status 'ok'."""
    return not load_status.where("status = 'ok'").isEmpty()
