"""A Parquet table with exactly-once upserts, tracked by batch ID."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from cellmill.operators.joins import create_small_table, union_all
from cellmill.operators.ordering import top_rows
from cellmill.sources import filesystem

_CHANGES, _SNAPSHOTS = "changes", "snapshots"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch appends a folder of changed rows, and reads return the latest row per key.

    Upsert cost therefore scales with the batch, not the table. A batch is committed once Spark writes
    its `_SUCCESS` marker: partial writes stay invisible, and replayed batches are ignored. Files are
    never overwritten. Reads start from the latest snapshot, and a new snapshot is written after
    `max_changes` batches, so a read opens a bounded number of folders.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    max_changes: int = 8

    def _newest_first(self, kind: str, after: int = -1) -> Iterator[tuple[int, str]]:
        """Yield (batch ID, folder) for committed batches after `after`, newest first. Markers are checked lazily."""
        paths = filesystem.find(self.spark, self.folder, f"{kind}/batch=*")
        for batch_id in sorted(
            (int(filesystem.parse_partition_value(path, "batch")) for path in paths),
            reverse=True,
        ):
            if batch_id > after and (markers := self._markers(kind, batch_id)):
                yield batch_id, markers[0].removesuffix("/_SUCCESS")

    def _markers(self, kind: str, batch_id: int) -> list[str]:
        return filesystem.find(
            self.spark, self.folder, f"{kind}/batch={batch_id}/attempt=*/_SUCCESS"
        )

    def _current(self) -> tuple[dict[int, str], dict[int, str]]:
        """Return the folders of the latest snapshot, if any, and of all later changes, keyed by batch ID."""
        snapshot = dict(islice(self._newest_first(_SNAPSHOTS), 1))
        return snapshot, dict(
            self._newest_first(_CHANGES, after=max(snapshot, default=-1))
        )

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.folder}/{kind}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        writer = df.to(StructType.fromDDL(self.schema)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def _versions(self, kind: str, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint, attempt string"
        if not folders:
            return create_small_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/{kind}")
            .parquet(*folders)
        )

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not any(self._current())

    def has(self, batch_id: int) -> bool:
        """Return True if the given batch has been committed."""
        return bool(self._markers("*", batch_id))

    def upsert(self, df: DataFrame, batch_id: int, is_snapshot: bool = False) -> None:
        """Insert or replace the rows of `df`, which must have unique keys. New batches must arrive in order.

        Set `is_snapshot` if `df` contains the entire table, to write it as a snapshot.
        """
        if self.has(batch_id):
            return
        snapshot, changes = self._current()
        if (latest_id := max(snapshot | changes, default=batch_id)) > batch_id:
            raise ValueError(
                f"Batch {batch_id} comes too late: {self.folder} already holds batch {latest_id}."
            )
        self._write(df, _SNAPSHOTS if is_snapshot else _CHANGES, batch_id)
        if len(changes) + 1 >= self.max_changes:
            self.compact()

    def read(
        self, keys_df: DataFrame | None = None, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered by `keys_df`, which has some or all key columns.

        If deduplication requires a shuffle, rows are partitioned by the key columns in `together`.
        """
        snapshot, changes = (list(folders.values()) for folders in self._current())
        versions_df = union_all(
            [self._versions(_SNAPSHOTS, snapshot), self._versions(_CHANGES, changes)]
        )
        if keys_df is not None:
            versions_df = versions_df.join(keys_df, keys_df.columns, "left_semi")
        if len(snapshot) + len(changes) > 1:
            versions_df = (
                versions_df.repartition(*together) if together else versions_df
            )
            versions_df = top_rows(versions_df, self.key, [desc("batch")], 1, "age")
        return versions_df.select(*StructType.fromDDL(self.schema).names)

    def compact(self) -> None:
        """Write a snapshot so that reads can skip earlier batches. Their folders are not deleted."""
        if changes := self._current()[1]:
            self._write(self.read(), _SNAPSHOTS, max(changes))
