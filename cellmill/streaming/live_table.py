"""Write a stream to a keyed table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmill.sources.keyed_table import KeyedTable
from cellmill.workspace import own_scratch


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the stream of changes that updates it.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. The table commits each
    ID only once, so no data is lost or duplicated. The checkpoint is stored in the table's folder.
    """

    table: KeyedTable
    changes: DataFrame
    to_rows: Callable[[DataFrame], DataFrame] | None = None
    """Transforms a micro-batch of changes into table rows. If None, the changes are upserted as they are."""
    rewrites_all: bool = False
    """Whether each micro-batch produces a full snapshot of the table."""

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch was committed before the restart, but it must still run to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with own_scratch(self.table.spark):
            self.table.upsert(
                self.to_rows(batch_df) if self.to_rows else batch_df,
                batch_id,
                self.rewrites_all,
            )

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self._apply)
        writer = writer.option("checkpointLocation", f"{self.table.folder}/_progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the current table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()
