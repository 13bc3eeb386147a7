"""Incrementally update a stored count table with new libraries and top-up sequencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from cellmill.operators.counts import CELL_POSITION_KEY, MatrixIndex
from cellmill.operators.joins import broadcast_if_small
from cellmill.sources.keyed_table import KeyedTable
from cellmill.workspace import materialize, own_scratch

_COUNT_KEY = ["cell_id", "gene"]
_COUNT_SCHEMA = "dataset string, cell_id bigint, gene string, umi_count bigint, n_batches bigint, last_delivered_at timestamp_ntz"


def open_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of counts per cell and gene, which also tracks how many batches contributed to each."""
    return KeyedTable(spark, folder, _COUNT_SCHEMA, _COUNT_KEY)


def _add_stored_counts(batch_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    previous = materialize(
        stored_counts.selectExpr(
            *_COUNT_KEY, "struct(umi_count, n_batches, last_delivered_at) AS before"
        )
    )
    return batch_counts.join(
        broadcast_if_small(previous), _COUNT_KEY, "left"
    ).withColumns(
        {
            "umi_count": expr("umi_count + coalesce(before.umi_count, 0)"),
            "n_batches": expr("n_batches + coalesce(before.n_batches, 0)"),
            "last_delivered_at": greatest(
                "last_delivered_at", "before.last_delivered_at"
            ),
        }
    )


def merge_batch(
    table: KeyedTable, index: MatrixIndex, entries: DataFrame, batch_id: int
) -> None:
    """Add a batch of matrix entries to the stored counts. Idempotent: an already merged batch is skipped."""
    if table.has(batch_id):
        return
    counts = index.counts(entries, latest=["delivered_at"])
    updates = counts.selectExpr(
        "dataset",
        *_COUNT_KEY,
        "umi_count",
        "1L AS n_batches",
        "delivered_at AS last_delivered_at",
    )
    with own_scratch(table.spark):
        if not table.is_new():
            # Look up only the cells in this batch. Most are new, so the lookup returns few rows.
            cell_ids = index.cells.join(
                entries.select(*CELL_POSITION_KEY).distinct(), CELL_POSITION_KEY
            ).select("cell_id")
            updates = _add_stored_counts(updates, table.read(materialize(cell_ids)))
        table.upsert(updates, batch_id)


def split_into_monthly_batches(entries: DataFrame) -> list[tuple[DataFrame, int]]:
    """Split entries by calendar month, in chronological order, with batch IDs such as 202503."""
    months = (
        entries.select(F.year("delivered_at"), F.month("delivered_at"))
        .distinct()
        .collect()
    )
    batches = []
    for year, month in sorted(months):
        start = expr(f"make_timestamp_ntz({year}, {month}, 1, 0, 0, 0)")
        in_month = (col("delivered_at") >= start) & (
            col("delivered_at") < start + expr("INTERVAL 1 MONTH")
        )
        batches.append((entries.where(in_month), 100 * year + month))
    return batches


def compute_cell_totals(table: KeyedTable) -> DataFrame:
    """Return each cell's gene count, total counts, number of genes updated by top-ups and last delivery time."""
    return (
        table.read(together=["cell_id"])
        .groupBy("dataset", "cell_id")
        .agg(
            count("*").alias("n_genes"),
            F.sum("umi_count").alias("total_counts"),
            expr("count_if(n_batches > 1)").alias("n_genes_updated"),
            F.max("last_delivered_at").alias("last_delivered_at"),
        )
    )
