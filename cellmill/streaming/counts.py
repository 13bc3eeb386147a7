"""Cell and gene statistics updated incrementally from a stream of matrix entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, size
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellmill.functions.arrays import stable_argsort
from cellmill.operators.counts import MatrixIndex, pct_mito
from cellmill.operators.filters import has_enough_genes
from cellmill.operators.joins import union_all
from cellmill.operators.matrix import GENE_KEY
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings
from cellmill.sources.keyed_table import KeyedTable
from cellmill.streaming.live_table import LiveTable
from cellmill.workspace import materialize

_CELL_SCHEMA = "dataset string, cell_id bigint, n_genes bigint, total_counts bigint, pct_counts_mt double, passes_qc boolean"
_GENE_SCHEMA = (
    "dataset string, gene string, n_cells bigint, total_counts bigint, mean_count double, std_count double,"
    " sum_of_squares decimal(38, 0), n_dataset_cells bigint"
)
_CHANGE_SCHEMA = (
    "gene_id bigint, umi_count bigint, n bigint, dataset string, n_new_cells bigint"
)

# This many consecutive cell indices of a library form a bucket (the `tray` column) and share one state row.
_CELLS_PER_BUCKET = 256
_BUCKET_KEY = ["tray", "library_id", "dataset"]
_CELL_GENE_KEY = ["cell_id", "gene_id"]
_ENTRY_COLUMNS = [*_CELL_GENE_KEY, "umi_count"]


def stream_cell_quality(
    entries: DataFrame,
    index: MatrixIndex,
    folder: str,
    settings: PipelineSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain per-cell QC metrics and a pass/fail flag. The state holds each cell's totals and set of genes."""
    totals_df = (
        index.resolve(entries.where("umi_count > 0"))
        .groupBy("cell_id", "dataset")
        .agg(
            size(collect_set("gene_id")).alias("n_genes"),
            F.sum("umi_count").alias("total_counts"),
            expr("sum(IF(is_mito, umi_count, 0))").alias("total_counts_mt"),
        )
    )
    passes_qc = has_enough_genes(settings) & (pct_mito() < settings.max_pct_mito)
    table = KeyedTable(entries.sparkSession, folder, _CELL_SCHEMA, ["cell_id"])
    return LiveTable(
        table,
        totals_df.withColumns({"pct_counts_mt": pct_mito(), "passes_qc": passes_qc}),
    )


def _group_into_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's entries into one row per bucket, so that the stateful operator processes fewer rows."""
    for batch in batches:
        indexed_table = pa.table(batch).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        buckets = indexed_table.group_by(_BUCKET_KEY, use_threads=False).aggregate(
            [("row", "list")]
        )
        row_indices = buckets["row_list"].combine_chunks()
        entries = np.column_stack([batch[name] for name in _ENTRY_COLUMNS]).astype(
            np.int64
        )[row_indices.flatten()]
        payloads = [
            part.tobytes()
            for part in np.split(entries, row_indices.offsets.to_numpy()[1:])[:-1]
        ]
        yield from buckets.select(_BUCKET_KEY).append_column(
            "entries", pa.array(payloads, pa.binary())
        ).to_batches()


def _sum_by_keys(tables: list[pa.Table], keys: list[str], value_col: str) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(value_col, "sum")])
    )
    return sums.select(keys).append_column(value_col, sums[f"{value_col}_sum"])


def _encode_state(counts: pa.Table) -> bytes:
    """Serialize counts as Parquet. Sorting and delta encoding reduce the IDs to about one byte per count."""
    sink = pa.BufferOutputStream()
    encodings = dict.fromkeys(_CELL_GENE_KEY, "DELTA_BINARY_PACKED")
    cell_ranks = np.unique(counts["cell_id"], return_inverse=True)[1]
    gene_ids = counts["gene_id"].to_numpy()
    sorted_counts = counts.take(
        stable_argsort(cell_ranks * (gene_ids.max() + 1) + gene_ids)
    )
    pq.write_table(
        sorted_counts,
        sink,
        use_dictionary=["umi_count"],
        column_encoding=encodings,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _update_bucket_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new entries into a bucket's state and emit the change in the number of cells per (gene, UMI count)."""
    old_counts = pa.table(dict.fromkeys(_ENTRY_COLUMNS, np.empty(0, np.int64)))
    if state.exists:
        old_counts = pq.ParquetFile(pa.BufferReader(state.get[0])).read(
            use_threads=False
        )
    new_counts = old_counts
    for pdf in arrivals:
        entries = np.frombuffer(b"".join(pdf["entries"]), np.int64).reshape(
            -1, len(_ENTRY_COLUMNS)
        )
        new_counts = _sum_by_keys(
            [new_counts, pa.table(list(entries.T), _ENTRY_COLUMNS)],
            _CELL_GENE_KEY,
            "umi_count",
        )
    state.update((_encode_state(new_counts),))

    signed = [
        tbl.append_column("n", pa.repeat(sign, len(tbl)))
        for tbl, sign in ((old_counts, -1), (new_counts, 1))
    ]
    changes = _sum_by_keys(signed, ["gene_id", "umi_count"], "n").to_pandas(
        use_threads=False
    )
    changes = changes[changes["n"] != 0]
    n_new_cells = len(new_counts["cell_id"].unique()) - len(
        old_counts["cell_id"].unique()
    )
    yield changes.assign(
        dataset=key[-1], n_new_cells=n_new_cells * (np.arange(len(changes)) == 0)
    )


def gene_statistics(entries: DataFrame, index: MatrixIndex, folder: str) -> LiveTable:
    """Maintain each detected gene's cell count, total, mean and population standard deviation per dataset.

    When more counts arrive for a cell, its old count is retracted from the gene's sums and the new one
    is added. The sums are integers, so the result does not depend on arrival order or batching.
    """
    table = KeyedTable(entries.sparkSession, folder, _GENE_SCHEMA, ["dataset", "gene"])
    counts_df = index.resolve(entries.where("umi_count > 0")).withColumn(
        "tray", expr(f"cell_idx DIV {_CELLS_PER_BUCKET}")
    )
    packed_schema = counts_df.select(*_BUCKET_KEY).schema.add("entries", "binary")
    packed_df = counts_df.select(*_BUCKET_KEY, *_ENTRY_COLUMNS).mapInArrow(
        _group_into_buckets, packed_schema
    )
    changes_df = packed_df.groupBy(*_BUCKET_KEY).applyInPandasWithState(
        _update_bucket_state,
        _CHANGE_SCHEMA,
        "counts binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        current_df = table.read()
        deltas_df = batch_df.groupBy(*GENE_KEY).agg(
            F.sum("n").alias("n_cells"),
            expr("sum(n * umi_count)").alias("total_counts"),
            expr("sum(CAST(umi_count AS decimal(18, 0)) * (n * umi_count))").alias(
                "sum_of_squares"
            ),
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_cells", "total_counts", "sum_of_squares")
        )
        genes_df = (
            union_all([current_df, deltas_df.join(index.genes, GENE_KEY)])
            .groupBy("dataset", "gene")
            .agg(*sums)
        )
        new_cells_df = batch_df.selectExpr("dataset", "n_new_cells AS n_dataset_cells")
        cell_counts_df = (
            current_df.select("dataset", "n_dataset_cells")
            .distinct()
            .unionByName(new_cells_df)
        )
        dataset_sizes_df = cell_counts_df.groupBy("dataset").agg(
            F.sum("n_dataset_cells").alias("n_dataset_cells")
        )
        scaled_var = "n_dataset_cells * sum_of_squares - CAST(total_counts AS decimal(19, 0)) * total_counts"
        return genes_df.join(dataset_sizes_df, "dataset").selectExpr(
            "*",
            "total_counts / n_dataset_cells AS mean_count",
            f"sqrt({scaled_var}) / n_dataset_cells AS std_count",
        )

    return LiveTable(table, changes_df, merge_batch, rewrites_all=True)
