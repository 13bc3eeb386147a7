"""Check that streams and incremental merges match the batch result regardless of batch boundaries or restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cellmill.operators.joins import create_small_table
from cellmill.queries import catalog
from cellmill.queries.inputs import Inputs
from cellmill.sources.keyed_table import KeyedTable
from cellmill.streaming.counts import gene_statistics
from tests import made_up
from tests.compare import assert_same_rows, run_duckdb_query

STREAMED_TABLES = {
    "stream_cell_qc": "matrix_entries",
    "stream_gene_statistics": "matrix_entries",
    "stream_annotation_upsert": "cell_annotations",
    "stream_label_transfer": "atlas_cells",
    "stream_model_accuracy": "model_scores",
}


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Simulate a worst-case failure: after a batch is written to the sink but before its offsets are committed."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    patch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, odd_rows, odd_data, tmp_path, name
):
    table = STREAMED_TABLES[name]
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    for static_table in ("barcodes", "features"):
        made_up.write_table(
            input_dir / f"{static_table}.parquet", static_table, odd_rows[static_table]
        )
    anchor_rows = [row for row in odd_rows[table] if "anchor" in row]
    incoming_rows = [row for row in odd_rows[table] if "anchor" not in row]
    random.Random(0).shuffle(incoming_rows)

    def ingest_batch(batch_id: int, extra_rows: list[tuple] = ()):
        made_up.write_table(
            input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            [*incoming_rows[batch_id::3], *extra_rows],
        )
        return catalog()[name](spark, str(input_dir), output_dir)

    assert ingest_batch(0, anchor_rows).count() > 0
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_before_commit(patch)
        ingest_batch(1)
    assert_same_rows(ingest_batch(2).toArrow(), run_duckdb_query(name, odd_data))


def test_keyed_table_applies_each_committed_batch_exactly_once(spark, tmp_path: Path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])

    def upsert_and_read(batch_id: int, **values):
        table.upsert(create_small_table(spark, values.items(), table.schema), batch_id)
        return dict(table.read().collect())

    assert upsert_and_read(1, a=1, b=1) == {"a": 1, "b": 1}
    # Simulate a partial file left by an interrupted write.
    made_up.write_text_files(
        tmp_path, {"changes/batch=10/attempt=0/part-0.parquet": "half a file"}
    )
    assert upsert_and_read(1, a=9) == {"a": 1, "b": 1}
    assert upsert_and_read(10, b=None, c=2) == {"a": 1, "b": None, "c": 2}
    with pytest.raises(ValueError, match="too late"):
        upsert_and_read(2, a=5)

    table.compact()
    assert upsert_and_read(11, c=3) == {"a": 1, "b": None, "c": 3}
    assert not any("batch=1/" in path for path in table.read().inputFiles())


def test_compaction_limits_directories_read_after_many_batches(spark, tmp_path: Path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_id in range(50):
        table.upsert(
            create_small_table(spark, [(batch_id % 20, batch_id)], table.schema),
            batch_id,
        )
    assert dict(table.read().collect()) == {
        batch_id % 20: batch_id for batch_id in range(50)
    }
    assert (
        len({Path(path).parent for path in table.read().inputFiles()})
        <= table.max_changes
    )


def test_gene_statistics_state_stays_small_across_incremental_loads(
    spark, tmp_path: Path
):
    cells, genes = range(600), range(1, 101)
    tables = {
        "barcodes": [(10**12 * cell - 5, "d", 1, cell, f"b{cell}") for cell in cells],
        "features": [("d", gene, f"id{gene}", f"G{gene}", None) for gene in genes],
    }
    for name, rows in tables.items():
        made_up.write_table(tmp_path / f"{name}.parquet", name, rows)
    inputs = Inputs(spark, str(tmp_path))
    for batch_id, batch_cells in enumerate([cells[:400], cells[300:]]):
        entries = [
            (1, cell, gene, 2, datetime(2025, 3, 1))
            for gene in genes
            for cell in batch_cells
        ]
        made_up.write_table(
            tmp_path / "matrix_entries.parquet" / f"{batch_id}.parquet",
            "matrix_entries",
            entries,
        )
        pipeline = gene_statistics(
            inputs.stream("matrix_entries"), inputs.index(), str(tmp_path / "output")
        )
        query = pipeline.start(availableNow=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    actual = (
        pipeline.table.read()
        .select("n_cells", "total_counts", "mean_count", "std_count")
        .collect()
    )
    assert (
        list(map(tuple, actual))
        == [pytest.approx((600, 1400, 7 / 3, 5**0.5 / 3))] * 100
    )
