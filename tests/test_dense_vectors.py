"""Tests for converting sparse cells to high-dimensional dense vectors."""

from cellmill.functions.vectors import CHUNK_VALUES
from cellmill.operators.matrix import CellMatrix
from cellmill.operators.normalize import to_dense_vectors


def test_wide_vectors_are_built_in_chunks_to_bound_memory(spark, monkeypatch):
    def record_allocated_bytes(matrix):
        import pyarrow as pa

        from cellmill.functions.vectors import from_matrix

        matrix[:, 0] = pa.total_allocated_bytes()
        return pa.concat_arrays([from_matrix(matrix)])

    monkeypatch.setattr(
        "cellmill.operators.normalize.from_matrix", record_allocated_bytes
    )
    n_cells, n_genes = 10_000, 3000
    entries_expr = "array(named_struct('gene_id', int(1 + id % 2), 'z', id / 8192, 'zero_z', -1D)) AS entries"
    cells_df = spark.range(n_cells, numPartitions=1).selectExpr(
        "string(id % 1) AS dataset", "id AS cell_id", entries_expr
    )
    genes_df = spark.range(n_genes).selectExpr(
        "'0' AS dataset", "int(id) gene_id", "string(id + 1e4) gene", "-1D zero_z"
    )
    vectors_df = to_dense_vectors(CellMatrix(cells_df, genes_df, n_genes))
    is_correct = f"size(vector) = {n_genes} AND vector[int(1 + cell_id % 2)] = cell_id / 8192 AND vector[3] = -1"
    n_correct, memory_growth = vectors_df.selectExpr(
        f"count_if({is_correct})", "max(vector[0]) - min(vector[0])"
    ).first()
    assert n_correct == n_cells and memory_growth < 5 * 8 * CHUNK_VALUES
