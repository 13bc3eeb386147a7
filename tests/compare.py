"""Helpers for comparing result tables, ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from cellmill.queries import sql
from cellmill.sources.tables import SCHEMAS


def run_duckdb_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(sql.build_statement(query_name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(col_name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {col_name}"
    )
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths() == expected.value_lengths()
        ), f"lengths in {col_name}"
        _assert_same_values(col_name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, col_name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), 1e-9, 1e-9, False, col_name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), col_name
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for col_name in actual.column_names:
        _assert_same_values(
            col_name,
            actual[col_name].combine_chunks(),
            expected[col_name].combine_chunks(),
        )
