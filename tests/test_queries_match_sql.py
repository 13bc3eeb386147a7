"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from cellmill.queries import catalog, sql
from tests.compare import assert_same_rows, run_duckdb_query

QUERIES_WITH_SQL = [name for name in catalog() if sql.has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["odd", "small"])
def test_query_matches_its_sql(spark, odd_data, small_data, side_by_side, data, name):
    data_dirs = {"odd": odd_data, "small": small_data}

    def run_spark_and_duckdb(data: str, name: str):
        return catalog()[name](spark, data_dirs[data]).toArrow(), run_duckdb_query(
            name, data_dirs[data]
        )

    actual, expected = side_by_side(run_spark_and_duckdb)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
