"""Check queries that have a plain SQL equivalent against the results of that SQL in DuckDB."""

import duckdb
import pytest

from cellmill.llm import queries, statements
from tests.llm.corpus import sort_rows, values


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.common_lines, statements.COMMON_LINES_SQL),
    ],
    ids=["contamination", "urls", "lines"],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        assert values(query(spark, small_data)) == sort_rows(
            conn.sql(statement).fetchall()
        )
