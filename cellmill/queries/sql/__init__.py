"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements favor clarity over efficiency: they store zeros explicitly and compare all pairs.
The tests check the Spark queries against them on small datasets.

A SQL file can select from another file by name, which is then prepended as a common table expression (CTE).
It can also inline a SQL fragment with a `{fragment}` placeholder; a fragment reads from a table defined by
the including file.
"""

from __future__ import annotations

import re
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _render_sql(name: str) -> str:
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{([a-z_]+)\}", lambda match: _render_sql(match[1]), template)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statements that `name` depends on in topological order, followed by `name` itself."""
    statements: dict[str, str] = {}
    for table in re.findall(r"\b(?:FROM|JOIN) ([a-z_]+)", _render_sql(name)):
        if table not in statements and has_statement(table):
            statements |= _resolve_dependencies(table)
    return statements | {name: _render_sql(name)}


def build_statement(name: str) -> str:
    """Build the self-contained SQL for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{sql})" for table, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
