"""Naive DuckDB SQL reference implementations of the jobs, run on the input tables. Tests compare job output with them.

Each ``NAME.sql`` file holds one SELECT and may reference other files' results by name. The placeholder
``{name old=new}`` expands to the statement ``name`` with its dependency ``old`` replaced by ``new``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL statements in this package and any extra directories, keyed by file stem."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }


def resolve_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Return the named statement and its transitive dependencies in topological order."""

    def expand_placeholder(match: re.Match) -> str:
        return build_standalone_query(
            match[1], {**statements, match[2]: statements[match[3]]}
        )

    ordered: dict[str, str] = {}
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[name]):
        if table in statements and table not in ordered:
            ordered |= resolve_dependencies(table, statements)
    return {
        **ordered,
        name: re.sub(r"\{(\w+) (\w+)=(\w+)\}", expand_placeholder, statements[name]),
    }


def build_standalone_query(name: str, statements: dict[str, str]) -> str:
    """Build a query that reads only the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})"
        for table, sql in resolve_dependencies(name, statements).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
