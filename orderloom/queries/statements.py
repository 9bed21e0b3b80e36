"""Reference DuckDB statements that define the expected query results, over views named after the input tables."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def load_statement(query_name: str) -> str:
    """Load a query's SQL statement with its includes expanded."""
    return expand_includes(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def expand_includes(sql: str) -> str:
    """Replace each ``-- include NAME`` line with the contents of ``sql/shared/NAME.sql``."""
    return re.sub(
        r"(?m)^ *-- include (\w+)\n",
        lambda match: load_statement(f"shared/{match[1]}"),
        sql,
    )
