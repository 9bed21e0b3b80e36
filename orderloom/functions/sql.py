"""Helpers for rendering Spark SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, handling any dots or backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def literal(value: str | int | date | None) -> str:
    """Render a value as a SQL literal. In strings, ``${`` is also escaped to prevent Spark variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value}'"
    return "NULL" if value is None else f"{value}L"


def string_array_literal(texts: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, texts))}) AS array<string>)"


def is_in(value: str, choices: Iterable[str | int | date]) -> str:
    literals = ", ".join(map(literal, sorted(choices)))
    return f"({value} IN ({literals}))" if literals else "false"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that do not accept strings, such as ``agg`` and ``observe``."""
    return [expr(expression) for expression in expressions]
