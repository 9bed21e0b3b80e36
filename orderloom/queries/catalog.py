"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    forecasts,
    landing,
    raw,
    reports,
    series,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (landing, raw, warehouse, series, forecasts, reports, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def format_query_overview() -> str:
    """List each query's name, followed by the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
