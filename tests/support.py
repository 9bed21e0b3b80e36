"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from orderloom.queries.inputs import TABLES
from orderloom.queries.statements import expand_includes


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    error: type[Exception] = Stopped,
) -> Iterator[None]:
    """Temporarily patch a method to raise `error` instead of running if its positional arguments satisfy `when`."""
    original = getattr(owner, method)

    def raise_or_call(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise error("Stopped by the test.")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, raise_or_call)
        yield


@contextmanager
def watching_actions(look: Callable[[DataFrame], object]) -> Iterator[list]:
    """Record the result of calling `look` on each DataFrame collected or written within the block."""
    results = []

    def wrap_action(
        action: Callable[[DataFrame], object],
    ) -> Callable[[DataFrame], object]:
        def record_and_run(rows: DataFrame) -> object:
            results.append(look(rows))
            return action(rows)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "collect", wrap_action(ClassicDataFrame.collect)
        )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(wrap_action(ClassicDataFrame.write.fget)),
        )
        yield results


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(expand_includes(sql)))


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(
            *(_normalize_timestamps(column).to_pylist() for column in table.columns)
        )

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{round(value + 1e-7, 4) + 0.0:.8e}" if isinstance(value, float) else ""
            for value in row
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, ignoring order. Floats are compared with a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under `directory` from a mapping of relative paths to contents."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-6) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
