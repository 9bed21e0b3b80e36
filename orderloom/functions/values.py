"""Helpers for missing and non-finite values in typed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from orderloom.functions.sql import quote


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_sum(value: str) -> str:
    """Build an aggregate that sums the finite values, returning 0 if there are none."""
    return f"coalesce(sum({finite_or_null(value)}), 0D)"


def nan_to_null_expr(field: StructField) -> str:
    """Build an expression that replaces NaN with null in a column."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return (
            f"nanvl({quote(field.name)}, CAST(NULL AS {field.dataType.simpleString()}))"
        )
    return quote(field.name)


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"{nan_to_null_expr(field)} AS {quote(field.name)}" for field in df.schema)
    )


def any_missing(fields: Iterable[StructField]) -> str:
    """Check whether any of the columns is null or NaN."""
    return f"({' OR '.join(f'{nan_to_null_expr(field)} IS NULL' for field in fields)})"


def row_fingerprint(fields: Iterable[StructField]) -> list[str]:
    """Build a 128-bit row fingerprint (two hashes) for counting duplicates. NaN equals null, and -0.0 equals 0.0.

    Across a trillion rows, the probability of a collision on both hashes is about 1 in 10**15.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(
        f"{nan_to_null_expr(field)} IS NULL, {nan_to_null_expr(field)}"
        for field in fields
    )
    return [f"xxhash64({seed}, {hash_inputs}) AS _hash_{seed}" for seed in (1, 2)]
