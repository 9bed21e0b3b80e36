"""Measure DataFrame sizes for broadcast decisions, since file sizes and optimizer estimates can be far too low."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from orderloom.functions.sql import quote

BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and in-memory size in bytes, or upper bounds on both."""

    frame: DataFrame
    rows: int
    size_bytes: int
    is_bound: bool = False

    def narrowed(self, df: DataFrame, added_bytes: int = 0) -> SizedFrame:
        """Propagate the size, plus ``added_bytes`` per row, as an upper bound for a filter, projection or grouping."""
        return SizedFrame(
            df, self.rows, self.size_bytes + added_bytes * self.rows, is_bound=True
        )

    def select(self, *columns: Column | str) -> SizedFrame:
        return self.narrowed(self.frame.select(*columns))


def measure(rows: DataFrame) -> SizedFrame:
    return SizedFrame(rows, *rows.agg(*size_metrics(rows.schema)).first())


def measure_full_scan(rows: DataFrame) -> SizedFrame:
    """Like ``measure``, but read every value so that a corrupt data page raises an error."""
    observation = Observation()
    rows.observe(observation, *size_metrics(rows.schema)).write.format("noop").mode(
        "overwrite"
    ).save()
    return SizedFrame(rows, **observation.get)


def size_metrics(schema: StructType) -> list[Column]:
    """Return the ``rows`` and ``size_bytes`` aggregate expressions."""
    return [expr("count(*) AS rows"), size_in_bytes(schema)]


def size_in_bytes(schema: StructType) -> Column:
    """Return the ``size_bytes`` aggregate expression over all columns in a schema."""
    size_exprs = [f"{BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(octet_length(cast({quote(field.name)} AS string)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size_bytes")
