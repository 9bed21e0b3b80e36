"""Warehouse table loads: write modes, monthly partitioning and in-place table cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation

from orderloom.functions.dates import as_day, truncate_to_month
from orderloom.functions.sql import literal, quote
from orderloom.operators.quality import clean_rows, deduplicate_with_counts, row_counts
from orderloom.operators.series import DATE_COLUMN
from orderloom.outcome import SUCCESS, WARNING, Outcome, job
from orderloom.warehouse.datasets import DW, RAW, Warehouse
from orderloom.warehouse.tables import NULL_PARTITION, Partitioning, Table

WRITE_TRUNCATE = "WRITE_TRUNCATE"
WRITE_APPEND = "WRITE_APPEND"
WRITE_EMPTY = "WRITE_EMPTY"
WRITE_MODES = (WRITE_TRUNCATE, WRITE_APPEND, WRITE_EMPTY)

MONTH_COLUMN = "order_month"


@dataclass(frozen=True)
class MonthlyLayout:
    """Table layout partitioned by month and clustered by the ``cluster_by`` columns."""

    date_column: str = DATE_COLUMN
    cluster_by: Sequence[str] = ("country", "product")

    def day_of(self, rows: DataFrame) -> str:
        return as_day(quote(self.date_column), rows.schema[self.date_column].dataType)

    def arrange(self, rows: DataFrame) -> tuple[DataFrame, Partitioning]:
        """Range-partition the rows, using the input partition ID as a tiebreaker to spread hot keys across files."""
        keyed_df = rows.selectExpr(
            "*",
            f"{truncate_to_month(self.day_of(rows))} AS {MONTH_COLUMN}",
            "spark_partition_id() AS _tie",
        )
        partitioned_df = keyed_df.repartitionByRange(
            MONTH_COLUMN, *self.cluster_by, "_tie"
        ).drop("_tie")
        return partitioned_df, Partitioning(MONTH_COLUMN, self.cluster_by)


@dataclass(frozen=True, kw_only=True)
class CleaningOutcome(Outcome):
    """Result of cleaning a table. ``rows`` is the number of rows retained."""

    null_rows_dropped: int = 0
    duplicates_dropped: int = 0


@job("The load")
def load_table(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    dataset: str = DW,
    write_mode: str = WRITE_TRUNCATE,
    layout: MonthlyLayout | None = None,
) -> Outcome:
    """Overwrite a table, append to it, or write only if it is empty. The table is modified only on success.

    An empty source returns a warning without writing, so that a failed extract cannot truncate a table.
    """
    if rows.isEmpty():
        return Outcome(
            status=WARNING, message=f"There are no rows to load into {dataset}.{table}."
        )
    return write_rows(warehouse, rows, table, dataset, write_mode, layout)


def write_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    dataset: str,
    write_mode: str,
    layout: MonthlyLayout | None,
) -> Outcome:
    """Write rows like ``load_table``, leaving the empty-input check and error handling to the caller."""
    if write_mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {write_mode!r}: use one of {', '.join(WRITE_MODES)}."
        )
    is_overwrite = write_mode == WRITE_TRUNCATE
    target = (
        warehouse.entry(dataset, table)
        if is_overwrite
        else warehouse.writable(dataset, table)
    )
    if write_mode == WRITE_EMPTY and target.exists() and not target.read().isEmpty():
        raise ValueError("The table already has rows.")
    write = target.append if write_mode == WRITE_APPEND else target.replace
    rows_written = write(*layout.arrange(rows)) if layout else write(rows)
    return Outcome(
        status=SUCCESS,
        message=f"Loaded {rows_written} rows into {dataset}.{table}.",
        rows=rows_written,
    )


@job("The reload")
def reload_month(
    table: Table,
    source: DataFrame,
    month: date | None,
    layout: MonthlyLayout = MonthlyLayout(),
) -> Outcome:
    """Overwrite one monthly partition with the matching source rows. ``month=None`` selects rows without a date."""
    month = month and month.replace(day=1)
    date_expr = layout.day_of(source)
    month_filter = (
        f"{date_expr} >= {literal(month)} AND {date_expr} <= last_day({literal(month)})"
        if month
        else f"{date_expr} IS NULL"
    )
    rows_written = table.replace_partitions(
        *layout.arrange(source.filter(month_filter)), [month]
    )
    return Outcome(
        status=SUCCESS,
        message=f"Reloaded {rows_written} rows of {month or 'no month'}.",
        rows=rows_written,
    )


def latest_month(table: Table) -> date | None:
    """Return the latest partition month of a ``MonthlyLayout`` table, or None if no row has a date."""
    return max(
        map(date.fromisoformat, table.partitions() - {NULL_PARTITION}), default=None
    )


@job("The cleaning", CleaningOutcome)
def clean_table(
    warehouse: Warehouse, table: str, dataset: str = RAW
) -> CleaningOutcome:
    """Deduplicate a table in place, drop rows containing null or NaN, and log the dropped row counts."""
    target = warehouse.entry(dataset, table)
    observation = Observation()
    deduplicated_df = deduplicate_with_counts(
        warehouse.read(f"{dataset}.{table}")
    ).observe(observation, *row_counts())
    partition_column = target.partition_column()
    rows_kept = target.replace(
        clean_rows(deduplicated_df),
        Partitioning(partition_column) if partition_column else None,
    )
    null_row_count = observation.get["rows_with_nulls"]
    drop_counts = {
        "null_rows_dropped": null_row_count,
        "duplicates_dropped": observation.get["row_count"] - null_row_count - rows_kept,
    }
    warehouse.log(
        "table_cleanings",
        table_name=f"{dataset}.{table}",
        rows_kept=rows_kept,
        **drop_counts,
    )
    message = "Dropped {null_rows_dropped} rows with nulls and {duplicates_dropped} repeated rows.".format(
        **drop_counts
    )
    return CleaningOutcome(
        status=SUCCESS, message=message, rows=rows_kept, **drop_counts
    )
