"""Jobs that load multiple landing files into a single table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.operators.audit import ACCEPTED, strict_verdicts
from orderloom.operators.csv_rows import (
    cleaning_counts,
    deduplicate_records,
    file_headers,
    filter_valid_rows,
    malformed_records,
    materialize_records,
    text_rows,
    typed_rows,
)
from orderloom.outcome import SUCCESS, WARNING, Outcome, job
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.landing import as_objects
from orderloom.sources.schemas import LANDED_ORDERS
from orderloom.sources.scratch import ScratchDir
from orderloom.warehouse.datasets import DW, OPS, RAW, Warehouse


@dataclass(frozen=True, kw_only=True)
class StrictLoadOutcome(Outcome):
    """Result of a strict load. ``verdicts`` has one row per CSV file, including any rejection reason."""

    verdicts: DataFrame | None = None


@job("The strict append", StrictLoadOutcome)
def append_strict(
    warehouse: Warehouse,
    landing: DataFrame | str,
    table: str,
    dataset: str = RAW,
    batch: str | None = None,
    columns: Sequence[str] = (),
) -> StrictLoadOutcome:
    """Append files that pass validation to one table, as strings. Any validation error rejects the entire file.

    Fields are mapped by name to the table's columns, the standard order columns and the given ``columns``. Unmatched
    fields are preserved with their names in ``other_cells``.

    To make appends idempotent, pass a ``batch`` name on every append to the table. Each batch is then stored only once.
    """
    target = warehouse.writable(dataset, table)
    verdicts_table = warehouse.table(OPS, f"{table}_verdicts")
    chunks = read_chunks(as_objects(warehouse.spark, landing))
    with ScratchDir(warehouse.spark) as scratch:
        records = materialize_records(deduplicate_records(chunks, "problem"), scratch)
        file_count = verdicts_table.replace(
            strict_verdicts(cleaning_counts(records, "problem", "width"))
        )
        verdicts_df = verdicts_table.read()
        accepted_df = verdicts_df.filter(f"verdict = '{ACCEPTED}'").hint("merge")
        accepted_headers = scratch.save_measured(
            file_headers(records).join(accepted_df, "object_name", "left_semi")
        )
        output_df = text_rows(
            filter_valid_rows(records), accepted_headers, [*target.columns(), *columns]
        )
        rows_written = (
            target.put_batch(output_df, batch) if batch else target.append(output_df)
        )
    rejected_count = file_count - accepted_headers.rows
    return StrictLoadOutcome(
        status=WARNING if rejected_count or not file_count else SUCCESS,
        message=f"Appended {rows_written} rows of {accepted_headers.rows} files to {dataset}.{table}.",
        rows=rows_written,
        warnings=(
            [f"Refused {rejected_count} files: see {OPS}.{verdicts_table.name}."]
            if rejected_count
            else []
        ),
        verdicts=verdicts_df,
    )


@job("The load")
def load_typed_rows(
    warehouse: Warehouse,
    landing: DataFrame | str,
    table: str = "landed_orders",
    dataset: str = DW,
    schema: StructType = LANDED_ORDERS,
) -> Outcome:
    """Overwrite a table with the cleaned rows of all files, cast to ``schema`` and with file and record lineage."""
    typed_df = typed_rows(read_chunks(as_objects(warehouse.spark, landing)), schema)
    rows_written = warehouse.table(dataset, table).replace(typed_df)
    return Outcome(
        status=SUCCESS,
        message=f"Loaded {rows_written} rows into {dataset}.{table}.",
        rows=rows_written,
    )


@job("The quarantine")
def quarantine(
    warehouse: Warehouse, landing: DataFrame | str, table: str = "quarantine"
) -> Outcome:
    """Overwrite a table in ``ops`` with the records and files that don't match their header, for senders to fix."""
    malformed_df = malformed_records(read_chunks(as_objects(warehouse.spark, landing)))
    rows_written = warehouse.table(OPS, table).replace(malformed_df)
    message = f"Quarantined {rows_written} records and files in {OPS}.{table}."
    return Outcome(
        status=WARNING if rows_written else SUCCESS, message=message, rows=rows_written
    )
