"""Streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import csv_rows
from orderloom.operators.audit import FILE_OUTCOME, UNFETCHED
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.landing import watch_objects
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.streaming.runner import MicroBatch, start
from orderloom.warehouse.datasets import OPS, RAW, Warehouse
from orderloom.warehouse.tables import Table

LANDED_ROWS = "landed_rows"


def start_csv_ingestion(
    warehouse: Warehouse,
    landing: DataFrame | str,
    table: str = LANDED_ROWS,
    every: str | None = None,
    columns: Sequence[str] = (),
) -> StreamingQuery:
    """Clean each CSV file from a directory or object stream once, and append its rows to a single raw table.

    Rows are stored as strings with their ``object_name``. The standard order columns and those in ``columns`` are kept
    as columns; the rest go in ``other_cells``. Each file's counts and ``outcome`` are written to ``ops.<table>_audit``.
    Files that could not be fetched are queued in ``ops.<table>_unfetched`` and retried with every batch. Deduplication
    is per file, so the stream's only state is the set of files it has seen.
    """
    target = warehouse.table(RAW, table)
    audit = warehouse.table(OPS, f"{table}_audit")
    retry_table = warehouse.table(OPS, f"{table}_unfetched")

    def process_batch(batch: MicroBatch) -> None:
        objects = _with_pending_files(batch, retry_table)
        records = csv_rows.materialize_records(
            csv_rows.deduplicate_records(read_chunks(objects), "problem"), batch.scratch
        )
        counts = csv_rows.cleaning_counts(records, "problem").selectExpr(
            "*", f"{FILE_OUTCOME} AS outcome"
        )

        def write_rows() -> None:
            headers = batch.scratch.save_measured(csv_rows.file_headers(records))
            rows = csv_rows.text_rows(
                csv_rows.filter_valid_rows(records),
                headers,
                [*target.columns(), *columns],
            )
            target.put_batch(rows, batch.name)

        run_concurrently(
            warehouse.spark, write_rows, lambda: audit.put_batch(counts, batch.name)
        )
        if "path" in objects.columns:
            pending_files = objects.join(
                records.filter(UNFETCHED).hint("merge"), "object_name", "left_semi"
            )
            retry_table.put_batch(pending_files, _pending_list_name(batch.number))

    object_stream = (
        watch_objects(warehouse.spark, landing) if isinstance(landing, str) else landing
    )
    return start(target, object_stream, process_batch, every)


def _with_pending_files(batch: MicroBatch, retry_table: Table) -> DataFrame:
    if not retry_table.exists():
        return batch.rows
    pending_files = retry_table.read().filter(
        col(BATCH_COLUMN) == _pending_list_name(batch.number - 1)
    )
    return batch.rows.unionByName(pending_files.drop(BATCH_COLUMN))


def _pending_list_name(batch_id: int) -> str:
    """Return the retry partition name, alternating so a replayed batch finds the previous batch's list unchanged."""
    return "odd" if batch_id % 2 else "even"
