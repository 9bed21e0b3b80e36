"""End-to-end pipeline from landing files through the raw layer and fact table to a published forecast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.operators.lookups import STANDARD_LOOKUPS, Lookup
from orderloom.outcome import ERROR, WARNING, Outcome
from orderloom.plans.forecast import Series, forecast_additive
from orderloom.plans.ingest import ingest, ingest_lookups
from orderloom.plans.transform import FACT_TABLE, transform
from orderloom.warehouse.datasets import DW, OPS, Warehouse

STAGE_LOG = "run_stages"
FORECAST_TABLE = "sales_forecast_data"
FORECAST_VIEW = "v_sales_forecast"


def run_all(
    warehouse: Warehouse,
    landing: DataFrame | str,
    run_id: str,
    series: Series = Series(plain_dates=True),
    lookups: Sequence[Lookup] = STANDARD_LOOKUPS,
    lookup_landing: DataFrame | str | None = None,
) -> dict[str, Outcome]:
    """Run the ingest, transform and forecast stages and return the outcome of each stage reached.

    Every stage is logged in ``ops.run_stages``. A failed stage stops the pipeline; a failed file does not. Rerunning
    with the same ``run_id`` resumes after the last completed stage. Stages overwrite their output, so one that was
    interrupted before being logged is safe to rerun. Lookup tables must exist in ``dw`` or be supplied as files in
    ``lookup_landing``, which is then loaded first. By default, only ``YYYY-MM-DD`` values are parsed as dates; the
    forecast reports how many rows are skipped as a result.
    """
    required_columns = [
        *(lookup.order_key for lookup in lookups),
        *series.keys,
        series.date_column,
        series.amount_column,
    ]

    def downgrade_file_errors(outcome: Outcome) -> Outcome:
        return (
            replace(outcome, status=WARNING)
            if outcome.status == ERROR and outcome.cause is None
            else outcome
        )

    stages = {
        "lookups": lambda: downgrade_file_errors(
            ingest_lookups(warehouse, lookup_landing, lookups=lookups)
        ),
        "ingest": lambda: downgrade_file_errors(ingest(warehouse, landing)),
        "transform": lambda: transform(
            warehouse, lookups=lookups, columns=required_columns
        ),
        "forecast": lambda: forecast_additive(
            warehouse, f"{DW}.{FACT_TABLE}", series, FORECAST_TABLE, FORECAST_VIEW
        ),
    }
    if lookup_landing is None:
        del stages["lookups"]
    finished = _finished_stages(warehouse, run_id)
    outcomes = {}
    for stage, run_stage in stages.items():
        if stage in finished:
            outcomes[stage] = finished[stage]
            continue
        outcome = outcomes[stage] = run_stage()
        log_entry = {
            "status": outcome.status,
            "rows": outcome.rows,
            "message": outcome.message,
        }
        warehouse.log(STAGE_LOG, run_id=run_id, stage=stage, **log_entry)
        if outcome.status == ERROR:
            break
    return outcomes


def _finished_stages(warehouse: Warehouse, run_id: str) -> dict[str, Outcome]:
    log_table = warehouse.table(OPS, STAGE_LOG)
    if not log_table.exists():
        return {}
    finished_df = log_table.read().filter(
        (col("run_id") == run_id) & (col("status") != ERROR)
    )
    return {
        row.stage: Outcome(status=row.status, message=row.message, rows=row.rows)
        for row in finished_df.collect()
    }
