"""Spark pipelines for sales data: CSV ingestion, warehouse loading and forecast publishing."""

from orderloom.operators.lookups import Lookup
from orderloom.outcome import Outcome
from orderloom.plans.archive import publish_run, scored_runs
from orderloom.plans.file_loads import append_strict, load_typed_rows, quarantine
from orderloom.plans.forecast import (
    Series,
    forecast_additive,
    forecast_best_model,
    forecast_both,
    forecast_closed_form,
    forecast_pooled,
    forecast_reconciled,
    forecast_regression,
)
from orderloom.plans.full_run import run_all
from orderloom.plans.loads import MonthlyLayout, clean_table, load_table, reload_month
from orderloom.plans.merges import (
    add_to_daily_totals,
    merge_catalog_changes,
    merge_order_messages,
)
from orderloom.plans.reports import (
    archive_forecast,
    publish_category_rollup,
    write_charts,
    write_digest,
)
from orderloom.plans.transform import refresh_lookups, transform
from orderloom.session import build_session
from orderloom.sources.scratch import scratch_scope
from orderloom.warehouse.datasets import Warehouse

__all__ = [
    "Lookup",
    "MonthlyLayout",
    "Outcome",
    "Series",
    "Warehouse",
    "add_to_daily_totals",
    "append_strict",
    "archive_forecast",
    "build_session",
    "clean_table",
    "forecast_additive",
    "forecast_best_model",
    "forecast_both",
    "forecast_closed_form",
    "forecast_pooled",
    "forecast_reconciled",
    "forecast_regression",
    "load_table",
    "load_typed_rows",
    "merge_catalog_changes",
    "merge_order_messages",
    "publish_category_rollup",
    "publish_run",
    "quarantine",
    "refresh_lookups",
    "reload_month",
    "run_all",
    "scored_runs",
    "scratch_scope",
    "transform",
    "write_charts",
    "write_digest",
]
