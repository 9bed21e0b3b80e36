"""Jobs that build reporting tables from stored forecasts. They do not render charts or send email."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from orderloom.functions.sql import literal
from orderloom.operators.charts import forecast_chart_points
from orderloom.operators.runs import category_rollup, digest
from orderloom.operators.series import HORIZON, series_window
from orderloom.operators.stacking import union_all
from orderloom.outcome import SUCCESS, WARNING, Outcome, job
from orderloom.plans.forecast import ForecastOutcome
from orderloom.sources.schemas import FORECAST
from orderloom.sources.sizes import measure
from orderloom.warehouse.datasets import ANALYTICS, BI, Warehouse
from orderloom.warehouse.tables import create_empty_df

RUNS_TABLE = "forecast_runs"
CHART_TABLE = "forecast_charts"
DIGEST_TABLE = "forecast_digest"
ROLLUP_TABLE = "category_forecast_data"


@job("The archiving")
def archive_forecast(
    warehouse: Warehouse, forecast: ForecastOutcome, table: str = RUNS_TABLE
) -> Outcome:
    """Archive a newly published forecast as a run, for use in digests and for later scoring against actuals.

    Only a run with the same model and ``run_date`` is overwritten. Forecasts with different keys need a separate table.
    """
    if forecast.table is None:
        return Outcome(
            status=WARNING, message="There is no published forecast to archive."
        )
    run_columns = (
        f"{literal(forecast.model)} AS model",
        f"{literal(forecast.run_date)} AS run_date",
    )
    run_df = (
        warehouse.table(ANALYTICS, forecast.table).read().selectExpr("*", *run_columns)
    )
    rows_written = warehouse.table(ANALYTICS, table).put_batch(
        run_df, f"{forecast.model}-{forecast.run_date}"
    )
    return Outcome(
        status=SUCCESS,
        message=f"Archived {rows_written} rows in {ANALYTICS}.{table}.",
        rows=rows_written,
    )


@job("The charting")
def write_charts(
    warehouse: Warehouse,
    source: DataFrame | str,
    keys: Sequence[str] = (),
    table: str = CHART_TABLE,
) -> Outcome:
    """Write the chart points (forecast line and interval) for a forecast table or view, one chart per key.

    Points are sorted by key and date within each partition, so filtering on a key can skip most other data.
    """
    forecasts = warehouse.read(source)
    if missing := [name for name in FORECAST.names if name not in forecasts.columns]:
        raise ValueError(f"The source lacks the columns {', '.join(missing)}.")
    points = forecast_chart_points(forecasts, keys).sortWithinPartitions(
        *keys, "forecast_date"
    )
    rows_written = warehouse.table(ANALYTICS, table).replace(points)
    return Outcome(
        status=SUCCESS,
        message=f"Wrote {rows_written} points to {ANALYTICS}.{table}.",
        rows=rows_written,
    )


@job("The digest")
def write_digest(
    warehouse: Warehouse,
    runs: DataFrame | str,
    keys: Sequence[str],
    table: str = DIGEST_TABLE,
) -> Outcome:
    """Overwrite the digest table that feeds notifications, with one row per series and model."""
    rows_written = warehouse.table(ANALYTICS, table).replace(
        digest(warehouse.read(runs), keys)
    )
    return Outcome(
        status=SUCCESS,
        message=f"Wrote {rows_written} lines to {ANALYTICS}.{table}.",
        rows=rows_written,
    )


@job("The rollup")
def publish_category_rollup(
    warehouse: Warehouse,
    runs: DataFrame | str,
    catalog: DataFrame | str,
    table: str = ROLLUP_TABLE,
    view: str = "v_category_forecast",
) -> Outcome:
    """Publish the product forecasts aggregated by category."""
    rows_written = warehouse.publish(
        category_rollup(warehouse.read(runs), measure(warehouse.read(catalog))),
        table,
        view,
        order_by=["category", "model", "run_date", "forecast_date"],
        description="Product forecasts added up per category, model and run.",
        labels={"model": "category_rollup"},
    )
    return Outcome(
        status=SUCCESS,
        message=f"Published {rows_written} rows as {BI}.{view}.",
        rows=rows_written,
    )


def run_report(
    warehouse: Warehouse,
    outcomes: Mapping[str, ForecastOutcome],
    horizon: int = HORIZON,
) -> DataFrame:
    """Summarize a total-sales forecast: one row per model, with its status and statistics from its published view."""

    def summarize_model(model: str, outcome: ForecastOutcome) -> DataFrame:
        view_df = (
            warehouse.read(f"{BI}.{outcome.view}")
            if outcome.view
            else create_empty_df(warehouse.spark, FORECAST)
        )
        is_future = f"datediff(max(forecast_date) {series_window(())}, forecast_date) < {horizon} AS is_future"
        return view_df.selectExpr("*", is_future).selectExpr(
            f"{literal(model)} AS model",
            f"{literal(outcome.status)} AS status",
            f"{literal(outcome.history_days)} AS history_days",
            f"string({literal(outcome.table)}) AS forecast_table",
            f"string({literal(outcome.view)}) AS forecast_view",
            "count(*) AS rows_written",
            "min(forecast_date) AS first_date",
            "max(forecast_date) AS last_date",
            "sum(if(is_future, forecasted_sales, NULL)) AS future_total",
            f"{literal(outcome.message)} AS message",
        )

    return union_all(
        [summarize_model(model, outcome) for model, outcome in outcomes.items()]
    )
