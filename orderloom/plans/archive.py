"""Archive forecasts by run date so that they can be scored once actuals are available."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.functions.sql import exprs, quote_identifiers, literal, quote
from orderloom.operators.forecasting import (
    ADDITIVE,
    FORECAST_VALUES,
    additive_forecast,
    repartition_by_series,
    series_statuses,
)
from orderloom.operators.series import series_window, with_future_days
from orderloom.outcome import ERROR, SUCCESS, Outcome, job
from orderloom.plans.forecast import Series
from orderloom.session import run_concurrently
from orderloom.sources.scratch import ScratchDir
from orderloom.warehouse.datasets import ANALYTICS, Warehouse
from orderloom.warehouse.tables import Partitioning

ARCHIVE_TABLE = "forecast_archive"


@job("The run")
def publish_run(
    warehouse: Warehouse,
    source: DataFrame | str,
    run_date: date,
    series: Series = Series(keys=("product",)),
    archive: str = ARCHIVE_TABLE,
) -> Outcome:
    """Fit the additive model to each series through ``run_date`` and archive the forecast for the following days.

    The archive is partitioned by run date, so a rerun overwrites only its own partition. The view ``v_<archive>``
    shows the latest run of each series. ``<archive>_status`` records ``history_days`` for every series and run date,
    including those with insufficient history.
    """
    keys = series.keys
    run_date_expr = f"{literal(run_date)} AS run_date"
    archive_table = warehouse.table(ANALYTICS, archive)
    status_table = warehouse.table(ANALYTICS, f"{archive}_status")
    history_df = repartition_by_series(
        series.daily(warehouse.read(source)).filter(col("ds") <= run_date), keys
    )
    fitted_df = additive_forecast(
        with_future_days(history_df, keys, series.horizon, run_date), keys
    ).filter("is_future")
    future_df, metrics = ScratchDir(warehouse.spark).save_observed(
        fitted_df.select(*keys, "ds", *FORECAST_VALUES, "history_days", "error"),
        *exprs("count(error) AS failures"),
    )
    output_df = future_df.filter("error IS NULL").selectExpr(
        *map(quote, keys),
        f"'{ADDITIVE}' AS model",
        run_date_expr,
        "ds AS forecast_date",
        *FORECAST_VALUES,
    )
    partitioning = Partitioning("run_date", keys)
    rows_written, _ = run_concurrently(
        warehouse.spark,
        lambda: archive_table.replace_partitions(output_df, partitioning, [run_date]),
        lambda: status_table.replace_partitions(
            series_statuses(future_df, keys).selectExpr("*", run_date_expr),
            partitioning,
            [run_date],
        ),
    )
    latest_run_sql = f"""SELECT * EXCEPT (newest) FROM (SELECT *, max(run_date) {series_window(keys)} AS newest
        FROM {archive_table.full_name}) WHERE run_date = newest ORDER BY {quote_identifiers([*keys, "forecast_date"])}"""
    warehouse.publish_view(
        f"v_{archive}",
        latest_run_sql,
        "The newest archived run of each series.",
        {"model": ADDITIVE},
    )
    return Outcome(
        status=SUCCESS if rows_written else ERROR,
        message=f"Archived {rows_written} rows as of {run_date} in {ANALYTICS}.{archive}.",
        rows=rows_written,
        warnings=(
            [f"Some series have no forecast: see {ANALYTICS}.{status_table.name}."]
            if metrics["failures"]
            else []
        ),
    )


def scored_runs(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(keys=("product",)),
    archive: str = ARCHIVE_TABLE,
) -> DataFrame:
    """Join archived forecasts to ``actual_sales`` and compute ``days_scored`` and ``rmse`` per series and run."""
    run_keys = [*series.keys, "run_date"]
    forecasts_df = warehouse.table(ANALYTICS, archive).read().drop("model")
    history_days_df = (
        warehouse.table(ANALYTICS, f"{archive}_status")
        .read()
        .select(*run_keys, "history_days")
    )
    daily_df = series.daily(warehouse.read(source)).filter(
        col("ds") > history_days_df.select(F.min("run_date")).scalar()
    )
    actuals_df = daily_df.withColumnsRenamed(
        {"ds": "forecast_date", "y": "actual_sales"}
    )
    return _join_last_column(
        _join_last_column(forecasts_df, history_days_df), actuals_df
    ).selectExpr(
        *map(quote, run_keys),
        "forecast_date",
        *FORECAST_VALUES,
        "history_days",
        "actual_sales",
        f"count(actual_sales) {series_window(run_keys)} AS days_scored",
        f"sqrt(avg(pow(forecasted_sales - actual_sales, 2)) {series_window(run_keys)}) AS rmse",
    )


def _join_last_column(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the last column of ``lookup_df`` onto ``df``, using its other columns as null-safe join keys.

    Uses a sort-merge join because both sides grow with the number of series and neither has a hot key.
    """
    *join_keys, value_column = lookup_df.columns
    left = df.alias("l")
    right = lookup_df.alias("r").hint("merge")
    join_condition = expr(
        " AND ".join(f"l.{quote(key)} <=> r.{quote(key)}" for key in join_keys)
    )
    return left.join(right, join_condition, "left").select("l.*", f"r.{value_column}")
