"""Reshape time series for charting. Rendering and delivery are left to the BI tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.functions.names import chart_name
from orderloom.functions.sql import exprs, quote
from orderloom.functions.values import is_finite
from orderloom.operators.joins import fits_broadcast, size_aware_join
from orderloom.operators.runs import BOUNDS, HAS_RANGE, latest_runs
from orderloom.operators.series import daily_totals, series_window
from orderloom.sources.schemas import FORECAST
from orderloom.sources.scratch import ScratchDir

CHART_POINTS = 200


def forecast_chart_points(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return chart points for each key, numbered by date. If ``run_date`` is present, only the latest run is used."""
    has_run_date = "run_date" in forecasts_df.columns
    latest_df = (
        latest_runs(forecasts_df, keys)
        if has_run_date
        else forecasts_df.select(*keys, *FORECAST.names).distinct()
    )
    return latest_df.filter(is_finite("forecasted_sales")).selectExpr(
        *map(quote, keys),
        "forecast_date",
        *(["run_date"] if has_run_date else []),
        f"row_number() {series_window(keys, 'ORDER BY forecast_date')} AS point_no",
        "forecasted_sales AS line_value",
        *_bound_exprs("range_low", "range_high"),
    )


def actual_and_forecast(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a forecast DataFrame to points: ``kind`` (``actual`` or ``forecast``), ``ds``, ``value`` and bounds."""
    return _actual_points(frame.filter("NOT is_future"), keys).unionByName(
        _forecast_points(frame, keys)
    )


def history_with_latest_runs(
    orders_df: DataFrame, runs: DataFrame, key: str
) -> DataFrame:
    """Return actual daily sales and the latest forecast for each series and model in ``runs``, with ``chart_name``."""
    chart_keys = [key, "model"]
    name_expr = f"{chart_name(quote(key), 'model')} AS chart_name"
    charts = ScratchDir(runs.sparkSession).save_measured(
        runs.select(*chart_keys).distinct().selectExpr("*", name_expr)
    )
    if fits_broadcast(charts):
        orders_df = size_aware_join(
            orders_df, charts.select(key), [key], "left_semi", nulls_match=False
        )
    actuals_df = size_aware_join(
        daily_totals(orders_df, [key]), charts, [key], "inner", nulls_match=False
    )
    latest_df = latest_runs(runs, chart_keys).selectExpr(
        "*", "forecast_date AS ds", name_expr
    )
    points_df = _actual_points(actuals_df, charts.frame.columns).unionByName(
        _forecast_points(latest_df, charts.frame.columns)
    )
    return points_df.selectExpr("* EXCEPT (chart_name)", "chart_name")


def downsample(
    daily_df: DataFrame, keys: Sequence[str], points: int = CHART_POINTS
) -> DataFrame:
    """Aggregate each series into equal-width date buckets. Min and max preserve peaks the mean would smooth out."""
    first_date = f"min(ds) {series_window(keys)}"
    last_date = f"max(ds) {series_window(keys)}"
    bucket = f"int(datediff(ds, {first_date}) * {points}L DIV (datediff({last_date}, {first_date}) + 1)) AS bucket"
    agg_exprs = exprs(
        "count(*) AS days",
        "min(ds) AS first_date",
        "max(ds) AS last_date",
        "avg(y) AS mean_sales",
        "min(y) AS min_sales",
        "max(y) AS max_sales",
    )
    return daily_df.selectExpr("*", bucket).groupBy(*keys, "bucket").agg(*agg_exprs)


def _bound_exprs(*aliases: str) -> list[str]:
    """Build SQL expressions for the prediction interval bounds. Both are null if either is missing."""
    return [
        f"if({HAS_RANGE}, {bound}, NULL) AS {alias}"
        for bound, alias in zip(BOUNDS, aliases)
    ]


def _actual_points(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    point_exprs = (
        "'actual' AS kind",
        "ds",
        "y AS value",
        "double(NULL) AS lower",
        "double(NULL) AS upper",
    )
    return daily_df.selectExpr(*map(quote, keys), *point_exprs)


def _forecast_points(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    point_exprs = (
        "'forecast' AS kind",
        "ds",
        "forecasted_sales AS value",
        *_bound_exprs("lower", "upper"),
    )
    return forecasts_df.filter(is_finite("forecasted_sales")).selectExpr(
        *map(quote, keys), *point_exprs
    )
