"""Reports on stored forecast runs.

A run is identified by its series, ``model`` and ``run_date`` (the last day of its training history). Rows with the same
run and ``forecast_date`` are duplicates from retried loads and are deduplicated before any window function is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.functions.sql import exprs, quote
from orderloom.functions.values import is_finite
from orderloom.operators.forecasting import ADDITIVE, FORECAST_VALUES
from orderloom.operators.joins import size_aware_join
from orderloom.operators.quality import quantile_estimates
from orderloom.operators.series import series_window
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame

# Sales within half a cent of a bound count as inside the prediction interval.
BOUND_TOLERANCE = 0.005

BOUNDS = ("forecast_lower_bound", "forecast_upper_bound")
HAS_RANGE = f"coalesce({' AND '.join(map(is_finite, BOUNDS))}, false)"

_WEEK_AHEAD = "int(ceil(datediff(forecast_date, run_date) / 7)) AS week_ahead"


def outside_range(value_expr: str, tolerance: float = BOUND_TOLERANCE) -> str:
    """Build SQL that yields ``below`` or ``above`` if the value is out of bounds by more than ``tolerance``, else null."""
    return f"""CASE WHEN {value_expr} < forecast_lower_bound - {tolerance} THEN 'below'
        WHEN {value_expr} > forecast_upper_bound + {tolerance} THEN 'above' END"""


def valid_predictions(runs: DataFrame) -> DataFrame:
    """Return deduplicated, finite forecasts for dates after their run date."""
    return runs.filter(
        f"forecast_date > run_date AND {is_finite('forecasted_sales')}"
    ).distinct()


def latest_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the deduplicated rows of each key's latest run, aggregating to one row per day before the window."""
    days = _latest_per_day(runs, keys).selectExpr(
        "*", f"max(run_date) {series_window(keys)} AS newest"
    )
    return days.filter("run_date = newest").drop("newest")


def digest(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the latest run per series and model: horizon, totals, peak day and whether it has prediction intervals."""
    aggs = exprs(
        "count(*) AS forecast_days",
        "min(forecast_date) AS first_date",
        "max(forecast_date) AS last_date",
        "sum(forecasted_sales) AS total_sales",
        "avg(forecasted_sales) AS mean_sales",
        "min(forecasted_sales) AS min_sales",
        "max(forecasted_sales) AS max_sales",
        "min_by(forecast_date, struct(-forecasted_sales, forecast_date)) AS peak_date",
        f"bool_and({HAS_RANGE}) AS has_range",
    )
    return (
        valid_predictions(latest_runs(runs, [*keys, "model"]))
        .groupBy(*keys, "model", "run_date")
        .agg(*aggs)
    )


def compare_models(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each tree model run with the additive run of the same date, over their common forecast dates."""
    valid_df = valid_predictions(runs)
    additive_df = (
        valid_df.filter(f"model = '{ADDITIVE}'")
        .drop("model")
        .withColumnRenamed("forecasted_sales", "additive")
    )
    tree_df = valid_df.filter(f"model != '{ADDITIVE}'").drop(*BOUNDS)
    metrics = exprs(
        "count(*) AS shared_days",
        "sum(additive) AS additive_total",
        "sum(forecasted_sales) AS model_total",
        "avg(abs(forecasted_sales - additive)) AS mean_abs_difference",
        f"count_if({HAS_RANGE} AND {outside_range('forecasted_sales', 0)} IS NOT NULL) AS days_outside_range",
    )
    joined_df = tree_df.join(
        additive_df.hint("merge"), [*keys, "run_date", "forecast_date"]
    )
    return joined_df.groupBy(*keys, "run_date", "model").agg(*metrics)


def forecast_revisions(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change between the two latest runs for each series, model and forecast date with multiple runs."""
    partition_keys = [*keys, "model", "forecast_date"]
    window = series_window(partition_keys, "ORDER BY run_date")
    return (
        valid_predictions(runs.select(*partition_keys, "run_date", "forecasted_sales"))
        .selectExpr(
            *map(quote, partition_keys),
            f"bigint(row_number() {window}) AS runs",
            "run_date",
            "forecasted_sales",
            f"lag(run_date) {window} AS previous_run_date",
            f"lag(forecasted_sales) {window} AS previous_sales",
            f"lead(run_date) {window} AS next_run_date",
        )
        .filter("runs > 1 AND next_run_date IS NULL")
        .selectExpr(
            "* EXCEPT (next_run_date)", "forecasted_sales - previous_sales AS change"
        )
        .selectExpr("*", "try_divide(change, abs(previous_sales)) AS relative_change")
    )


def category_rollup(runs: DataFrame, catalog: SizedFrame) -> DataFrame:
    """Sum product forecasts by category, run and day. A product counts once in each category it belongs to."""
    categories = catalog.narrowed(
        catalog.frame.select("product", "category").distinct()
    )
    return (
        size_aware_join(
            valid_predictions(runs.drop(*BOUNDS)),
            categories,
            ["product"],
            nulls_match=False,
        )
        .groupBy("category", "model", "run_date", "forecast_date")
        .agg(
            *exprs("sum(forecasted_sales) AS forecasted_sales", "count(*) AS products")
        )
    )


def forecast_accuracy(
    runs: DataFrame, daily: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute error metrics and prediction interval coverage per run, over the days that had sales."""
    metrics = exprs(
        "count(*) AS days_scored",
        "avg(forecasted_sales - y) AS bias",
        "avg(abs(forecasted_sales - y)) AS mae",
        "sqrt(avg(pow(forecasted_sales - y, 2))) AS rmse",
        f"count_if({HAS_RANGE}) AS range_days",
        f"count_if({HAS_RANGE} AND {outside_range('y')} IS NULL) AS days_in_range",
    )
    return (
        _with_actuals(runs, daily, keys)
        .groupBy(*keys, "model", "run_date")
        .agg(*metrics)
    )


def error_bands(runs: DataFrame, daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the p10, median and p90 of the actual-to-forecast sales ratio per model and week ahead."""
    ratio_quantiles = quantile_estimates(
        "y / forecasted_sales", ratio_p10=0.1, ratio_p50=0.5, ratio_p90=0.9
    )
    joined_df = _with_actuals(
        runs.filter("forecasted_sales > 0").drop(*BOUNDS), daily, keys
    )
    return joined_df.groupBy("model", expr(_WEEK_AHEAD)).agg(
        *exprs("count(*) AS n", *ratio_quantiles)
    )


def calibrated_ranges(
    runs: DataFrame, daily: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest predictions per series and model, with an 80% interval derived from the model's ``error_bands``.

    ``ratios_seen`` is the number of past errors the interval is based on. Non-positive forecasts get no interval.
    """
    bands = ScratchDir(runs.sparkSession).save_measured(error_bands(runs, daily, keys))
    latest_df = valid_predictions(latest_runs(runs, [*keys, "model"])).drop(*BOUNDS)
    joined_df = size_aware_join(
        latest_df.selectExpr("*", _WEEK_AHEAD),
        bands,
        ["model", "week_ahead"],
        nulls_match=False,
    )
    return joined_df.selectExpr(
        *map(quote, latest_df.columns),
        "if(forecasted_sales > 0, forecasted_sales * ratio_p10, NULL) AS range_low",
        "if(forecasted_sales > 0, forecasted_sales * ratio_p90, NULL) AS range_high",
        "coalesce(n, 0) AS ratios_seen",
    )


def expected_ranges(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bounds for each series and day ``ds`` from the latest earlier additive run that has both bounds."""
    eligible_runs = runs.filter(
        f"model = '{ADDITIVE}' AND run_date < forecast_date AND {HAS_RANGE}"
    )
    return (
        _latest_per_day(eligible_runs, keys)
        .drop("forecasted_sales")
        .withColumnRenamed("forecast_date", "ds")
    )


def _latest_per_day(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_values = (f"max_by({name}, run_date) AS {name}" for name in FORECAST_VALUES)
    return runs.groupBy(*keys, "forecast_date").agg(
        *exprs("max(run_date) AS run_date", *latest_values)
    )


def _with_actuals(runs: DataFrame, daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join predictions to actual sales.

    Both sides grow with the number of series and have few rows per key, so use a sort-merge join instead of a broadcast.
    The date filter is pushed down to the orders scan, which avoids aggregating the years before the first run.
    """
    since_first_run = daily.filter(
        col("ds") > runs.selectExpr("min(run_date)").scalar()
    )
    actuals = since_first_run.select(*keys, "ds", "y").withColumnRenamed(
        "ds", "forecast_date"
    )
    return valid_predictions(runs).join(actuals.hint("merge"), [*keys, "forecast_date"])
