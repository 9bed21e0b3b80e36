"""Queries on published forecasts: charts, digests, run comparisons and accuracy against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import charts, runs
from orderloom.operators.series import daily_totals
from orderloom.plans import reports
from orderloom.queries.inputs import Inputs
from orderloom.warehouse.datasets import ANALYTICS, Warehouse

RUNS = "published_forecasts"
PRODUCT = ["product"]


def forecast_chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the latest forecast and prediction interval per product and model.

    Returns one row per point, numbered by date within its chart. A point has an interval only if both bounds are set.
    """
    warehouse = Warehouse.scratch(spark)
    reports.write_charts(
        warehouse, Inputs(spark, data_dir).table(RUNS), ["product", "model"]
    ).raise_on_failure()
    return warehouse.table(ANALYTICS, reports.CHART_TABLE).read()


def forecast_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest forecast in one row per product and model.

    Provides the content for notifications: the forecast horizon, the total, mean, minimum and maximum over it, and the
    peak date.
    """
    warehouse = Warehouse.scratch(spark)
    reports.write_digest(
        warehouse, Inputs(spark, data_dir).table(RUNS), PRODUCT
    ).raise_on_failure()
    return warehouse.table(ANALYTICS, reports.DIGEST_TABLE).read()


def forecast_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the product forecasts by category and publish the result.

    Returns one row per category, model, run and future day. Products missing from the catalog are grouped under null.
    Prediction bounds are omitted because they are not additive.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    reports.publish_category_rollup(
        warehouse, inputs.table(RUNS), inputs.table("product_catalog")
    ).raise_on_failure()
    return warehouse.table(ANALYTICS, reports.ROLLUP_TABLE).read()


def chart_history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each product's actual sales and latest forecast into one chart per model.

    Returns one row per point, with ``kind`` set to ``actual`` or ``forecast``. Sales after the run date are included to
    show how the forecast is performing. ``chart_name`` is safe to use as a file name.
    """
    inputs = Inputs(spark, data_dir)
    return charts.history_with_latest_runs(
        inputs.shop_orders(), inputs.table(RUNS), "product"
    )


def chart_downsampled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each country's daily sales to at most 200 chart points.

    Each point covers an equal-sized bucket of the country's history and reports the bucket's minimum, maximum and mean
    daily sales.
    """
    return charts.downsample(
        daily_totals(Inputs(spark, data_dir).shop_orders(), ["country"]), ["country"]
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree model forecasts with the additive forecast from the same run.

    When two models diverge, treat both with caution. Returns one row per product, run date and tree model, summed over
    the future days that both runs cover.
    """
    return runs.compare_models(Inputs(spark, data_dir).table(RUNS), PRODUCT)


def forecast_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the latest run revised each day's forecast.

    For planners who acted on the earlier forecast. Returns one row per product, model and day with at least two runs.
    """
    return runs.forecast_revisions(Inputs(spark, data_dir).table(RUNS), PRODUCT)


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every forecast run against subsequent actual sales.

    Returns one row per run; only days with sales are scored. A positive ``bias`` indicates over-forecasting. A
    well-calibrated prediction interval covers the actual value on about 80% of ``range_days``.
    """
    inputs = Inputs(spark, data_dir)
    return runs.forecast_accuracy(
        inputs.table(RUNS), daily_totals(inputs.shop_orders(), PRODUCT), PRODUCT
    )


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 80% error bands per model and horizon week, providing bounds for tree models, which have none.

    The bands are multiplicative: 80% of actuals fell between ``ratio_p10`` and ``ratio_p90`` times their forecast. They
    are estimated from ``n`` past days.
    """
    inputs = Inputs(spark, data_dir)
    return runs.error_bands(
        inputs.table(RUNS), daily_totals(inputs.shop_orders(), PRODUCT), PRODUCT
    )


def forecast_calibrated_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest forecasts with 80% prediction intervals calibrated on each model's past errors.

    There is one row per product, model (including tree models) and future day. Each interval is based on
    ``ratios_seen`` earlier forecasts for the same horizon week. Errors are pooled across products, so the interval is
    too wide for bestsellers, whose daily sales vary less.
    """
    inputs = Inputs(spark, data_dir)
    return runs.calibrated_ranges(
        inputs.table(RUNS), daily_totals(inputs.shop_orders(), PRODUCT), PRODUCT
    )
