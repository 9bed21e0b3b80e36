"""Queries that run a forecast job and return the published rows along with selected model details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from orderloom.operators.backtests import SCORED_MODELS
from orderloom.operators.forecasting import (
    BOOSTED_TREES,
    FORECAST_VALUES,
    RANDOM_FOREST,
)
from orderloom.operators.series import daily_totals, valid_dated_amounts
from orderloom.plans import forecast
from orderloom.plans.archive import publish_run, scored_runs
from orderloom.plans.forecast import ForecastOutcome, Series
from orderloom.plans.full_run import FORECAST_TABLE, run_all
from orderloom.plans.reports import run_report
from orderloom.plans.transform import FACT_TABLE, transform
from orderloom.queries.inputs import LOOKUP_TABLES, SHOP_TABLES, Inputs
from orderloom.queries.landing import ORDER_FOLDER
from orderloom.sources.schemas import FORECAST, ORDERS
from orderloom.warehouse.datasets import ANALYTICS, DW, OPS, RAW, Warehouse

BY_COUNTRY = Series(keys=("country",))
BY_PRODUCT = Series(keys=("product",))
ARCHIVED_RUNS = (date(2025, 5, 16), date(2025, 5, 31))


def forecast_additive_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total daily sales 30 days ahead from trend and seasonality, with an 80% prediction interval.

    Returns one row per historical and future day. On historical days, ``actual_sales`` shows how well the model fits.
    """
    outcome = forecast.forecast_additive(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders()
    )
    return _read_published_forecast(
        outcome, "forecast_date", *FORECAST_VALUES, "actual_sales", "is_future"
    )


def forecast_additive_holidays_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast US sales 60 days ahead, with US holidays as regressors.

    Returns one row per historical and future day. ``holiday_effect`` is the holiday component of that day's
    forecast.
    """
    inputs = Inputs(spark, data_dir)
    outcome = forecast.forecast_additive(
        Warehouse.scratch(spark),
        inputs.table("us_orders"),
        Series(horizon=60),
        holiday_country="US",
        calendar=inputs.table("holiday_calendar"),
    )
    is_holiday = isnotnull("holidays").alias("is_holiday")
    return _read_published_forecast(
        outcome,
        "forecast_date",
        *FORECAST_VALUES,
        "holiday_effect",
        "actual_sales",
        is_holiday,
    )


def forecast_additive_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with one additive model per country, using each country's holidays.

    Returns each country's history plus the 30 days after its last observed date. Countries with only one day of history
    are excluded, and those without a holiday calendar are fitted without holidays.
    """
    inputs = Inputs(spark, data_dir)
    outcome = forecast.forecast_additive(
        Warehouse.scratch(spark),
        inputs.shop_orders(),
        BY_COUNTRY,
        holiday_key="country",
        calendar=inputs.table("holiday_calendar"),
    )
    return _read_published_forecast(
        outcome, "country", "forecast_date", *FORECAST_VALUES, "actual_sales"
    )


def forecast_reconciled_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country 30 days ahead, reconciled so that the countries sum to the total forecast.

    Returns one row per country and future day. ``base_forecast`` is the country's forecast before reconciliation, and
    ``total_forecast`` is the day's sum across countries. Reconciled forecasts are never negative.
    """
    outcome = forecast.forecast_reconciled(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders(), BY_COUNTRY
    )
    return _read_published_forecast(
        outcome,
        "country",
        "forecast_date",
        *FORECAST_VALUES,
        "base_forecast",
        "total_forecast",
    )


def forecast_closed_form_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product 30 days ahead from a linear trend and seasonal means, with an 80% prediction interval.

    The model is pure SQL, so it scales to any number of products. Returns each product's history plus the days after
    its last observed date.
    """
    outcome = forecast.forecast_closed_form(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders(), BY_PRODUCT
    )
    return _read_published_forecast(
        outcome, "product", "forecast_date", *FORECAST_VALUES, "is_future"
    )


def forecast_random_forest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total daily sales 30 days ahead with a random forest on calendar features.

    Returns only future days, with null interval bounds. A random forest averages its training observations, so it
    cannot extrapolate a trend.
    """
    outcome = forecast.forecast_regression(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders()
    )
    return _read_published_forecast(outcome, "forecast_date", *FORECAST_VALUES)


def forecast_boosted_trees_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily item totals 60 days ahead with gradient-boosted trees.

    The amount column, horizon and model type are all parameters of the shared regression job. Returns only future days,
    with null interval bounds.
    """
    orders = Inputs(spark, data_dir).shop_orders()
    series = Series(amount_column="item_total", horizon=60)
    outcome = forecast.forecast_regression(
        Warehouse.scratch(spark), orders, series, model_type=BOOSTED_TREES
    )
    return _read_published_forecast(outcome, "forecast_date", *FORECAST_VALUES)


def forecast_trees_extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a random forest that adds region and country as features. The numeric quantity column is ignored.

    String columns are one-hot encoded. Their future values are unknown, so all indicators are 0 on future days.
    ``feature_count`` includes the six calendar features.
    """
    orders = Inputs(spark, data_dir).shop_orders()
    extra_columns = ["region", "country", "quantity"]
    outcome = forecast.forecast_regression(
        Warehouse.scratch(spark), orders, extras=extra_columns
    )
    return _read_published_forecast(
        outcome,
        "forecast_date",
        *FORECAST_VALUES,
        lit(len(outcome.features)).alias("feature_count"),
    )


def forecast_trees_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a random forest whose extra features, including numeric ones, are forward-filled on future days.

    For slowly changing features, this is an alternative to dropping or zero-filling. Returns only the 30 future days.
    """
    orders = Inputs(spark, data_dir).shop_orders()
    extra_columns = ["country", "quantity", "price"]
    outcome = forecast.forecast_regression(
        Warehouse.scratch(spark), orders, extras=extra_columns, carry_forward=True
    )
    return _read_published_forecast(
        outcome,
        "forecast_date",
        *FORECAST_VALUES,
        lit(len(outcome.features)).alias("feature_count"),
    )


def forecast_forest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with one random forest per country.

    Returns the 30 days after each country's last observed date. ``history_days`` is the number of days its model was
    trained on.
    """
    outcome = forecast.forecast_regression(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders(), BY_COUNTRY
    )
    return _read_published_forecast(
        outcome, "country", "forecast_date", "forecasted_sales", "history_days"
    )


def forecast_global_boosted_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product 30 days ahead with a single gradient-boosted tree model trained on all products.

    Products with a similar ``history_mean`` share learned patterns, so even a product with one day of sales gets weekly
    seasonality.
    """
    return _run_pooled_forecast(spark, data_dir, BOOSTED_TREES)


def forecast_global_forest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product 30 days ahead with a single random forest trained on all products.

    Uses the same training rows and features as ``forecast_global_boosted_by_product``.
    """
    return _run_pooled_forecast(spark, data_dir, RANDOM_FOREST)


def forecast_best_model_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country with the model that scored best on a holdout of its last 30 days.

    Returns 30 future days per country. Every row includes the country's ``best_model`` and each candidate's holdout
    RMSE. Countries with fewer than 60 days of history before the holdout are excluded.
    """
    outcome = forecast.forecast_best_model(
        Warehouse.scratch(spark), Inputs(spark, data_dir).shop_orders(), BY_COUNTRY
    )
    rmse_columns = (f"rmse_{model}" for model in SCORED_MODELS)
    return _read_published_forecast(
        outcome,
        "country",
        "forecast_date",
        "forecasted_sales",
        "best_model",
        *rmse_columns,
    )


def forecast_both_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the additive and regression forecasts for the European orders, and report on both.

    Returns one row per model with its status, its table and view names, and summary statistics from that view.
    """
    warehouse = Warehouse.scratch(spark)
    report = warehouse.table(OPS, "forecast_report")
    report.replace(
        run_report(
            warehouse,
            forecast.forecast_both(
                warehouse, Inputs(spark, data_dir).table("eu_orders")
            ),
        )
    )
    return report.read().drop("message")


def landing_to_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landed order files to a forecast, and join the result to the fact table's daily sales.

    Returns one row for each historical day and each of the next 30 days. ``fact_rows`` counts the rows aggregated into
    ``actual_sales``, after cleaning and lookup joins.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(dw=LOOKUP_TABLES)
    for outcome in run_all(
        warehouse, inputs.landing(ORDER_FOLDER), run_id="first"
    ).values():
        outcome.raise_on_failure()
    forecast_df = warehouse.table(ANALYTICS, FORECAST_TABLE).read_or_empty(FORECAST)
    history_df = daily_totals(
        warehouse.table(DW, FACT_TABLE).read_or_empty(ORDERS), plain_dates=True
    )
    return forecast_df.join(
        history_df.toDF("forecast_date", "actual_sales", "fact_rows"),
        "forecast_date",
        "left",
    )


def timed_orders_to_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the date-only shop orders with the timestamped feed orders, and forecast their combined daily sales.

    The fact table keeps the timestamps, and sales are aggregated by UTC date. Returns one row for each historical day
    and each of the next 30 days; ``dated_rows`` and ``timed_rows`` count the shop and feed rows in ``actual_sales``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw=SHOP_TABLES)
    messages = (
        inputs.table("order_feed")
        .distinct()
        .withColumnRenamed("ordered_at", "order_date")
    )
    warehouse.table(RAW, "order_feed").replace(messages)
    transform(warehouse, lookups=(), columns=["message_id"]).raise_on_failure()
    facts = warehouse.table(DW, FACT_TABLE).read_or_empty(messages.schema)
    outcome = forecast.forecast_additive(warehouse, facts)
    forecast_df = _read_published_forecast(
        outcome, "forecast_date", *FORECAST_VALUES, "actual_sales"
    )
    source_counts = count_if(isnull("message_id")).alias("dated_rows"), count(
        "message_id"
    ).alias("timed_rows")
    history_df = (
        valid_dated_amounts(facts, ["message_id"])
        .groupBy(col("ds").alias("forecast_date"))
        .agg(*source_counts)
    )
    return forecast_df.join(history_df, "forecast_date", "left")


def forecast_archive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each product's forecast as of two dates in May 2025, and score both runs against actual sales.

    Returns one row per product, ``run_date`` and day of the 30-day horizon, read back from the archive. Every row
    includes its run's ``rmse`` over ``days_scored``; only days with sales are scored.
    """
    orders = Inputs(spark, data_dir).shop_orders()
    warehouse = Warehouse.scratch(spark)
    for run_date in ARCHIVED_RUNS:
        publish_run(warehouse, orders, run_date, BY_PRODUCT).raise_on_failure()
    return scored_runs(warehouse, orders, BY_PRODUCT)


def _run_pooled_forecast(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    orders = Inputs(spark, data_dir).shop_orders()
    outcome = forecast.forecast_pooled(
        Warehouse.scratch(spark), orders, BY_PRODUCT, model_type=model_type
    )
    return _read_published_forecast(
        outcome,
        "product",
        "forecast_date",
        "forecasted_sales",
        "history_days",
        "history_mean",
    )


def _read_published_forecast(
    outcome: ForecastOutcome, *columns: Column | str
) -> DataFrame:
    """Return the rows with a non-null forecast. The result is empty if the history was too short."""
    renamed_df = outcome.raise_on_failure().frame.withColumnsRenamed(
        {"ds": "forecast_date", "y": "actual_sales"}
    )
    return renamed_df.filter(isnotnull("forecasted_sales")).select(*columns)
