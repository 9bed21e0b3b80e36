"""Queries that build and profile daily time series and evaluate models on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import with_calendar_features
from orderloom.operators import backtests, features, forecasting, seasonal
from orderloom.operators.lookups import COUNTRY, PRODUCT, daily_totals_by_label
from orderloom.operators.series import (
    HORIZON,
    daily_totals,
    valid_dated_amounts,
    future_days,
    forecast_readiness,
)
from orderloom.operators.stacking import union_tables
from orderloom.queries.inputs import ORDER_TABLES, Inputs
from orderloom.sources.holidays import calendar_for_orders
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import measure


def daily_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales across all sources.

    Returns one row per day with orders, where ``y`` is the total amount of its ``order_rows``. As in every daily
    series, orders without a date or a finite amount are excluded.
    """
    return daily_totals(
        union_tables(list(Inputs(spark, data_dir).tables(*ORDER_TABLES).values()))
    )


def daily_sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the enriched orders into daily sales per country name and product category.

    Totals match the fact table: unmatched keys are grouped under null, and duplicate lookup keys are counted once per
    match.
    """
    inputs = Inputs(spark, data_dir)
    lookup_tables = inputs.measured_lookups()
    labels = {
        "country_name": (COUNTRY, lookup_tables[COUNTRY]),
        "category": (PRODUCT, lookup_tables[PRODUCT]),
    }
    return daily_totals_by_label(inputs.shop_orders(), labels)


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression training table per country, with region, quantity and price as extra features.

    Returns one row per country and day, with its sales, the maximum of each extra feature and the calendar features.
    Days missing a quantity or price cannot be used for training and are excluded.
    """
    return features.build_training_table(
        Inputs(spark, data_dir).shop_orders(),
        ["country"],
        ["region", "quantity", "price"],
    )


def daily_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the reseller's sales channel per destination and day.

    The output is in long format, with one row per destination, day and ``feature``. ``value`` is 1 for the day's
    channel (the maximum in code point order) and 0 for all others.
    """
    daily_df = daily_totals(
        Inputs(spark, data_dir).table("reseller_orders"),
        ["ship_to"],
        extras=["channel"],
    )
    return features.one_hot_encode(daily_df, ["ship_to"], "channel")


def future_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next 30 days for each product, with the calendar features used for regression predictions.

    Dates start after each product's last sale, so they lie in the past for discontinued products.
    """
    sales_df = valid_dated_amounts(Inputs(spark, data_dir).shop_orders(), ["product"])
    return with_calendar_features(future_days(sales_df, ["product"]))


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each product has enough history to forecast, and which seasonalities it supports.

    Review this before relying on a forecast. Returns one row per product, with its days of history, date gaps and
    unusable orders. ``status`` is ``error`` for fewer than two days of history.
    """
    return forecast_readiness(Inputs(spark, data_dir).shop_orders(), ["product"])


def series_decomposition_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily sales into trend, weekly seasonality, yearly seasonality and remainder.

    The four components sum to ``y``. They are fitted sequentially, and a seasonal component is 0 if the history is
    shorter than two of its periods.
    """
    inputs = Inputs(spark, data_dir)
    daily_df = daily_totals_by_label(
        inputs.shop_orders(),
        {"category": (PRODUCT, measure(inputs.table(PRODUCT.table)))},
    )
    components_df = seasonal.fitted_series(daily_df, ["category"])
    return components_df.select(
        "category", "ds", "y", "trend", "weekly", "yearly", "remainder"
    )


def national_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in European and US holidays for the years spanned by the orders and their forecasts.

    There is one row per country, day and holiday; ``is_observed`` flags the day off for a weekend holiday. An order
    country with no calendar gets a single row, with ``has_calendar`` false and its order count in ``order_rows``.
    """
    return calendar_for_orders(Inputs(spark, data_dir).shop_orders(), HORIZON)


def holiday_effects_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each holiday's effect on its country's sales, net of trend and seasonality.

    Returns one row per country and holiday. ``effect`` is the closed-form model's mean residual over ``days_observed``;
    with few observations it is mostly noise.
    """
    return seasonal.holiday_effects(
        _daily_country_sales_with_holidays(Inputs(spark, data_dir)), ["country"]
    )


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily sales per country, net of trend and seasonality, for review before forecasting.

    ``score`` is the distance from ``expected_sales`` in robust standard deviations. Only days more than five deviations
    away are returned.
    """
    return seasonal.detect_anomalies(
        daily_totals(Inputs(spark, data_dir).shop_orders(), ["country"]), ["country"]
    )


def seasonal_joint_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit trend, weekday, month and holiday terms to each country's sales.

    With sequential fitting, a December holiday would inflate the whole month; a single least-squares fit separates the
    effects. Returns one row per country and day, with actual sales ``y`` and the ``fitted`` value.
    """
    fit_df = forecasting.fit_joint_least_squares(
        _daily_country_sales_with_holidays(Inputs(spark, data_dir)), ["country"]
    )
    return fit_df.filter("error IS NULL").select("country", "ds", "y", "fitted")


def trend_changepoints_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and magnitude of each country's trend changepoints.

    There is one row per changepoint retained by the additive model, with the trend level on that day and the daily
    slope before and after.
    """
    daily_df = daily_totals(Inputs(spark, data_dir).shop_orders(), ["country"])
    return forecasting.trend_changepoints(daily_df, ["country"])


def backtest_holdout_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three models and a mean baseline on the last 30 days of total sales.

    Models are trained only on earlier days. Returns one row per model and holdout day, each with the model's overall
    ``rmse``. A model that doesn't beat the baseline is not worth publishing.
    """
    return backtests.predict_holdout(
        daily_totals(Inputs(spark, data_dir).shop_orders()), ()
    )


def backtest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest with six monthly cutoffs per product.

    A single holdout can score well by chance; six show whether the closed-form model suits a product. Returns one row
    per product and ``cutoff`` that has both training and test data.
    """
    daily_df = daily_totals(Inputs(spark, data_dir).shop_orders(), ["product"]).drop(
        "order_rows"
    )
    daily_df, metrics = ScratchDir(spark).save_observed(
        daily_df, F.max("ds").alias("last_day")
    )
    return backtests.rolling_origin(daily_df, ["product"], metrics["last_day"])


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error per boosting round on total sales, to choose the number of rounds.

    Round 0 is the mean baseline. Trees added after the round flagged ``is_best`` only overfit.
    """
    return backtests.compute_boosting_learning_curve(
        daily_totals(Inputs(spark, data_dir).shop_orders())
    )


def _daily_country_sales_with_holidays(inputs: Inputs) -> DataFrame:
    daily_df = daily_totals(inputs.shop_orders(), ["country"]).drop("order_rows")
    return forecasting.with_holidays(
        daily_df, measure(inputs.table("holiday_calendar")), "country"
    )
