"""Closed-form seasonal model: a least-squares linear trend, then mean residuals by weekday, then by month.

It needs no Python UDFs and only one shuffle of the daily series, since all its windows share the same partitioning.
This makes it suitable for millions of series. A window partition never holds more than one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.sql import exprs, quote
from orderloom.operators.series import (
    HORIZON,
    MIN_TREND_DAYS,
    WEEKLY_SPAN,
    YEARLY_SPAN,
    repartition_by_day_count,
    series_window,
    with_future_days,
)

# 80% of a normal distribution lies within this many standard deviations of its mean.
BAND_DEVIATIONS = 1.2816

# A normal distribution's standard deviation is this many times its median absolute deviation.
MAD_SCALE_FACTOR = 1.4826
ANOMALY_THRESHOLD = 5.0
# If the model fits a series to within a cent on most days, its residual scale is too small to score anomalies.
MIN_TYPICAL_DEVIATION = 0.01

_WEEKDAYS = range(7)


def decompose(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend``, ``weekly``, ``yearly``, their sum ``fitted``, the ``remainder`` and the series' ``history_days``.

    Days with a null ``y`` are excluded from the fit but still predicted. A seasonal component is 0 if the history is too
    short or does not contain that weekday or month. The trend is null for series with fewer than two days.
    """
    by_series = series_window(keys)
    by_weekday = series_window([*keys, "_weekday"])
    by_month = series_window([*keys, "_month"])
    observed_day = "if(y IS NULL, NULL, _day)"
    return (
        days.selectExpr(
            "*",
            "double(unix_date(ds)) AS _day",
            "weekday(ds) AS _weekday",
            "month(ds) AS _month",
        )
        .selectExpr(
            "*",
            f"count(y) {by_series} AS history_days",
            f"max({observed_day}) {by_series} - min({observed_day}) {by_series} AS _span",
            f"avg(y) {by_series} + regr_slope(y, _day) {by_series} * (_day - avg({observed_day}) {by_series}) AS trend",
        )
        .selectExpr(
            "*",
            f"if(_span < {WEEKLY_SPAN}, 0, coalesce(avg(y - trend) {by_weekday}, 0)) AS weekly",
        )
        .selectExpr(
            "*",
            f"if(_span < {YEARLY_SPAN}, 0, coalesce(avg(y - trend - weekly) {by_month}, 0)) AS yearly",
        )
        .selectExpr(
            "* EXCEPT (_day, _span, _weekday, _month)",
            "trend + weekly + yearly AS fitted",
        )
        .selectExpr("*", "y - fitted AS remainder")
    )


def fitted_series(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``decompose`` and drop series that are too short to fit a trend."""
    return decompose(days, keys).filter(f"history_days >= {MIN_TREND_DAYS}")


def closed_form_forecast(
    daily: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return a forecast DataFrame (see ``operators.forecasting``) with predictions and 80% bounds for every day.

    More series increase the partition count, not the partition size. Pass the source ``orders`` for cheaper sizing.
    """
    days = with_future_days(
        repartition_by_day_count(daily.select(*keys, "ds", "y"), keys, horizon, orders),
        keys,
        horizon,
    )
    return (
        decompose(days, keys)
        .selectExpr(
            "*",
            f"{BAND_DEVIATIONS} * stddev_samp(remainder) {series_window(keys)} AS spread",
        )
        .selectExpr(
            *map(quote, days.columns),
            "history_days",
            "fitted AS forecasted_sales",
            "fitted - spread AS forecast_lower_bound",
            "fitted + spread AS forecast_upper_bound",
            f"if(history_days < {MIN_TREND_DAYS}, 'The model needs {MIN_TREND_DAYS} days of history.', NULL) AS error",
        )
    )


def holiday_effects(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean residual after trend and seasonality per series and holiday. Requires a ``holidays`` column."""
    return (
        fitted_series(days, keys)
        .selectExpr("*", "explode(holidays) AS holiday_name")
        .groupBy(*keys, "holiday_name")
        .agg(
            *exprs(
                "count(*) AS days_observed",
                "avg(remainder) AS effect",
                "avg(y) AS mean_sales",
            )
        )
    )


def detect_anomalies(
    daily: DataFrame, keys: Sequence[str], threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the days whose residual is far from the series' median residual, with the robust z-score as ``score``.

    The score uses the median absolute deviation, scaled to match a standard deviation, as outliers cannot inflate it.
    """
    window = series_window(keys)
    return (
        fitted_series(daily, keys)
        .selectExpr("*", f"remainder - median(remainder) {window} AS departure")
        .selectExpr(
            "*", f"{MAD_SCALE_FACTOR} * median(abs(departure)) {window} AS usual"
        )
        .filter(
            f"usual >= {MIN_TYPICAL_DEVIATION} AND abs(departure) > {threshold} * usual"
        )
        .selectExpr(
            *map(quote, keys),
            "ds",
            "y",
            "fitted AS expected_sales",
            "departure / usual AS score",
        )
    )


def predict_at_cutoffs(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict each day that has a ``cutoff``, training on the days of its series with an earlier or null cutoff.

    The input has ``ds``, ``y`` and the day index ``t``. The output has the keys, ``cutoff``, ``train_days``, ``actual``
    and ``fitted``. The model needs only a few dozen sufficient statistics, computed as running totals for all cutoffs in
    one pass. Rows are not duplicated per cutoff, and days before the first cutoff are aggregated to one row per month.
    """

    def seasonal_effect_expr(min_span: int, residual_sum: str, count: str) -> str:
        return f"if(span < {min_span}, 0, coalesce(try_divide({residual_sum}, {count}) - level, 0))"

    weekly = (
        seasonal_effect_expr(WEEKLY_SPAN, f"y{day} - slope * t{day}", f"n{day}")
        for day in _WEEKDAYS
    )
    weekly_in_month = " + ".join(f"month_n{day} * weekly[{day}]" for day in _WEEKDAYS)
    yearly = seasonal_effect_expr(
        YEARLY_SPAN, f"month_y - slope * month_t - ({weekly_in_month})", "month_n"
    )
    fitted = f"level + slope * day + weekly[weekday(ds)] + {yearly}"
    return (
        _training_sums(days, keys)
        .filter(f"cutoff IS NOT NULL AND n >= {MIN_TREND_DAYS}")
        .selectExpr("*", "(n * ty - t * y) / (n * tt - t * t) AS slope")
        .selectExpr("*", "(y - slope * t) / n AS level")
        .selectExpr("*", f"array({', '.join(weekly)}) AS weekly")
        .selectExpr(
            *map(quote, keys),
            "cutoff",
            "n AS train_days",
            "actual",
            f"{fitted} AS fitted",
        )
    )


def _training_sums(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each day to predict with its index ``day``, its ``actual`` sales and the sums over its training days.

    ``n`` counts the training days; ``t``, ``y``, ``tt`` and ``ty`` sum their indices, sales and the products of these. A
    digit suffix restricts a sum to that weekday, and a ``month_`` prefix to the month of the predicted day.
    """
    terms = {"n": "1L", "t": "t", "y": "y"}
    terms |= {
        f"{name}{day}": f"if(weekday = {day}, {term}, 0)"
        for name, term in terms.items()
        for day in _WEEKDAYS
    }
    terms |= {"tt": "t * t", "ty": "t * y"}
    test_date = expr("if(cutoff IS NULL, NULL, ds) AS ds")
    partial_sums = (
        days.repartition(*keys)
        .selectExpr("*", "weekday(ds) AS weekday", "month(ds) AS month")
        .groupBy(*keys, "cutoff", "month", test_date)
        .agg(
            *exprs(
                *(f"sum({term}) AS {name}" for name, term in terms.items()),
                "min(t) AS low",
                "max(t) AS high",
            )
        )
    )

    # Days with a null cutoff sort first, so they are in the training set of every cutoff.
    window_frame = "ORDER BY coalesce(unix_date(cutoff), -1000000000) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    train_window = series_window(keys, window_frame)
    month_window = series_window([*keys, "month"], window_frame)
    return partial_sums.selectExpr(
        *map(quote, keys),
        *(
            "cutoff",
            "ds",
            "t AS day",
            "y AS actual",
            f"max(high) {train_window} - min(low) {train_window} AS span",
        ),
        *(f"sum({name}) {train_window} AS {name}" for name in terms),
        *(
            f"sum({name}) {month_window} AS month_{name}"
            for name in ("n", "t", "y", *(f"n{day}" for day in _WEEKDAYS))
        ),
    )
