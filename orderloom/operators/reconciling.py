"""Hierarchical forecast reconciliation: non-negative component forecasts that sum to the forecast of their total.

Independently fitted forecasts do not add up, which leaves users with conflicting numbers. Each day's discrepancy is
distributed across the components and the total in proportion to their variances, so the least certain forecasts are
adjusted the most. This is the weighted least-squares solution of Hyndman, Lee and Wang, "Fast computation of reconciled
forecasts" (2016). Components that would become negative are clamped to zero, and the others absorb the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.operators.forecasting import (
    ADDITIVE,
    FORECAST_VALUES,
    INTERVAL_WIDTH,
    repartition_by_series,
    fit_each_series,
    fit_model,
    training_values,
)
from orderloom.operators.series import HORIZON, with_future_days, fill_missing_days
from orderloom.sources.scratch import ScratchDir

# A series with too few selling days in the recent window is too sparse to model, so its forecast is the window's mean.
RECENT_DAYS = 91
MIN_SELLING_DAYS = 10


def reconciled_forecast(
    daily: DataFrame, keys: Sequence[str], origin: date, horizon: int = HORIZON
) -> DataFrame:
    """Return reconciled component forecasts, with the unreconciled ``base_forecast`` and the day's ``total_forecast``.

    All series are trained on data up to and including ``origin`` and forecast for the days after it.
    """
    if not keys:
        raise ValueError("Reconciling needs keys that divide the total into parts.")
    base_df = _forecast_parts_and_total(
        daily.where(col("ds") <= origin), keys, origin, horizon
    )
    factors, totals = _adjustment_per_variance(
        base_df.where("is_future AND error IS NULL"), origin, horizon
    )
    adjusted_cols = {
        name: col(name) + factors * col("variance") for name in FORECAST_VALUES
    }
    clamped_cols = {
        name: when(value < 0, 0.0).otherwise(value)
        for name, value in adjusted_cols.items()
    }
    extra_cols = {"base_forecast": col("forecasted_sales"), "total_forecast": totals}
    return (
        base_df.where("NOT is_total")
        .withColumns(clamped_cols | extra_cols)
        .drop("is_total", "variance")
    )


def _forecast_parts_and_total(
    daily: DataFrame, keys: Sequence[str], origin: date, horizon: int
) -> DataFrame:
    """Fit all components and their total in one job. Days without orders are zero-filled so the series add up."""
    series_keys = [*keys, "is_total"]
    grouped = daily.groupingSets([[*keys, "ds"], ["ds"]], *keys, "ds")
    sums = grouped.agg((grouping_id() > 0).alias("is_total"), F.sum("y").alias("y"))
    days = with_future_days(
        fill_missing_days(
            repartition_by_series(sums, series_keys), series_keys, origin
        ),
        series_keys,
        horizon,
        origin,
    )
    forecast_df = fit_each_series(days, series_keys, _base_forecast, FORECAST_VALUES)
    variance = (col("forecast_upper_bound") - col("forecast_lower_bound")) ** 2
    return ScratchDir(daily.sparkSession).save(
        forecast_df.withColumn("variance", variance)
    )


def _base_forecast(series: pd.DataFrame) -> Mapping[str, np.ndarray]:
    y, observed = training_values(series, 1)
    # An inactive series ends before the origin. Its trailing days are all zero, just as the missing days would be.
    recent = y[observed][-RECENT_DAYS:]
    if np.count_nonzero(recent) >= MIN_SELLING_DAYS:
        return fit_model(series, ADDITIVE)
    margin = NormalDist().inv_cdf((1 + INTERVAL_WIDTH) / 2) * recent.std()
    return {
        name: np.full(len(y), recent.mean() + sign * margin)
        for name, sign in zip(FORECAST_VALUES, (0, -1, 1))
    }


def _adjustment_per_variance(
    future: DataFrame, origin: date, horizon: int
) -> tuple[Column, Column]:
    """Return columns for each day's adjustment per unit of variance and the resulting reconciled total.

    Each iteration distributes the discrepancy over the components that remained positive in the previous one. This
    active set only shrinks, and the result is exact once it is stable. Each iteration collects one row per future day.
    """
    value = col("forecasted_sales")
    variance = col("variance")
    is_total = col("is_total")
    day_index = datediff("ds", lit(origin)) - 1
    factor = zeroifnull(
        try_divide(F.sum(when(is_total, value).otherwise(-value)), F.sum(variance))
    )
    reconciled_total = zeroifnull(
        F.sum(when(~is_total, value)) + factor * F.sum(when(~is_total, variance))
    )
    active_df, previous_count = future, None
    while True:
        rows = (
            active_df.groupBy(day_index.alias("ahead"))
            .agg(factor, reconciled_total, count("*"))
            .collect()
        )
        daily_stats = np.zeros((3, horizon + 1))
        for day, *values in rows:
            daily_stats[:, day] = values
        factors, totals = (get(lit(values), day_index) for values in daily_stats[:2])
        if previous_count is not None and daily_stats[2].sum() >= previous_count:
            return factors, totals
        active_df = future.where(is_total | (value + factors * variance > 0))
        previous_count = daily_stats[2].sum()
