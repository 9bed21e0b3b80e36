"""Backtest forecasting models on holdout data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from orderloom.functions.dates import CALENDAR_FEATURES, with_calendar_features
from orderloom.functions.sql import exprs, literal, quote
from orderloom.models.trees import iter_boosting_predictions
from orderloom.operators.forecasting import (
    ADDITIVE,
    BOOSTED_TREES,
    FORECAST_VALUES,
    MEAN,
    RANDOM_FOREST,
    apply_to_series,
    repartition_by_series,
    fit_each_series,
    fit_model,
    forecast_by_model,
    training_values,
)
from orderloom.operators.seasonal import predict_at_cutoffs
from orderloom.operators.series import (
    HORIZON,
    MIN_TREND_DAYS,
    series_window,
    with_future_days,
)

# In order of preference when errors are equal.
LEARNED_MODELS = (ADDITIVE, RANDOM_FOREST, BOOSTED_TREES)
SCORED_MODELS = (*LEARNED_MODELS, MEAN)
MIN_DAYS_FOR_MODEL_SELECTION = 60


def mark_holdout(
    daily_df: DataFrame, keys: Sequence[str], test_span: int = HORIZON
) -> DataFrame:
    """Hold out each series' last ``test_span`` calendar days by setting ``is_future``, and count ``train_days``."""
    is_test = f"datediff(max(ds) {series_window(keys)}, ds) < {test_span}"
    flagged_df = daily_df.selectExpr(
        *map(quote, keys), "ds", "y", f"{is_test} AS is_future"
    )
    return flagged_df.selectExpr(
        "*", f"count_if(NOT is_future) {series_window(keys)} AS train_days"
    )


def predict_holdout(
    daily_df: DataFrame,
    keys: Sequence[str],
    test_span: int = HORIZON,
    min_train_days: int = MIN_TREND_DAYS,
) -> DataFrame:
    """Return actual and predicted sales per series, model and holdout day, with the model's holdout ``rmse``."""
    days_df = mark_holdout(daily_df, keys, test_span).where(
        col("train_days") >= min_train_days
    )
    predictions_df = forecast_by_model(
        days_df.withColumn("model", explode(lit(list(SCORED_MODELS)))), keys
    )
    return predictions_df.where("is_future").selectExpr(
        *map(quote, keys),
        "model",
        "ds",
        "y AS actual_sales",
        "forecasted_sales AS predicted_sales",
        f"sqrt(avg(pow(forecasted_sales - y, 2)) {series_window([*keys, 'model'])}) AS rmse",
    )


def forecast_with_best_model(
    daily_df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series with its ``best_model``, selected by holdout RMSE and refit on the full history.

    The ``rmse_*`` columns hold every model's score. Series too short for model selection get an ``error``.
    """
    features_df = with_calendar_features(
        with_future_days(
            repartition_by_series(daily_df.select(*keys, "ds", "y"), keys),
            keys,
            horizon,
        )
    )
    output_cols = [*FORECAST_VALUES, *(f"rmse_{model}" for model in SCORED_MODELS)]
    rmse_cols = ", ".join(f"rmse_{model}" for model in LEARNED_MODELS)
    when_clauses = " ".join(
        f"WHEN rmse_{model} THEN '{model}'" for model in LEARNED_MODELS
    )
    fitted_df = fit_each_series(
        features_df,
        keys,
        partial(_backtest_and_fit_best_model, test_span=horizon),
        output_cols,
    )
    return fitted_df.selectExpr(
        "*", f"CASE least({rmse_cols}) {when_clauses} END AS best_model"
    )


def compute_boosting_learning_curve(
    daily_df: DataFrame, test_span: int = HORIZON
) -> DataFrame:
    """Return training and holdout RMSE per boosting round for one series, flagging the best round with ``is_best``."""

    def score_rounds(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ds")
        y, is_train = training_values(series, MIN_TREND_DAYS)
        predictions = iter_boosting_predictions(
            series[list(CALENDAR_FEATURES)].to_numpy(float), y, is_train.astype(float)
        )
        squared_errors = (np.array(list(predictions)) - y) ** 2
        train_rmse, test_rmse = (
            np.sqrt(squared_errors[:, mask].mean(axis=1))
            for mask in (is_train, ~is_train)
        )
        metrics = pd.DataFrame(
            {
                "round": range(len(test_rmse)),
                "train_rmse": train_rmse,
                "test_rmse": test_rmse,
            }
        )
        return metrics.assign(
            is_best=metrics["round"] == test_rmse.argmin(),
            train_days=is_train.sum(),
            test_days=(~is_train).sum(),
        )

    features_df = with_calendar_features(
        mark_holdout(daily_df, (), test_span).where(f"train_days >= {MIN_TREND_DAYS}")
    )
    schema = "round int, train_rmse double, test_rmse double, is_best boolean, train_days bigint, test_days bigint"
    return apply_to_series(features_df, (), score_rounds, schema)


def rolling_origin(
    daily_df: DataFrame,
    keys: Sequence[str],
    last_day: date | None,
    num_cutoffs: int = 6,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest the closed-form model at cutoffs one horizon apart, counting back from ``last_day``, and score each."""
    end_date = f"date({literal(last_day)})"
    steps_back = f"int(datediff({end_date}, ds) DIV {horizon} + 1)"
    cutoff = f"if({steps_back} <= {num_cutoffs}, date_sub({end_date}, {steps_back} * {horizon}), NULL)"
    days_df = daily_df.selectExpr(
        *map(quote, keys),
        "ds",
        "y",
        f"double(datediff(ds, {end_date})) AS t",
        f"{cutoff} AS cutoff",
    )
    metrics = exprs(
        "count(*) AS test_days", "sqrt(avg(pow(fitted - actual, 2))) AS rmse"
    )
    return (
        predict_at_cutoffs(days_df, keys)
        .groupBy(*keys, "cutoff", "train_days")
        .agg(*metrics)
    )


def _backtest_and_fit_best_model(
    series: pd.DataFrame, test_span: int
) -> dict[str, np.ndarray]:
    history = series[~series["is_future"]]
    is_test = (history["ds"] > history["ds"].max() - test_span).to_numpy()
    if (~is_test).sum() < MIN_DAYS_FOR_MODEL_SELECTION:
        raise ValueError(
            f"Choosing a model needs {MIN_DAYS_FOR_MODEL_SELECTION} days before the held-out ones."
        )
    rmse_by_model = {}
    for model in SCORED_MODELS:
        errors = (
            fit_model(history.assign(is_future=is_test), model)["forecasted_sales"]
            - history["y"].to_numpy()
        )
        rmse_by_model[model] = np.sqrt(np.mean(errors[is_test] ** 2))
    forecast = fit_model(series, min(LEARNED_MODELS, key=rmse_by_model.get))
    return {
        **{
            name: np.where(series["is_future"], values, np.nan)
            for name, values in forecast.items()
        },
        **{
            f"rmse_{model}": np.full(len(series), rmse)
            for model, rmse in rmse_by_model.items()
        },
    }
