"""Fit forecasting models per series, in parallel across the available cores.

Models return a *forecast frame*: one row per series and historical or future day, with the keys, ``ds``, ``y`` (null
for future days), ``is_future``, ``history_days``, ``forecasted_sales``, its lower and upper bounds, and ``error``. A
series that fails to fit has the reason in ``error`` and no forecast; other series are unaffected.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from orderloom.functions.dates import CALENDAR_FEATURES, with_calendar_features
from orderloom.functions.sql import quote
from orderloom.models.additive import fit_additive
from orderloom.models.trees import iter_boosting_predictions, predict_random_forest
from orderloom.operators.features import split_extras_by_type
from orderloom.operators.joins import size_aware_join
from orderloom.operators.series import (
    HORIZON,
    MIN_TREND_DAYS,
    WEEKLY_SPAN,
    YEARLY_SPAN,
    series_window,
    with_future_days,
)
from orderloom.outcome import ERROR, SUCCESS
from orderloom.session import register_package_by_value, task_count
from orderloom.sources.sizes import SizedFrame

ADDITIVE = "additive"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
MEAN = "mean"
INTERVAL_WIDTH = 0.8

FORECAST_VALUES = ("forecasted_sales", "forecast_lower_bound", "forecast_upper_bound")
ADDITIVE_PARTS = ("trend", "weekly", "yearly", "holiday_effect")

_TREE_MODELS = {
    "randomforest": RANDOM_FOREST,
    "boostedtrees": BOOSTED_TREES,
    "xgboost": BOOSTED_TREES,
}

FitFunction = Callable[[pd.DataFrame], Mapping[str, np.ndarray]]


def resolve_tree_model(model_type: str) -> str:
    """Resolve a name to ``random_forest`` or ``boosted_trees`` (alias ``XGBoost``), ignoring case and underscores."""
    try:
        return _TREE_MODELS[model_type.lower().replace("_", "")]
    except KeyError:
        raise ValueError(
            f"Unknown model type {model_type!r}: use {RANDOM_FOREST} or {BOOSTED_TREES}."
        ) from None


def with_holidays(
    days_df: DataFrame, calendar: SizedFrame, country_column: str | None = None
) -> DataFrame:
    """Add ``holidays``, the distinct holiday names for each day, matched by country if ``country_column`` is given."""
    country_keys = [col("country_code").alias(country_column)] if country_column else []
    by_day = calendar.frame.groupBy(*country_keys, col("holiday_date").alias("ds"))
    holidays_df = by_day.agg(collect_set("holiday_name").alias("holidays"))
    return size_aware_join(
        days_df,
        calendar.narrowed(holidays_df),
        holidays_df.columns[:-1],
        nulls_match=False,
    )


def additive_forecast(
    days_df: DataFrame, keys: Sequence[str], interval_width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Fit the additive model to ``with_future_days`` output. Apply ``with_holidays`` first to model holiday effects.

    The result also includes the model's ``ADDITIVE_PARTS`` and the trend's ``slope`` and ``slope_change``.
    """
    if not 0 < interval_width < 1:
        raise ValueError("The interval width must lie between 0 and 1.")
    output_cols = [*FORECAST_VALUES, *ADDITIVE_PARTS, "slope", "slope_change"]
    return fit_each_series(
        days_df,
        keys,
        partial(_fit_additive, interval_width=interval_width),
        output_cols,
    )


def trend_changepoints(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' trend changepoints, with the trend level and the daily slope before and after."""
    fitted_df = additive_forecast(daily_df.withColumn("is_future", lit(False)), keys)
    return fitted_df.where("slope_change != 0").select(
        *keys,
        col("ds").alias("changepoint_date"),
        col("trend").alias("trend_level"),
        (col("slope") - col("slope_change")).alias("slope_before"),
        col("slope").alias("slope_after"),
        "slope_change",
    )


def tree_forecast(
    daily_df: DataFrame,
    keys: Sequence[str],
    model_type: str = RANDOM_FOREST,
    horizon: int = HORIZON,
    extra_cols: Sequence[str] = (),
    carry_forward: bool = False,
) -> DataFrame:
    """Train a tree model on calendar and extra features. Only future days are forecast, without prediction intervals.

    Future values of the extra features are unknown, so categorical ones set no indicator on future days and numeric
    ones are excluded entirely, unless ``carry_forward`` is set to forward-fill the last known values.
    """
    categorical_cols, numeric_cols = split_extras_by_type(daily_df, extra_cols)
    numeric_cols = numeric_cols if carry_forward else []
    history_df = daily_df.select(
        *keys, "ds", "y", *map(quote, [*categorical_cols, *numeric_cols])
    ).dropna(subset=list(map(quote, numeric_cols)))
    days_df = with_calendar_features(
        with_future_days(repartition_by_series(history_df, keys), keys, horizon)
    )
    if carry_forward:
        for name in [*categorical_cols, *numeric_cols]:
            last_value = (
                f"last({quote(name)}, true) {series_window(keys, 'ORDER BY ds')}"
            )
            days_df = days_df.withColumn(
                name, expr(f"if(is_future, {last_value}, {quote(name)})")
            )
    fit_fn = partial(
        _fit_trees,
        model=resolve_tree_model(model_type),
        texts=categorical_cols,
        numbers=numeric_cols,
    )
    return fit_each_series(days_df, keys, fit_fn, FORECAST_VALUES)


def forecast_by_model(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each series once per value of its ``model`` column, and predict the days marked ``is_future``."""
    return fit_each_series(
        with_calendar_features(days_df),
        [*keys, "model"],
        _fit_named_model,
        FORECAST_VALUES,
    )


def fit_joint_least_squares(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fitted``, the joint least-squares fit of a linear trend, weekday and month effects, and ``holidays``."""
    train_df = with_calendar_features(days_df).withColumn("is_future", lit(False))
    return fit_each_series(train_df, keys, _fit_least_squares, ["fitted"])


def series_statuses(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series in a forecast frame, with its ``status``, ``history_days`` and ``error``, if any."""
    status = expr(f"if(error IS NULL, '{SUCCESS}', '{ERROR}') AS status")
    return frame.select(*keys, status, "history_days", "error").distinct()


def fit_each_series(
    days_df: DataFrame,
    keys: Sequence[str],
    fit_fn: FitFunction,
    output_cols: Sequence[str],
) -> DataFrame:
    """Call ``fit_fn`` on each series, sorted by date, and add ``output_cols``. Outputs that it omits are null.

    ``ds`` is passed as days since the epoch, which the models expect and which avoids a Python object per row. Series
    are sent to Python in batches, because the round trip for a short series costs several times as much as its fit.
    """
    days_df = days_df.withColumn("ds", unix_date("ds"))
    passthrough_cols = [
        name
        for name in days_df.columns
        if name in keys or name not in CALENDAR_FEATURES
    ]
    schema = StructType(
        [
            *(
                StructField(name, days_df.schema[name].dataType)
                for name in passthrough_cols
            ),
            StructField("history_days", LongType()),
            *(StructField(name, DoubleType()) for name in output_cols),
            StructField("error", StringType()),
        ]
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            columns = [
                *table.select(passthrough_cols).columns,
                *_fitted_columns(table, fit_fn, output_cols),
            ]
            yield from pa.table(columns, schema.names).to_batches()

    register_package_by_value()
    flagged_df = repartition_by_series(days_df, keys).selectExpr(
        "*", f"row_number() {series_window(keys, 'ORDER BY ds')} = 1 AS _is_first"
    )
    fitted_df = flagged_df.sortWithinPartitions(*keys, "ds").mapInArrow(
        fit_partition, schema
    )
    return fitted_df.withColumn("ds", date_from_unix_date("ds"))


def apply_to_series(
    days_df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInPandas`` per series. Each group has one row per calendar day, regardless of order volume."""
    register_package_by_value()
    return (
        repartition_by_series(days_df, keys)
        .groupBy(*keys)
        .applyInPandas(function, schema)
    )


def repartition_by_series(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key.

    The partition count is fixed because series are small but CPU-intensive. Applying this twice shuffles only once.
    """
    return (
        days_df.repartition(2 * task_count(days_df.sparkSession), *keys)
        if keys
        else days_df
    )


def training_values(
    series: pd.DataFrame, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a series' daily totals and training mask. Rounding removes noise caused by Spark's summation order."""
    y = series["y"].to_numpy(float)
    train_mask = ~series["is_future"].to_numpy(bool)
    if train_mask.sum() < min_days:
        raise ValueError(f"The model needs {min_days} days of history.")
    if not np.isfinite(y[train_mask]).all():
        raise ValueError("A daily sum is too large.")
    return y.round(6), train_mask


def fit_model(series: pd.DataFrame, model: str) -> Mapping[str, np.ndarray]:
    """Fit a model to one series, training on the days not marked ``is_future``, and return its ``FORECAST_VALUES``."""
    if model == MEAN:
        return {
            "forecasted_sales": np.full(
                len(series), series["y"][~series["is_future"]].mean()
            )
        }
    return _fit_additive(series) if model == ADDITIVE else _fit_trees(series, model)


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches to series boundaries, buffering each batch's last series until it is complete."""
    pending_batches = []
    for batch in batches:
        if len(starts := _series_starts(batch)):
            if pending_batches or starts[-1]:
                yield pa.Table.from_batches(
                    [*pending_batches, batch.slice(0, starts[-1])]
                ).combine_chunks()
            pending_batches = [batch.slice(starts[-1])]
        elif batch.num_rows:
            pending_batches.append(batch)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches).combine_chunks()


def _series_starts(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.flatnonzero(batch["_is_first"].to_numpy(zero_copy_only=False))


def _fitted_columns(
    table: pa.Table, fit_fn: FitFunction, output_cols: Sequence[str]
) -> list[pa.Array]:
    """Return the ``history_days``, output and ``error`` columns for a table of complete series."""
    pdf = table.to_pandas()
    boundaries = np.append(_series_starts(table), table.num_rows)
    values = np.full((len(output_cols), len(pdf)), np.nan)
    errors = np.full(len(pdf), None)
    for start, end in pairwise(boundaries):
        series = pdf.iloc[start:end]
        series.index = pd.RangeIndex(end - start)
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                fit_result = fit_fn(series)
        except (ValueError, ArithmeticError) as exc:
            errors[start:end] = str(exc)
            continue
        for column, name in zip(values, output_cols):
            column[start:end] = fit_result.get(name, np.nan)
    history_days = np.add.reduceat(
        ~pdf["is_future"].to_numpy(bool), boundaries[:-1], dtype=np.int64
    )
    return [
        pa.array(history_days.repeat(np.diff(boundaries))),
        *(pa.array(column, from_pandas=True) for column in values),
        pa.array(errors, pa.string()),
    ]


def _holiday_indicators(series: pd.DataFrame) -> np.ndarray:
    if "holidays" not in series:
        return np.zeros((len(series), 0))
    holidays = series["holidays"].dropna().explode()
    codes, names = pd.factorize(holidays, sort=True)
    matrix = np.zeros((len(series), len(names)))
    matrix[holidays.index.to_numpy(int), codes] = 1
    return matrix


def _fit_additive(
    series: pd.DataFrame, interval_width: float = INTERVAL_WIDTH
) -> dict[str, np.ndarray]:
    y, train_mask = training_values(series, MIN_TREND_DAYS)
    components = fit_additive(
        series["ds"].to_numpy(float), y, train_mask, _holiday_indicators(series)
    )
    y_pred = sum(components[name] for name in ADDITIVE_PARTS)
    margin = NormalDist().inv_cdf((1 + interval_width) / 2) * components["deviation"]
    return {
        **components,
        **dict(zip(FORECAST_VALUES, (y_pred, y_pred - margin, y_pred + margin))),
    }


def _fit_trees(
    series: pd.DataFrame,
    model: str,
    texts: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> dict[str, np.ndarray]:
    y, train_mask = training_values(series, 1)
    feature_pdfs = [
        series[[*CALENDAR_FEATURES, *numbers]],
        *(pd.get_dummies(series[name]) for name in texts),
    ]
    features = np.hstack([pdf.to_numpy(float) for pdf in feature_pdfs])
    y_pred = np.full(len(y), np.nan)
    if model == RANDOM_FOREST:
        y_train = series["y"][train_mask]
        y_pred[~train_mask] = predict_random_forest(features, y, train_mask).clip(
            y_train.min(), y_train.max()
        )
    else:
        y_pred[~train_mask] = deque(
            iter_boosting_predictions(features, y, train_mask.astype(float)), maxlen=1
        ).pop()[~train_mask]
    return {"forecasted_sales": y_pred}


def _fit_named_model(series: pd.DataFrame) -> Mapping[str, np.ndarray]:
    return fit_model(series, series["model"][0])


def _fit_least_squares(series: pd.DataFrame) -> dict[str, np.ndarray]:
    training_values(series, MIN_TREND_DAYS)
    epoch_days = series["ds"].to_numpy(float)
    span = epoch_days[-1] - epoch_days[0]
    seasonal_cols = [
        name
        for name, min_span in (("dayofweek", WEEKLY_SPAN), ("month", YEARLY_SPAN))
        if span >= min_span
    ]
    dummies = (pd.get_dummies(series[name]).to_numpy(float) for name in seasonal_cols)
    design_matrix = np.column_stack(
        [
            np.ones(len(epoch_days)),
            (epoch_days - epoch_days[0]) / span,
            *dummies,
            _holiday_indicators(series),
        ]
    )
    return {
        "fitted": design_matrix
        @ np.linalg.lstsq(design_matrix, series["y"].to_numpy(float), rcond=1e-10)[0]
    }
