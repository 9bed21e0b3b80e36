"""Forecast jobs: aggregate orders by day, fit a model, and publish a table in ``analytics`` with a view in ``BI``.

The full model output is written to ``<table>_detail``. A forecast of the total also writes chart data to
``<table>_chart``, and a per-key forecast writes each series' status to ``<table>_status``. A job that produces no
forecast rows reports an error and writes only these statuses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.functions.dates import CALENDAR_FEATURES
from orderloom.functions.sql import exprs, literal, quote
from orderloom.operators.backtests import forecast_with_best_model
from orderloom.operators.charts import actual_and_forecast
from orderloom.operators.features import distinct_levels, split_extras_by_type
from orderloom.operators.forecasting import (
    ADDITIVE,
    FORECAST_VALUES,
    INTERVAL_WIDTH,
    RANDOM_FOREST,
    additive_forecast,
    repartition_by_series,
    series_statuses,
    tree_forecast,
    resolve_tree_model,
    with_holidays,
)
from orderloom.operators.joins import size_aware_join
from orderloom.operators.pooled import pooled_forecast
from orderloom.operators.reconciling import reconciled_forecast
from orderloom.operators.seasonal import closed_form_forecast
from orderloom.operators.series import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    HORIZON,
    daily_totals,
    undated_orders,
    with_future_days,
)
from orderloom.operators.stacking import union_all
from orderloom.outcome import ERROR, SUCCESS, Outcome, job
from orderloom.session import run_concurrently
from orderloom.sources.holidays import public_holidays
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame, measure
from orderloom.warehouse.datasets import ANALYTICS, Warehouse, validate_name
from orderloom.warehouse.tables import Table, create_empty_df

REGRESSION = "regression"

# Builds a companion table (status or chart) from a forecast DataFrame and its key columns.
CompanionBuilder = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Series:
    """Time series configuration: optional grouping keys, date and amount columns, and the forecast horizon in days.

    The date column accepts dates, timestamps or ISO 8601 strings; with ``plain_dates``, only ``YYYY-MM-DD`` strings.
    """

    keys: Sequence[str] = ()
    date_column: str = DATE_COLUMN
    amount_column: str = AMOUNT_COLUMN
    horizon: int = HORIZON
    plain_dates: bool = False

    def daily(self, orders: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
        return self.counted(orders, extras).drop("order_rows")

    def counted(self, orders: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
        """Return daily totals, including the ``order_rows`` count."""
        return daily_totals(
            orders,
            self.keys,
            self.date_column,
            self.amount_column,
            extras,
            self.plain_dates,
        )

    def count_undated(self, orders: DataFrame) -> int:
        return undated_orders(orders, self.date_column, self.plain_dates).count()


@dataclass(frozen=True, kw_only=True)
class ForecastOutcome(Outcome):
    """Result of a forecast job: the output table and view, the ``model``, and the last history date (``run_date``).

    ``undated_rows`` counts the source rows skipped because of a missing or unparseable date. ``frame`` is the stored
    forecast DataFrame. It is empty if there was nothing to publish, and None after a failure.
    """

    table: str | None = None
    view: str | None = None
    model: str | None = None
    run_date: date | None = None
    history_days: int = 0
    undated_rows: int = 0
    features: list[str] = field(default_factory=list)
    frame: DataFrame | None = None


@job("The forecast", ForecastOutcome)
def forecast_additive(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(),
    table: str = "additive_forecast_data",
    view: str = "v_additive_forecast",
    *,
    holiday_country: str | None = None,
    holiday_key: str | None = None,
    calendar: DataFrame | str | None = None,
    interval_width: float = INTERVAL_WIDTH,
) -> ForecastOutcome:
    """Publish fitted values, forecasts and prediction intervals from a piecewise trend, seasonality and holiday model.

    Args:
        holiday_country: Country whose holidays apply to all series. If it is unknown, warn and use no holidays.
        holiday_key: Key column holding each series' country code, as an alternative to ``holiday_country``. Adds a
            ``has_calendar`` flag to the status table.
        calendar: Table of ``country_code``, ``holiday_date`` and ``holiday_name``. Defaults to ``sources.holidays``.
    """
    orders = warehouse.read(source)
    daily_df = with_future_days(
        repartition_by_series(series.daily(orders), series.keys),
        series.keys,
        series.horizon,
    )
    holiday_description = "without holidays"
    warnings = []
    build_statuses = series_statuses
    if holiday_country and holiday_key:
        raise ValueError("Give a holiday country or a holiday key, not both.")
    if holiday_country or holiday_key:
        calendar = (
            public_holidays(warehouse.spark)
            if calendar is None
            else warehouse.read(calendar)
        )
        holidays = measure(
            calendar.filter(col("country_code") == holiday_country)
            if holiday_country
            else calendar
        )
        daily_df = with_holidays(daily_df, holidays, holiday_key)
        if holiday_country and not holidays.rows:
            warnings.append(f"There is no holiday calendar for {holiday_country}.")
        else:
            holiday_description = (
                f"with the holidays of {holiday_country or 'each ' + holiday_key}"
            )
        if holiday_key:
            build_statuses = partial(
                _statuses_with_calendar, calendar=holidays, key=holiday_key
            )
    forecast_df = additive_forecast(daily_df, series.keys, interval_width)
    target = _PublishTarget(warehouse, orders, series, table, view)
    outcome = target.publish(
        forecast_df,
        ADDITIVE,
        f"an additive model {holiday_description}",
        statuses=build_statuses,
    )
    if holiday_key and (
        no_calendar_count := target.beside("status")
        .read()
        .filter("NOT has_calendar")
        .count()
    ):
        warnings.append(
            f"{no_calendar_count} series have no holiday calendar: see {ANALYTICS}.{table}_status."
        )
    return replace(outcome, warnings=warnings + outcome.warnings)


@job("The forecast", ForecastOutcome)
def forecast_regression(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(),
    table: str = "regression_forecast_data",
    view: str = "v_regression_forecast",
    *,
    model_type: str = RANDOM_FOREST,
    extras: Sequence[str] = (),
    carry_forward: bool = False,
) -> ForecastOutcome:
    """Train one tree model per series on calendar features and publish its forecast, without prediction intervals.

    Args:
        model_type: ``random_forest`` or ``boosted_trees`` (case-insensitive).
        extras: Additional feature columns, aggregated by daily maximum. Numeric columns require ``carry_forward``.
        carry_forward: Forward-fill the extra features with their last known values.
    """
    model = resolve_tree_model(model_type)
    orders = warehouse.read(source)
    reserved_cols = {
        *CALENDAR_FEATURES,
        *series.keys,
        "ds",
        "y",
        "amount",
        "order_rows",
        "is_future",
    }
    if invalid_cols := [
        name for name in extras if name in reserved_cols or name not in orders.columns
    ]:
        raise ValueError(
            f"These extras are no columns of the source, or have reserved names: {', '.join(invalid_cols)}."
        )
    forecast_df = tree_forecast(
        series.daily(orders, extras),
        series.keys,
        model,
        series.horizon,
        extras,
        carry_forward,
    )
    outcome = _PublishTarget(warehouse, orders, series, table, view).publish(
        forecast_df, model, f"a {model} regression"
    )

    string_cols, numeric_cols = split_extras_by_type(orders, extras)
    indicators = _indicator_names(outcome.frame, series, string_cols)
    features = [
        *CALENDAR_FEATURES,
        *(numeric_cols if carry_forward else []),
        *indicators,
    ]
    warnings = (
        []
        if carry_forward
        else [
            f"Left out {name}: its future values are unknown." for name in numeric_cols
        ]
    )
    return replace(outcome, features=features, warnings=warnings + outcome.warnings)


@job("The forecast", ForecastOutcome)
def forecast_closed_form(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(),
    table: str = "closed_form_forecast_data",
    view: str = "v_closed_form_forecast",
) -> ForecastOutcome:
    """Publish fitted values and forecasts from a linear trend with weekday and month effects.

    This is the cheapest model, intended for very large numbers of series.
    """
    target = _PublishTarget(warehouse, warehouse.read(source), series, table, view)
    forecast_df = closed_form_forecast(
        series.daily(target.orders), series.keys, series.horizon, target.orders
    )
    return target.publish(forecast_df, "closed_form", "a line and seasonal means")


@job("The forecast", ForecastOutcome)
def forecast_pooled(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series,
    table: str = "pooled_forecast_data",
    view: str = "v_pooled_forecast",
    *,
    model_type: str = "boosted_trees",
    depth: int | None = None,
) -> ForecastOutcome:
    """Train a single tree model of the given ``depth`` on all series and publish a forecast for each."""
    model = resolve_tree_model(model_type)
    target = _PublishTarget(warehouse, warehouse.read(source), series, table, view)
    forecast_df = pooled_forecast(
        series.daily(target.orders), series.keys, model, series.horizon, depth
    )
    return target.publish(
        forecast_df, f"pooled_{model}", f"one {model} model for all series"
    )


@job("The forecast", ForecastOutcome)
def forecast_best_model(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(),
    table: str = "best_model_forecast_data",
    view: str = "v_best_model_forecast",
) -> ForecastOutcome:
    """Publish each series' forecast from the model that scored best in a backtest on its most recent days."""
    target = _PublishTarget(warehouse, warehouse.read(source), series, table, view)
    forecast_df = forecast_with_best_model(
        series.daily(target.orders), series.keys, series.horizon
    )
    return target.publish(forecast_df, "best", "each series' best model", "best_model")


@job("The forecast", ForecastOutcome)
def forecast_reconciled(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series,
    table: str = "reconciled_forecast_data",
    view: str = "v_reconciled_forecast",
    *,
    origin: date | None = None,
) -> ForecastOutcome:
    """Publish per-key forecasts for the days after ``origin``, reconciled to sum to the forecast of their total.

    ``origin`` defaults to the latest order date on or before today. Later orders are excluded with a warning.
    """
    target = _PublishTarget(warehouse, warehouse.read(source), series, table, view)
    after_origin = f"ds > {literal(origin) if origin else 'current_date()'}"
    metric_exprs = exprs(
        f"max(if({after_origin}, NULL, ds)) AS last",
        f"sum(if({after_origin}, order_rows, 0)) AS late",
    )
    daily_df, metrics = ScratchDir(warehouse.spark).save_observed(
        series.counted(target.orders), *metric_exprs
    )
    origin = origin or metrics["last"] or date.today()
    forecast_df = reconciled_forecast(daily_df, series.keys, origin, series.horizon)
    outcome = target.publish(
        forecast_df, "reconciled", "additive models that agree with their total"
    )
    warnings = (
        [f"Left out {metrics['late']} orders dated after {origin}."]
        if metrics["late"]
        else []
    )
    return replace(outcome, warnings=warnings + outcome.warnings)


def forecast_both(
    warehouse: Warehouse,
    source: DataFrame | str,
    series: Series = Series(),
    *,
    holiday_country: str | None = None,
    calendar: DataFrame | str | None = None,
    model_type: str = RANDOM_FOREST,
    extras: Sequence[str] = (),
    table: str = "{model}_forecast_data",
    view: str = "v_{model}_forecast",
) -> dict[str, ForecastOutcome]:
    """Run the ``additive`` and ``regression`` forecasts concurrently. If one fails, the other still runs."""
    if "{model}" not in table or "{model}" not in view:
        raise ValueError(
            "The names of the table and the view must hold {model}, to keep the two forecasts apart."
        )

    def make_task(
        job_fn: Callable[..., ForecastOutcome], model: str, **options: object
    ) -> Callable[[], ForecastOutcome]:
        output_names = table.format(model=model), view.format(model=model)
        return partial(job_fn, warehouse, source, series, *output_names, **options)

    outcomes = run_concurrently(
        warehouse.spark,
        make_task(
            forecast_additive,
            ADDITIVE,
            holiday_country=holiday_country,
            calendar=calendar,
        ),
        make_task(
            forecast_regression, REGRESSION, model_type=model_type, extras=extras
        ),
    )
    return dict(zip((ADDITIVE, REGRESSION), outcomes))


@dataclass(frozen=True)
class _PublishTarget:
    """Destination table and view for a forecast of the given orders."""

    warehouse: Warehouse
    orders: DataFrame
    series: Series
    table: str
    view: str

    def __post_init__(self) -> None:
        for name in (self.table, self.view):
            validate_name(name)

    def beside(self, suffix: str) -> Table:
        return self.warehouse.table(ANALYTICS, f"{self.table}_{suffix}")

    def publish(
        self,
        frame: DataFrame,
        model: str,
        method: str,
        *extra_cols: str,
        statuses: CompanionBuilder = series_statuses,
    ) -> ForecastOutcome:
        """Stage the detail table and derive the other outputs from it, so the model is fitted only once."""
        spark = self.warehouse.spark
        keys = self.series.keys
        metric_exprs = exprs(
            "count(forecasted_sales) AS forecasts",
            "count_if(NOT is_future) AS history_days",
            "max(if(is_future, NULL, ds)) AS run_date",
            "max(error) AS error",
        )
        staged, undated_rows = run_concurrently(
            spark,
            lambda: self.beside("detail").stage(frame, *metric_exprs),
            lambda: self.series.count_undated(self.orders),
        )
        frame, metrics = staged.read(), staged.metrics
        warnings = (
            [f"Skipped {undated_rows} rows whose date is missing or unreadable."]
            if undated_rows
            else []
        )
        if keys and metrics["error"]:
            warnings.append(
                f"Some series have no forecast: see {ANALYTICS}.{self.table}_status."
            )
        make_outcome = partial(
            ForecastOutcome,
            warnings=warnings,
            history_days=metrics["history_days"],
            undated_rows=undated_rows,
        )
        if not metrics["forecasts"]:
            if keys:
                self.beside("status").replace(statuses(frame, keys))
            staged.folder.discard()
            reason = (
                "There is no day to forecast."
                if metrics["history_days"]
                else "There is no history."
            )
            return make_outcome(
                status=ERROR,
                message=metrics["error"] or reason,
                frame=create_empty_df(spark, staged.schema),
            )

        columns = (
            *map(quote, keys),
            "ds AS forecast_date",
            *FORECAST_VALUES,
            *extra_cols,
        )
        output_df = frame.filter("forecasted_sales IS NOT NULL").selectExpr(*columns)
        metadata = {
            "description": f"Daily {self.series.amount_column}, forecast by {method}.",
            "labels": {"model": model},
        }
        suffix, build_companion = (
            ("status", statuses) if keys else ("chart", actual_and_forecast)
        )
        rows_written, *_ = run_concurrently(
            spark,
            lambda: self.warehouse.publish(
                output_df,
                self.table,
                self.view,
                order_by=[*keys, "forecast_date"],
                **metadata,
            ),
            lambda: self.beside(suffix).replace(build_companion(frame, keys)),
            lambda: self.beside("detail").replace(staged),
        )
        outcome_fields = {
            "table": self.table,
            "view": self.view,
            "model": model,
            "run_date": metrics["run_date"],
        }
        message = f"Published {rows_written} rows, forecast by {method}."
        return make_outcome(
            status=SUCCESS,
            message=message,
            rows=rows_written,
            frame=frame,
            **outcome_fields,
        )


def _indicator_names(
    frame: DataFrame, series: Series, texts: Sequence[str]
) -> list[str]:
    """Return the indicator feature names for the string columns in ``texts``.

    A single series has at most one level per day and column, so its levels are safe to collect. Per-key series each
    have their own levels, so wildcard patterns are returned instead.
    """
    if series.keys or not texts:
        return [f"{name}_*" for name in texts]
    levels_df = union_all(
        [distinct_levels(frame, name).select("feature") for name in texts]
    )
    return sorted(row.feature for row in levels_df.collect())


def _statuses_with_calendar(
    frame: DataFrame, keys: Sequence[str], calendar: SizedFrame, key: str
) -> DataFrame:
    country_flags_df = calendar.frame.select(
        col("country_code").alias(key), lit(True).alias("has_calendar")
    )
    countries = calendar.narrowed(country_flags_df.distinct())
    status_df = size_aware_join(
        series_statuses(frame, keys), countries, [key], nulls_match=False
    )
    return status_df.fillna({"has_calendar": False})
