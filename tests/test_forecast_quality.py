"""Tests for fitted forecasts with no SQL reference: output rows on all datasets, and accuracy on the larger ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from orderloom import scratch_scope
from orderloom.queries import forecasts, series
from orderloom.queries.statements import load_statement
from tests.support import run_duckdb_query

pytestmark = pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1", "empty"])

# Scale factors with enough orders to detect patterns in total sales; the large one also shows them per country.
PATTERNED_SCALE_FACTORS = ("sf0.01", "sf0.1")
LARGE_SCALE_FACTOR = "sf0.1"
BOUND_COLUMNS = ["forecast_lower_bound", "forecast_upper_bound"]


@pytest.fixture(scope="module")
def runs_of(request, spark, data_dirs):
    """Run each query on all selected datasets concurrently, since a single run uses little more than one core."""
    datasets = {
        item.callspec.params["tables"]
        for item in request.session.items
        if item.module is request.module
    }

    @scratch_scope()
    def run_query(query, tables):
        return query(spark, data_dirs[tables]).toArrow().to_pandas()

    with ThreadPoolExecutor(len(datasets)) as pool:
        yield cache(
            lambda query: {
                tables: pool.submit(run_query, query, tables) for tables in datasets
            }
        )


@pytest.fixture
def result(runs_of, tables):
    return lambda query: runs_of(query)[tables].result()


@pytest.fixture
def history(data_dirs, tables):
    """Return a function that computes daily totals per series key in DuckDB."""

    def get_daily_totals(key="'all'", source="shop_orders", amount="total_amount"):
        sql = f"""
            WITH
            -- include sales
            SELECT {key} AS key, order_date AS ds, sum({amount}) AS y FROM {source}
            WHERE order_date IS NOT NULL AND isfinite({amount}) GROUP BY 1, 2
        """
        return {
            key: group.y
            for key, group in group_by_series(
                run_duckdb_query(data_dirs[tables], sql).to_pandas(), "key", "ds"
            ).items()
        }

    return get_daily_totals


def group_by_series(pdf, key=None, day="forecast_date"):
    groups = pdf.groupby(pdf[key] if key else np.full(len(pdf), "all"), dropna=False)
    return {
        None if pd.isna(name) else name: group.set_index(day).sort_index()
        for name, group in groups
    }


def pair_forecasts_with_history(
    pdf, daily_totals, key=None, min_days=1, day="forecast_date"
):
    """Return (forecast, history) pairs, asserting that exactly the series with enough history have a forecast."""
    forecasts_by_key = group_by_series(pdf, key, day)
    assert set(forecasts_by_key) == {
        name for name, y in daily_totals.items() if len(y) >= min_days
    }
    return [
        (forecast, daily_totals[name]) for name, forecast in forecasts_by_key.items()
    ]


def get_forecast_dates(y, horizon=30):
    return [y.index[-1] + timedelta(offset) for offset in range(1, horizon + 1)]


def get_holdout_mask(y):
    return y.index > y.index[-1] - timedelta(30)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def fit_least_squares(y, *dummies):
    design = np.column_stack(
        [np.ones(len(y)), [(day - y.index[0]).days for day in y.index], *dummies]
    ).astype(float)
    return design @ np.linalg.pinv(design, rcond=1e-11) @ y.to_numpy()


def get_weekdays(y):
    return [day.weekday() for day in y.index]


def assert_additive(pairs, horizon, check_fit):
    for forecast, y in pairs:
        assert list(forecast.index) == [*y.index, *get_forecast_dates(y, horizon)]
        assert forecast.actual_sales.to_numpy() == pytest.approx(
            [*y, *[np.nan] * horizon], nan_ok=True
        )
        assert np.isfinite(forecast[BOUND_COLUMNS]).all(axis=None)
        assert forecast.forecasted_sales.between(
            forecast.forecast_lower_bound, forecast.forecast_upper_bound
        ).all()
    if check_fit:
        long_series = [(forecast, y) for forecast, y in pairs if len(y) >= 1000]
        fitted = pd.concat([forecast.loc[y.index] for forecast, y in long_series])
        baseline_errors = np.concatenate(
            [
                y - fit_least_squares(y, pd.get_dummies(get_weekdays(y)))
                for _, y in long_series
            ]
        )
        assert (
            0.7
            <= fitted.actual_sales.between(
                fitted.forecast_lower_bound, fitted.forecast_upper_bound
            ).mean()
            <= 0.95
        )
        assert rmse(fitted.actual_sales - fitted.forecasted_sales) < rmse(
            baseline_errors
        )


def is_near_recent_level(predicted, y, factor=1.5):
    return 1 / factor <= predicted.mean() / y[-56:].mean() <= factor


def follows_history(predicted, y):
    weekday_means = (
        values.groupby(get_weekdays(values)).mean() for values in (predicted, y)
    )
    return (
        is_near_recent_level(predicted, y) and np.corrcoef(*weekday_means)[0, 1] >= 0.5
    )


def assert_within_historical_range(forecast, y):
    assert list(forecast.index) == get_forecast_dates(y)
    assert forecast.forecasted_sales.between(y.min() - 1e-6, y.max() + 1e-6).all()


def test_additive_total(result, history, tables):
    pairs = pair_forecasts_with_history(
        result(forecasts.forecast_additive_publish), history(), min_days=2
    )

    assert_additive(pairs, 30, tables in PATTERNED_SCALE_FACTORS)
    for forecast, y in pairs:
        assert list(forecast.index[forecast.is_future]) == get_forecast_dates(y)
        assert tables not in PATTERNED_SCALE_FACTORS or is_near_recent_level(
            forecast.forecasted_sales[-30:], y
        )


def test_additive_with_holidays(result, history, data_dirs, tables):
    holidays = run_duckdb_query(
        data_dirs[tables],
        "SELECT holiday_date FROM holiday_calendar WHERE country_code = 'US'",
    )[0]

    pairs = pair_forecasts_with_history(
        result(forecasts.forecast_additive_holidays_publish),
        history(source="us_orders"),
        min_days=2,
    )

    assert_additive(pairs, 60, tables in PATTERNED_SCALE_FACTORS)
    for forecast, y in pairs:
        assert list(forecast.is_holiday) == list(
            forecast.index.isin(holidays.to_pylist())
        )
        assert (forecast.holiday_effect[~forecast.is_holiday] == 0).all()
        errors = y - forecast.forecasted_sales[y.index]
        assert tables not in PATTERNED_SCALE_FACTORS or rmse(errors) < rmse(
            errors + forecast.holiday_effect[y.index]
        )


def test_additive_per_country(result, history, tables):
    pairs = pair_forecasts_with_history(
        result(forecasts.forecast_additive_by_country),
        history("country"),
        "country",
        min_days=2,
    )

    assert_additive(pairs, 30, tables in PATTERNED_SCALE_FACTORS)


def test_pipeline_combines_dated_and_timestamped_orders(result, data_dirs, tables):
    sql = """
        WITH
        -- include sales
        , all_sales AS (
            SELECT ds, total_amount, false AS is_timed FROM sales
            UNION ALL
            SELECT make_timestamp(epoch_us(ordered_at))::DATE, total_amount, true
            FROM (SELECT DISTINCT * FROM order_feed) WHERE ordered_at IS NOT NULL AND isfinite(total_amount)
        )
        SELECT ds, sum(total_amount) AS y, count(*) FILTER (NOT is_timed) AS dated, count(*) FILTER (is_timed) AS timed
        FROM all_sales GROUP BY ds ORDER BY ds
    """
    daily = run_duckdb_query(data_dirs[tables], sql).to_pandas().set_index("ds")

    pairs = pair_forecasts_with_history(
        result(forecasts.timed_orders_to_forecast_run), {"all": daily.y}, min_days=2
    )

    assert_additive(pairs, 30, tables in PATTERNED_SCALE_FACTORS)
    for forecast, y in pairs:
        assert (
            forecast[["dated_rows", "timed_rows"]].dropna().to_numpy().tolist()
            == daily.to_numpy()[:, 1:].tolist()
        )
        assert tables not in PATTERNED_SCALE_FACTORS or is_near_recent_level(
            forecast.forecasted_sales[-30:], y
        )


def test_archived_runs_are_scored_against_actuals(result, history, tables):
    pdf = result(forecasts.forecast_archive_runs)
    daily_totals = history("product")

    for run_date in forecasts.ARCHIVED_RUNS:
        train = {name: y[y.index <= run_date] for name, y in daily_totals.items()}
        for run, y in pair_forecasts_with_history(
            pdf[pdf.run_date == run_date], train, "product", min_days=2
        ):
            actuals = daily_totals[run["product"].iloc[0]].reindex(
                [run_date + timedelta(i) for i in range(1, 31)]
            )
            scores = (
                len(y),
                actuals.count(),
                np.sqrt(np.square(run.forecasted_sales - actuals).mean()),
            )
            assert list(run.index) == list(actuals.index)
            assert np.allclose(run.actual_sales, actuals, equal_nan=True)
            assert np.allclose(
                run[["history_days", "days_scored", "rmse"]], scores, equal_nan=True
            )
    assert pdf.forecasted_sales.between(
        pdf.forecast_lower_bound, pdf.forecast_upper_bound
    ).all()
    if tables == LARGE_SCALE_FACTOR:
        long_series = pdf[pdf.history_days > 364].dropna(subset="actual_sales")
        assert (
            0.65
            <= long_series.actual_sales.between(
                long_series.forecast_lower_bound, long_series.forecast_upper_bound
            ).mean()
            <= 0.95
        )
        order_counts = history("product", amount="1.0::DOUBLE")
        top_product = max(order_counts, key=lambda name: order_counts[name].sum())
        for run_date, run in long_series[long_series["product"] == top_product].groupby(
            "run_date"
        ):
            assert run.rmse.iloc[0] < rmse(
                run.actual_sales - daily_totals[top_product][:run_date].mean()
            )


def test_random_forest_total(result, history, tables):
    pdf = result(forecasts.forecast_random_forest_publish)

    assert pdf[BOUND_COLUMNS].isna().all(axis=None)
    for forecast, y in pair_forecasts_with_history(pdf, history()):
        assert_within_historical_range(forecast, y)
        assert tables not in PATTERNED_SCALE_FACTORS or follows_history(
            forecast.forecasted_sales, y
        )


def test_boosted_trees_total(result, history, tables):
    pdf = result(forecasts.forecast_boosted_trees_publish)

    assert (
        pdf[BOUND_COLUMNS].isna().all(axis=None)
        and np.isfinite(pdf.forecasted_sales).all()
    )
    for forecast, y in pair_forecasts_with_history(pdf, history(amount="item_total")):
        assert list(forecast.index) == get_forecast_dates(y, 60)
        assert tables not in PATTERNED_SCALE_FACTORS or follows_history(
            forecast.forecasted_sales, y
        )


def test_random_forest_with_extra_features(result, history, data_dirs, tables):
    sql = """
        WITH
        -- include sales
        SELECT 6 + count(DISTINCT region) + count(DISTINCT country)
        FROM (SELECT max(region) AS region, max(country) AS country FROM sales GROUP BY ds)
    """
    for forecast, y in pair_forecasts_with_history(
        result(forecasts.forecast_trees_extra_features), history()
    ):
        assert_within_historical_range(forecast, y)
        assert set(forecast.feature_count) == set(
            run_duckdb_query(data_dirs[tables], sql)[0].to_pylist()
        )
        assert tables not in PATTERNED_SCALE_FACTORS or is_near_recent_level(
            forecast.forecasted_sales, y, factor=2
        )


def test_random_forest_with_features_carried_forward(result, history, tables):
    for forecast, y in pair_forecasts_with_history(
        result(forecasts.forecast_trees_carry_forward), history()
    ):
        assert_within_historical_range(forecast, y)
        assert tables not in PATTERNED_SCALE_FACTORS or is_near_recent_level(
            forecast.forecasted_sales, y
        )


def test_reconciled_country_forecasts_sum_to_total(result, history, tables):
    pdf = result(forecasts.forecast_reconciled_by_country)

    assert pdf.empty == (not history())
    for y in history().values():
        by_day = pdf.groupby("forecast_date")
        total = by_day.total_forecast.first()
        assert (
            list(total.index) == get_forecast_dates(y) and len(set(by_day.size())) == 1
        )
        assert by_day.forecasted_sales.sum().to_numpy() == pytest.approx(
            total.to_numpy(), abs=1e-3
        )
        assert pdf.forecasted_sales.between(
            pdf.forecast_lower_bound, pdf.forecast_upper_bound
        ).all()
        assert pdf.forecast_lower_bound.min() >= 0
        assert tables not in PATTERNED_SCALE_FACTORS or follows_history(total, y)


def test_random_forest_per_country(result, history, tables):
    pairs = pair_forecasts_with_history(
        result(forecasts.forecast_forest_per_country), history("country"), "country"
    )

    for forecast, y in pairs:
        assert_within_historical_range(forecast, y)
        assert set(forecast.history_days) == {len(y)}
    if tables == LARGE_SCALE_FACTOR:
        order_counts = history("country", amount="1.0::DOUBLE")
        high_volume = [
            (forecast, y)
            for forecast, y in pairs
            if order_counts[forecast.country.iloc[0]].sum() >= 20_000
        ]
        assert (
            np.mean(
                [
                    follows_history(forecast.forecasted_sales, y)
                    for forecast, y in high_volume
                ]
            )
            >= 0.5
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_global_boosted_by_product,
        forecasts.forecast_global_forest_by_product,
    ],
)
def test_pooled_model_forecasts_all_products(result, history, tables, query):
    pairs = pair_forecasts_with_history(result(query), history("product"), "product")

    for forecast, y in pairs:
        assert (
            list(forecast.index) == get_forecast_dates(y)
            and np.isfinite(forecast.forecasted_sales).all()
        )
        assert (
            forecast.history_days.iloc[0],
            forecast.history_mean.iloc[0],
        ) == pytest.approx((len(y), y.mean()))
    if tables in PATTERNED_SCALE_FACTORS:
        means = pd.DataFrame(
            [
                (forecast.forecasted_sales.mean(), y.mean())
                for forecast, y in pairs
                if len(y) >= 60
            ]
        )
        assert means.rank().corr().iloc[0, 1] >= 0.7


def test_best_model_per_country(result, history, tables):
    eligible = {
        name: y
        for name, y in history("country").items()
        if (~get_holdout_mask(y)).sum() >= 60
    }

    for forecast, y in pair_forecasts_with_history(
        result(forecasts.forecast_best_model_per_country), eligible, "country"
    ):
        row = forecast.iloc[0]
        errors = {
            model: row[f"rmse_{model}"]
            for model in ("additive", "random_forest", "boosted_trees")
        }
        assert (
            list(forecast.index) == get_forecast_dates(y)
            and np.isfinite(forecast.forecasted_sales).all()
        )
        assert row.best_model == min(errors, key=errors.get)
        assert row.rmse_mean == pytest.approx(
            rmse(y[get_holdout_mask(y)] - y[~get_holdout_mask(y)].mean())
        )
        assert (tables, row.country) != (LARGE_SCALE_FACTOR, "US") or min(
            errors.values()
        ) < row.rmse_mean


def test_both_models_report(result, history, tables):
    report = (
        result(forecasts.forecast_both_models_run)
        .set_index("model")
        .loc[["additive", "regression"]]
    )

    y = history(source="eu_orders").get("all")
    if y is None:
        assert list(report.status) == ["error"] * 2 and list(report.rows_written) == [
            0,
            0,
        ]
        assert (
            report.drop(columns=["status", "history_days", "rows_written"])
            .isna()
            .all(axis=None)
        )
        return
    end_date = get_forecast_dates(y)[-1]
    assert report.drop(columns="future_total").to_numpy().tolist() == [
        [
            "success",
            len(y),
            "additive_forecast_data",
            "v_additive_forecast",
            len(y) + 30,
            y.index[0],
            end_date,
        ],
        [
            "success",
            len(y),
            "regression_forecast_data",
            "v_regression_forecast",
            30,
            get_forecast_dates(y)[0],
            end_date,
        ],
    ]
    assert (
        tables not in PATTERNED_SCALE_FACTORS
        or (report.future_total / y[-56:].mean()).between(20, 45).all()
    )


def test_trained_models_beat_mean_baseline_on_holdout(result, history, tables):
    backtests = group_by_series(result(series.backtest_holdout_models), "model", "ds")

    assert len(backtests) == 4 * len(history())
    for y in history().values():
        assert backtests["mean"].predicted_sales.to_numpy() == pytest.approx(
            y[~get_holdout_mask(y)].mean()
        )
        for model, pdf in backtests.items():
            assert pdf.actual_sales.to_dict() == pytest.approx(
                y[get_holdout_mask(y)].to_dict()
            )
            assert pdf.rmse.to_numpy() == pytest.approx(
                rmse(pdf.actual_sales - pdf.predicted_sales)
            )
            assert (
                tables != LARGE_SCALE_FACTOR
                or model == "mean"
                or pdf.rmse.iloc[0] < backtests["mean"].rmse.iloc[0]
            )


def test_boosting_rounds_reduce_training_error(result, history, tables):
    curve = result(series.boosting_round_errors).set_index("round").sort_index()

    assert list(curve.index) == list(range(101 * len(history())))
    for y in history().values():
        train = y[~get_holdout_mask(y)]
        assert (curve.train_days[0], curve.test_days[0]) == (
            len(train),
            len(y) - len(train),
        )
        assert curve.train_rmse[0] == pytest.approx(rmse(train - train.mean()))
        assert (curve.train_rmse.diff().dropna() <= 1e-9).all() and curve.train_rmse[
            100
        ] <= 0.7 * curve.train_rmse[0]
        assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]


def test_joint_fit_matches_least_squares(result, history, data_dirs, tables):
    calendar = run_duckdb_query(
        data_dirs[tables], "SELECT * FROM holiday_calendar"
    ).to_pandas()

    for fit, y in pair_forecasts_with_history(
        result(series.seasonal_joint_fit),
        history("country"),
        "country",
        min_days=2,
        day="ds",
    ):
        span_days, holidays = (y.index[-1] - y.index[0]).days, calendar[
            calendar.country_code == fit.country.iloc[0]
        ]
        dummies = [
            y.index.isin(group.holiday_date)
            for _, group in holidays.groupby("holiday_name")
        ]
        dummies += [pd.get_dummies(get_weekdays(y))] * (span_days >= 14)
        dummies += [pd.get_dummies([day.month for day in y.index])] * (span_days >= 730)
        assert fit.fitted.to_numpy() == pytest.approx(
            fit_least_squares(y, *dummies), abs=1e-6 * y.abs().max()
        )


def test_reported_changepoints_fully_explain_trend(result, history, tables):
    daily_totals = history("country")

    by_country = group_by_series(
        result(series.trend_changepoints_by_country), "country", "changepoint_date"
    )

    assert tables != LARGE_SCALE_FACTOR or "US" in by_country
    for country, changepoints in by_country.items():
        days_between = np.diff([day.toordinal() for day in changepoints.index])
        assert (
            changepoints.index.isin(daily_totals[country].index).all()
            and (changepoints.slope_change != 0).all()
        )
        assert changepoints.slope_after.to_numpy()[:-1] == pytest.approx(
            changepoints.slope_before.to_numpy()[1:]
        )
        assert np.diff(changepoints.trend_level) == pytest.approx(
            changepoints.slope_after.to_numpy()[:-1] * days_between
        )
