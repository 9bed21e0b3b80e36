"""Tests for reports against hand-computed results, and for calibrated interval coverage on held-out days."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from orderloom.operators import charts, lookups, runs
from orderloom.operators.seasonal import detect_anomalies
from orderloom.operators.series import daily_totals, forecast_readiness
from orderloom.queries.inputs import Inputs
from orderloom.sources.schemas import COUNTRIES, FORECAST_RUNS, PRODUCTS
from orderloom.sources.sizes import measure
from tests.support import assert_same_rows

KEYS = ["product"]


def day(day_number):
    return date(2024, 1, 1) + timedelta(day_number - 1)


def create_lamp_sales_df(spark, sales_by_day):
    return spark.createDataFrame(
        [("Lamp", day(n), float(y)) for n, y in sales_by_day.items()],
        ["product", "ds", "y"],
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    """One random forest run and two additive runs, the second with a duplicate row and an in-sample prediction."""
    rows = [
        ("additive", 1, 2, 10.0, 5.0, 15.0),
        ("additive", 1, 3, 20.0, 15.0, 25.0),
        ("additive", 2, 2, 99.0, 0.0, 100.0),
        *[("additive", 2, 3, 30.0, 25.0, 35.0)] * 2,
        ("additive", 2, 4, 50.0, 45.0, 55.0),
        ("random_forest", 2, 3, 34.0, None, None),
        ("random_forest", 2, 4, 34.0, None, None),
    ]
    return spark.createDataFrame(
        [
            ("Lamp", model, day(run_day), day(forecast_day), *rest)
            for model, run_day, forecast_day, *rest in rows
        ],
        FORECAST_RUNS,
    )


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("US", "Lamp", 10.0),
        ("US", "lamp ", 20.0),
        ("us", "Cafe\u0301", 40.0),
        ("XX", "Lamp", nan),
    ]
    rows.append((None, "Cafe", inf))
    return spark.createDataFrame(
        [(*row, day(1)) for row in rows],
        ["country", "product", "total_amount", "order_date"],
    )


@pytest.fixture(scope="module")
def listings(spark):
    products = [
        ("Lamp", "Home", 1.0),
        ("LAMP", "Home", 1.0),
        ("Caf\u00e9", "Food", 2.0),
    ]
    return {
        lookups.COUNTRY: spark.createDataFrame(
            [("States", "US", "A"), ("Union", "US", "A")], COUNTRIES
        ),
        lookups.PRODUCT: spark.createDataFrame(products, PRODUCTS),
    }


def test_reports_unmatched_keys_and_repairs(orders, listings):
    unmatched_amounts = {
        "country": {"us": 40, "XX": 0, None: 0},
        "product": {"lamp ": 20, "Cafe\u0301": 40, "Cafe": 0},
    }
    repairs = [
        ("country", "us", "US", 1),
        ("product", "lamp ", "LAMP", 2),
        ("product", "Cafe\u0301", "Caf\u00e9", 1),
    ]

    expected = [
        (name, key, 1, amount, 0.2)
        for name, amounts in unmatched_amounts.items()
        for key, amount in amounts.items()
    ]
    assert_same_rows(lookups.unmatched_keys(orders, listings), expected)
    assert_same_rows(
        lookups.key_repairs(orders, listings),
        [(*row, 1, unmatched_amounts[row[0]][row[1]]) for row in repairs],
    )


def test_reports_join_fanout_from_duplicate_lookup_keys(orders, listings):
    measured_lookups = {lookup: measure(df) for lookup, df in listings.items()}

    assert_same_rows(
        lookups.duplicate_lookup_keys(orders, listings),
        [("country", "US", 2, 2, 2, 2, 30.0)],
    )
    assert_same_rows(
        lookups.reconcile({"shop": orders}, measured_lookups),
        [("shop", 5, 7, 7, 3, 3, 70.0, 100.0, 5)],
    )


def test_digest_summarizes_forecast_horizon_of_latest_runs(forecasts):
    assert_same_rows(
        runs.digest(forecasts, KEYS).drop("product", "run_date"),
        [
            ("additive", 2, day(3), day(4), 80.0, 40.0, 30.0, 50.0, day(4), True),
            ("random_forest", 2, day(3), day(4), 68.0, 34.0, 34.0, 34.0, day(3), False),
        ],
    )


def test_reports_model_comparison_and_forecast_revisions(forecasts):
    comparison = ("Lamp", day(2), "random_forest", 2, 80.0, 68.0, 10.0, 1)
    revision = ("Lamp", "additive", day(3), 2, day(2), 30.0, day(1), 20.0, 10.0, 0.5)

    assert_same_rows(runs.compare_models(forecasts, KEYS), [comparison])
    assert_same_rows(runs.forecast_revisions(forecasts, KEYS), [revision])


def test_forecast_accuracy_scores_only_days_with_actuals(spark, forecasts):
    accuracy_df = runs.forecast_accuracy(
        forecasts, create_lamp_sales_df(spark, {2: 9, 3: 27}), KEYS
    )

    assert_same_rows(
        accuracy_df.drop("product"),
        [
            ("additive", day(1), 2, -3.0, 4.0, 5.0, 2, 1),
            ("additive", day(2), 1, 3.0, 3.0, 3.0, 1, 1),
            ("random_forest", day(2), 1, 7.0, 7.0, 7.0, 0, 0),
        ],
    )


def test_category_rollup_counts_product_once_per_category(spark, forecasts):
    products_df = spark.createDataFrame(
        [("Lamp", "Home", 1.0), ("Lamp", "Home", 2.0), ("Lamp", "Gift", 1.0)], PRODUCTS
    )

    rollup_df = runs.category_rollup(
        forecasts.where("forecasted_sales = 30"), measure(products_df)
    )

    assert_same_rows(
        rollup_df,
        [
            (category, "additive", day(2), day(3), 30.0, 1)
            for category in ("Home", "Gift")
        ],
    )


def test_downsampling_preserves_peaks(spark):
    downsampled_df = charts.downsample(
        create_lamp_sales_df(spark, {1: 1, 2: 9, 3: 2, 6: 5}), KEYS, points=2
    )

    expected = [
        (0, 3, day(1), day(3), 4.0, 1.0, 9.0),
        (1, 1, day(6), day(6), 5.0, 5.0, 5.0),
    ]
    assert_same_rows(downsampled_df.drop("product"), expected)


def test_detect_anomalies_flags_spike_and_dip_but_not_weekly_seasonality(spark):
    sales_by_day = {
        n: 100 + n + 80 * (day(n).weekday() > 4) + n % 5 for n in range(1, 701)
    }
    sales_by_day[100] += 60
    sales_by_day[400] -= 60

    anomalies_df = detect_anomalies(create_lamp_sales_df(spark, sales_by_day), KEYS)

    assert_same_rows(
        anomalies_df.selectExpr("ds", "round(y - expected_sales, -1)"),
        [(day(100), 60.0), (day(400), -60.0)],
    )


def test_readiness_counts_distinct_days_and_all_invalid_orders(spark):
    rows = [
        *[("Lamp", day(n), 1.0) for n in (15, 1, 2, 2, 6)],
        *[("Lamp", day(10), nan)] * 2,
        *[(None, day(n), 1.0) for n in (1, 731)],
        (None, None, None),
        *[("lamp", day(n), -1.0) for n in (31, 32)],
        *[("", day(3), 0.0)] * 2,
        *[("Mug", day(1), amount) for amount in (None, inf, -inf)],
        ("Mug", None, 1.0),
    ]
    orders_df = spark.createDataFrame(
        rows, "product string, order_date date, total_amount double"
    ).repartition(3)

    expected = [
        ("Lamp", 2, 4, day(1), day(15), 11, 8, True, False, "success"),
        (None, 1, 2, day(1), day(731), 729, 729, True, True, "success"),
        ("lamp", 0, 2, day(31), day(32), 0, 0, False, False, "success"),
        ("", 0, 1, day(3), day(3), 0, 0, False, False, "error"),
        ("Mug", 4, 0, None, None, 0, 0, False, False, "error"),
    ]
    assert_same_rows(forecast_readiness(orders_df, KEYS), expected)
    assert_same_rows(
        forecast_readiness(orders_df, []),
        [(7, 8, day(1), day(731), 723, 698, True, True, "success")],
    )
    assert_same_rows(forecast_readiness(orders_df.limit(0), KEYS), [])
    assert_same_rows(
        forecast_readiness(orders_df.limit(0), []),
        [(None, 0, None, None, 0, 0, False, False, "error")],
    )


def test_calibrated_ranges_meet_holdout_coverage_across_order_volumes(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["sf0.1"])
    published_df = inputs.table("published_forecasts")
    daily_df = daily_totals(inputs.shop_orders(), KEYS)
    is_train = col("ds") <= published_df.agg(F.max("run_date")).first()[0]

    intervals_df = runs.calibrated_ranges(published_df, daily_df.where(is_train), KEYS)

    volume_df = (
        daily_df.where(is_train).groupBy(*KEYS).agg(avg("order_rows").alias("per_day"))
    )
    holdout_df = (
        daily_df.where(~is_train)
        .withColumnRenamed("ds", "forecast_date")
        .join(volume_df, KEYS)
    )
    eval_pdf = intervals_df.join(holdout_df, [*KEYS, "forecast_date"]).toPandas()
    volume_bin = pd.cut(eval_pdf.per_day, [0, 2, 10, inf], labels=False)
    low_volume_coverage, mid_volume_coverage, high_volume_coverage = (
        eval_pdf.y.between(eval_pdf.range_low, eval_pdf.range_high)
        .groupby(volume_bin)
        .mean()
    )
    assert (low_volume_coverage, mid_volume_coverage) == pytest.approx(
        (0.8, 0.8), abs=0.07
    ) and high_volume_coverage >= 0.8
