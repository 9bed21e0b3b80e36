"""Tests for the tables, views and statuses produced by the forecast jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from orderloom import (
    Series,
    archive_forecast,
    forecast_additive,
    forecast_best_model,
    forecast_both,
    forecast_closed_form,
    forecast_pooled,
    forecast_reconciled,
    forecast_regression,
    publish_run,
    write_digest,
)
from orderloom.operators.runs import forecast_accuracy
from orderloom.sources.schemas import FORECAST, FORECAST_RUNS
from tests.support import assert_same_rows, to_sorted_rows

SHOP_SERIES = Series(keys=("shop",), horizon=5)


@pytest.fixture
def orders(spark):
    """Return 120 days of orders for one shop, with weekly seasonality and a promotion in the last 20 days."""
    return spark.range(120, numPartitions=2).selectExpr(
        "'steady' AS shop",
        "date_add(DATE '2024-05-01', int(id)) AS order_date",
        "if(id < 100, 'none', 'sale') AS promotion",
        "id AS visitors",
        "100.1D + id % 7 + if(id < 100, 0, 50) AS total_amount",
    )


def test_rerun_replaces_table_and_view(spark, warehouse, orders):
    warehouse.table("dw", "sales").replace(
        orders.selectExpr("string(order_date) AS `sold on`", "visitors AS units")
    )
    for horizon, country in ((9, None), (3, "US")):
        series = Series(date_column="sold on", amount_column="units", horizon=horizon)
        result = forecast_additive(
            warehouse, "dw.sales", series, "units", "v_units", holiday_country=country
        )

    view = warehouse.table("BI", "v_units")
    dates = [row.forecast_date for row in view.read().collect()]
    assert (result.status, result.table, result.view, result.rows) == (
        "success",
        "units",
        "v_units",
        123,
    )
    assert view.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in FORECAST
    ]
    assert dates == sorted(dates) and len(dates) == 123
    assert "holidays of US" in spark.catalog.getTable(view.full_name).description
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {view.full_name} ('model')").first().value
        == "additive"
    )


def test_warns_on_unknown_holiday_country(warehouse, orders):
    result = forecast_additive(warehouse, orders, holiday_country="XX")

    assert (result.status, result.warnings) == (
        "success",
        ["There is no holiday calendar for XX."],
    )


def test_model_with_insufficient_history_writes_nothing_and_does_not_block_others(
    warehouse, orders
):
    results = forecast_both(warehouse, orders.where("visitors = 0"))

    assert {model: r.status for model, r in results.items()} == {
        "additive": "error",
        "regression": "success",
    }
    assert not [
        name
        for name in warehouse.database("analytics").table_names()
        if name.startswith("additive")
    ]
    assert_same_rows(
        warehouse.read("BI.v_regression_forecast").select("forecasted_sales"),
        [(100.1,)] * 30,
    )


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ({"model_type": "ARIMA"}, "Unknown model type"),
        ({"extras": ["weather"]}, "weather"),
        ({"view": "a b"}, "name"),
    ],
)
def test_rejects_invalid_arguments(warehouse, orders, options, reason):
    result = forecast_regression(warehouse, orders, **options)

    assert result.status == "error" and reason in result.message
    assert warehouse.database("analytics").table_names() == []


@pytest.mark.parametrize("job", [forecast_additive, forecast_closed_form])
def test_failed_series_does_not_affect_other_series(warehouse, orders, job):
    job(warehouse, orders, SHOP_SERIES, "alone", "v_alone")
    new_shop_df = orders.where("visitors = 0").withColumn("shop", lit(None))

    result = job(
        warehouse,
        orders.unionByName(new_shop_df),
        SHOP_SERIES,
        "together",
        "v_together",
    )

    assert result.status == "success" and result.warnings
    assert_same_rows(
        warehouse.read("analytics.together"), warehouse.read("analytics.alone")
    )
    status_df = warehouse.read("analytics.together_status").select(
        "shop", "status", "history_days"
    )
    assert_same_rows(status_df, [("steady", "success", 120), (None, "error", 1)])


@pytest.mark.parametrize("model_type", ["RandomForest", "xgboost"])
def test_tree_forecasts_are_independent_of_partitioning(warehouse, orders, model_type):
    def run_forecast(df):
        forecast_regression(warehouse, df, model_type=model_type)
        return to_sorted_rows(warehouse.read("analytics.regression_forecast_data"))

    split_orders_df = orders.withColumn("part", explode(lit([0.1, 0.2, 0.7])))
    split_orders_df = split_orders_df.withColumn(
        "total_amount", col("total_amount") * col("part")
    )

    assert run_forecast(split_orders_df) == run_forecast(split_orders_df.repartition(5))


def test_numeric_extra_features_require_carry_forward(warehouse, orders):
    extra_features = ["promotion", "visitors"]

    default = forecast_regression(warehouse, orders, extras=extra_features)
    carried = forecast_regression(
        warehouse, orders, extras=extra_features, carry_forward=True
    )

    assert default.features[6:] == ["promotion_none", "promotion_sale"]
    assert default.warnings == ["Left out visitors: its future values are unknown."]
    assert (carried.features[6:], carried.warnings) == (
        ["visitors", "promotion_none", "promotion_sale"],
        [],
    )
    assert carried.frame.agg(F.min("forecasted_sales")).first()[0] > 145


def test_reconciled_forecasts_match_holdout_actuals(warehouse, orders):
    steady_df = orders.where("visitors < 100")
    weekly_df = steady_df.where("visitors % 7 = 0").withColumn("shop", lit(None))
    sales_df = steady_df.unionByName(weekly_df)

    result = forecast_reconciled(
        warehouse, sales_df.where("visitors < 95"), SHOP_SERIES
    )

    actuals = {
        (row.shop, row.order_date): row.total_amount for row in sales_df.collect()
    }
    published = warehouse.read("BI.v_reconciled_forecast").collect()
    assert (result.status, len(published)) == ("success", 10)
    for row in published:
        assert row.forecasted_sales == pytest.approx(
            actuals.get((row.shop, row.forecast_date), 0), abs=1
        )
    assert "needs keys" in forecast_reconciled(warehouse, sales_df, Series()).message


def test_archived_forecasts_can_be_summarized_and_scored(warehouse, orders):
    for history_days in (56, 56, 70):
        forecast = forecast_closed_form(
            warehouse, orders.where(col("visitors") < history_days), SHOP_SERIES
        )
        archive_forecast(warehouse, forecast)

    write_digest(warehouse, "analytics.forecast_runs", ["shop"])
    scores_df = forecast_accuracy(
        warehouse.read("analytics.forecast_runs"), SHOP_SERIES.daily(orders), ["shop"]
    )

    first_date = date(2024, 6, 25)
    second_date = date(2024, 7, 9)
    digest_df = warehouse.read("analytics.forecast_digest").select(
        "shop", "model", "run_date", "forecast_days"
    )
    assert_same_rows(digest_df, [("steady", "closed_form", second_date, 5)])
    assert_same_rows(
        scores_df.selectExpr("run_date", "days_scored", "mae < 1"),
        [(first_date, 5, True), (second_date, 5, True)],
    )
    assert (
        archive_forecast(
            warehouse, forecast_closed_form(warehouse, orders.limit(0))
        ).status
        == "warning"
    )


def test_republishing_overwrites_only_matching_run_date(warehouse, orders):
    sales_df = orders.withColumnRenamed("shop", "product")
    early_date = date(2024, 6, 1)
    late_date = date(2024, 7, 1)
    new_product_df = sales_df.where("order_date = '2024-06-20'").withColumn(
        "product", lit("new")
    )
    publish_run(warehouse, sales_df, early_date)
    publish_run(warehouse, sales_df.withColumn("product", lit("mistake")), late_date)
    first_run = (
        warehouse.read("analytics.forecast_archive")
        .where(col("run_date") == early_date)
        .toArrow()
    )

    result = publish_run(warehouse, sales_df.union(new_product_df), late_date)

    archive_df = warehouse.read("analytics.forecast_archive")
    assert (result.rows, len(result.warnings), set(archive_df.columns)) == (
        30,
        1,
        set(FORECAST_RUNS.names),
    )
    assert_same_rows(archive_df.where(col("run_date") == early_date), first_run)
    assert_same_rows(
        warehouse.read("BI.v_forecast_archive").select("product", "run_date"),
        [("steady", late_date)] * 30,
    )
    status_df = warehouse.read("analytics.forecast_archive_status").select(
        "product", "history_days", "status"
    )
    assert_same_rows(
        status_df,
        [("steady", 32, "success"), ("steady", 62, "success"), ("new", 1, "error")],
    )


@pytest.mark.parametrize(
    "job", [forecast_additive, forecast_closed_form, forecast_best_model]
)
def test_writes_status_table_when_all_series_fail(warehouse, orders, job):
    result = job(
        warehouse,
        orders.limit(3).withColumn("shop", col("visitors")),
        SHOP_SERIES,
        "failed",
        "v_failed",
    )

    assert result.status == "error" and warehouse.database(
        "analytics"
    ).table_names() == ["failed_status"]
    assert_same_rows(
        warehouse.read("analytics.failed_status").select("status", "history_days"),
        [("error", 1)] * 3,
    )


def test_flags_all_countries_without_holiday_calendar(warehouse, orders):
    unknown_codes = [None, *(f"X{i}" for i in range(30))]
    sales_df = orders.limit(3).withColumn("shop", explode(lit(["US", *unknown_codes])))

    result = forecast_additive(
        warehouse, sales_df, SHOP_SERIES, "by_shop", "v_by_shop", holiday_key="shop"
    )

    assert result.warnings == [
        "31 series have no holiday calendar: see analytics.by_shop_status."
    ]
    assert_same_rows(
        warehouse.read("analytics.by_shop_status")
        .where("NOT has_calendar")
        .select("shop"),
        zip(unknown_codes),
    )


@pytest.mark.parametrize("model_type", ["boosted_trees", "random_forest"])
def test_pooled_model_beats_mean_baseline_on_holdout(spark, warehouse, model_type):
    """Sales peak on weekends for small shops and on Mondays for large ones; some have only a week of history."""
    sales_df = spark.range(60 * 147).selectExpr(
        "id % 60 AS shop",
        "date_add(DATE '2024-01-01', int(id DIV 60)) AS order_date",
        "if(if(shop < 30, weekday(order_date) >= 5, weekday(order_date) = 0), 2, 1) AS pattern",
        "pow(1.1, shop + 10 * int(shop >= 30)) * (pattern + pmod(xxhash64(id), 100) / 500) AS total_amount",
    )
    train_df = sales_df.where(
        "order_date < '2024-05-20' AND (shop % 10 > 0 OR order_date >= '2024-05-13')"
    )

    result = forecast_pooled(
        warehouse, train_df, Series(["shop"], horizon=7), model_type=model_type
    )

    scored_df = result.frame.where("is_future").join(
        sales_df.withColumnRenamed("order_date", "ds"), ["shop", "ds"]
    )
    errors = (
        avg((col(column) / col("total_amount") - 1) ** 2)
        for column in ("forecasted_sales", "history_mean")
    )
    metrics = scored_df.groupBy("history_days").agg(*errors).collect()
    assert sorted(
        (days, error < 0.1 * baseline) for days, error, baseline in metrics
    ) == [(7, True), (140, True)]


def test_reconciled_forecast_is_non_negative_for_sparse_inactive_and_declining_series(
    warehouse, orders
):
    def create_shop_df(name, condition, amount_expr):
        return orders.where(condition).withColumns(
            {"shop": lit(name), "total_amount": expr(amount_expr)}
        )

    sales_df = orders.union(create_shop_df("sparse", "visitors % 40 = 0", "5D")).union(
        create_shop_df("ended", "visitors < 20", "50D")
    )
    sales_df = sales_df.union(create_shop_df("falling", "true", "120D - visitors"))

    forecast = (
        forecast_reconciled(warehouse, sales_df, Series(["shop"]))
        .frame.where("is_future")
        .toPandas()
    )

    by_day = forecast.groupby("ds")
    assert forecast.base_forecast.min() < 0 <= forecast.forecast_lower_bound.min()
    assert forecast[forecast.shop == "ended"].forecasted_sales.max() == 0
    assert by_day.forecasted_sales.sum().to_numpy() == pytest.approx(
        by_day.total_forecast.first().to_numpy()
    )


def test_reconciled_forecast_is_robust_to_outlier_dates(warehouse, orders):
    def with_order_on(order_date):
        return orders.union(orders.limit(1).withColumn("order_date", lit(order_date)))

    forecast_reconciled(warehouse, orders, SHOP_SERIES, "plain", "v_plain")

    late_run = forecast_reconciled(
        warehouse, with_order_on(date(9999, 1, 1)), SHOP_SERIES, "late", "v_late"
    )
    early_run = forecast_reconciled(
        warehouse, with_order_on(date(1600, 1, 1)), SHOP_SERIES, origin=date(2024, 8, 1)
    )

    assert late_run.warnings == ["Left out 1 orders dated after 2024-08-28."]
    assert_same_rows(
        warehouse.read("analytics.late"), warehouse.read("analytics.plain")
    )
    assert (early_run.history_days, early_run.warnings) == (
        367 + 93,
        ["Left out 27 orders dated after 2024-08-01."],
    )
