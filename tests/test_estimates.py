"""Compare approximate counts and quantiles with exact results."""

from __future__ import annotations

import math

import pytest

from orderloom.queries import raw, reports
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows

pytestmark = pytest.mark.parametrize("tables", ["odd", "sf0.1", "empty"])


def assert_near_quantiles(estimates, values, rank_error):
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
        max_rank = min(
            math.ceil((quantile + rank_error) * len(values)) + 1, len(values)
        )
        assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def test_approx_column_cardinality(spark, data_dirs, tables):
    sql = """
        WITH
        -- include raw_orders
        , texts AS (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        SELECT coalesce(source_table, 'merged') AS owner, name, count(*) AS filled, count(DISTINCT value) AS different
        FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE source_table)) GROUP BY name, ROLLUP (source_table)
    """
    exact = {
        (row["owner"], row["name"]): row
        for row in run_duckdb_query(data_dirs[tables], sql).to_pylist()
    }

    rows = raw.approx_column_cardinality(spark, data_dirs[tables]).collect()

    assert len(rows) == 3 * 10 + 13
    for row in rows:
        counts = exact.get(
            (row.source_table, row.column_name), {"filled": 0, "different": 0}
        )
        assert row.value_count == counts["filled"]
        assert row.distinct_estimate == pytest.approx(
            counts["different"], rel=0.05, abs=2 * bool(row.value_count)
        )


def test_approx_order_value_quantiles(spark, data_dirs, tables):
    sql = """
        WITH
        -- include sales
        SELECT country, date_trunc('month', ds)::DATE AS month, list(total_amount ORDER BY total_amount) AS amounts
        FROM sales GROUP BY ALL
    """
    exact = {
        (row["country"], row["month"]): row["amounts"]
        for row in run_duckdb_query(data_dirs[tables], sql).to_pylist()
    }

    rows = raw.approx_order_value_quantiles(spark, data_dirs[tables]).collect()

    assert len(rows) == len(exact)
    for row in rows:
        amounts = exact[row.country, row.order_month]
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert_near_quantiles(
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, amounts, 0.002
        )


def test_approx_forecast_error_bands(spark, data_dirs, tables):
    sql = """
        WITH
        -- include sales
        ,
        -- include predictions
        SELECT model, (forecast_date - run_date + 6) // 7 AS week, list_sort(list(y / forecasted_sales)) AS ratios
        FROM predictions JOIN (SELECT product, ds AS forecast_date, sum(total_amount) AS y FROM sales GROUP BY ALL)
        USING (product, forecast_date) WHERE forecasted_sales > 0 GROUP BY ALL
    """
    exact = {
        (row["model"], row["week"]): row["ratios"]
        for row in run_duckdb_query(data_dirs[tables], sql).to_pylist()
    }

    rows = reports.approx_forecast_error_bands(spark, data_dirs[tables]).collect()

    assert len(rows) == len(exact)
    for row in rows:
        ratios = exact[row.model, row.week_ahead]
        assert row.n == len(ratios)
        assert_near_quantiles(
            {0.1: row.ratio_p10, 0.5: row.ratio_p50, 0.9: row.ratio_p90}, ratios, 0.01
        )


def test_calibrated_ranges_scale_latest_forecasts_by_error_bands(
    spark, data_dirs, tables
):
    sql = """
        SELECT DISTINCT product, model, forecast_date, run_date, forecasted_sales FROM (
            FROM published_forecasts QUALIFY run_date = max(run_date) OVER (PARTITION BY product, model)
        ) WHERE forecast_date > run_date AND isfinite(forecasted_sales)
    """
    bands = reports.approx_forecast_error_bands(spark, data_dirs[tables]).collect()
    bands_by_model_week = {(band.model, band.week_ahead): band for band in bands}
    expected = []
    for product, model, forecast_date, run_date, sales in to_sorted_rows(
        run_duckdb_query(data_dirs[tables], sql)
    ):
        band = bands_by_model_week.get(
            (model, math.ceil((forecast_date - run_date).days / 7))
        )
        bounds = (
            (sales * band.ratio_p10, sales * band.ratio_p90)
            if band and sales > 0
            else (None, None)
        )
        expected.append(
            (
                product,
                model,
                forecast_date,
                run_date,
                sales,
                *bounds,
                band.n if band else 0,
            )
        )

    assert_same_rows(
        reports.forecast_calibrated_ranges(spark, data_dirs[tables]), expected
    )
