"""Tests that each series is fitted independently on all of its rows, even when series share an Arrow batch."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from orderloom.operators.forecasting import fit_each_series
from orderloom.session import session_defaults
from tests.support import assert_same_rows, plan_of


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_fits_complete_series_across_arrow_batch_boundaries(spark, batch_rows):
    def fit_running_total(series):
        if len(series) < 2:
            raise ValueError("Too short.")
        return {
            "total": series["y"].cumsum().to_numpy(),
            "place": series.index.to_numpy(),
        }

    def get_expected_output(shop, offset):
        return (
            (None, None, None, "Too short.")
            if lengths[shop] < 2
            else (offset * (offset + 1) / 2, float(offset), None, None)
        )

    lengths = {
        None: 9,
        "": 1,
        "long": 30,
        **{f"shop {i}": 1 + i % 5 for i in range(20)},
    }
    rows = [
        (shop, date(2024, 1, 1) + timedelta(offset), offset, offset > 3)
        for shop in lengths
        for offset in range(lengths[shop])
    ]
    daily_df = spark.createDataFrame(
        rows[::-1], "shop string, ds date, y int, is_future boolean"
    )

    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        fitted_df = fit_each_series(
            daily_df, ["shop"], fit_running_total, ["total", "place", "omitted"]
        )

        assert_same_rows(
            fitted_df,
            [
                (*row, min(lengths[row[0]], 4), *get_expected_output(row[0], row[2]))
                for row in rows
            ],
        )
        assert "FlatMapGroups" not in plan_of(fitted_df)
