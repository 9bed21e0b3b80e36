"""Tests for holiday calendars against known dates, and for parsing the supported date formats."""

from __future__ import annotations

from datetime import date

import pytest

from orderloom.operators.series import valid_dated_amounts
from orderloom.queries.series import national_holiday_calendar
from orderloom.sources.holidays import public_holidays
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def holidays_of(spark):
    calendar = public_holidays(spark, 2020, 2025).collect()
    return lambda country, year: {
        name: day for code, day, name in calendar if (code, day.year) == (country, year)
    }


def test_builtin_calendar_computes_weekday_based_holidays(holidays_of):
    holidays = holidays_of("US", 2025)

    assert len(holidays) == 11
    assert (holidays["Memorial Day"], holidays["Labor Day"]) == (
        date(2025, 5, 26),
        date(2025, 9, 1),
    )
    assert holidays["Thanksgiving Day"] == date(2025, 11, 27)
    assert "Juneteenth" not in holidays_of("US", 2020)


def test_builtin_calendar_computes_western_easter_orthodox_easter_and_lunar_holidays(
    holidays_of,
):
    assert holidays_of("DE", 2024)["Whit Monday"] == date(2024, 5, 20)
    assert holidays_of("DK", 2024)["Maundy Thursday"] == date(2024, 3, 28)
    assert holidays_of("GR", 2024)["Whit Monday"] == date(2024, 6, 24)
    assert holidays_of("TR", 2024)["Eid al-Fitr"] == date(2024, 4, 10)
    assert holidays_of("TR", 2021)["Eid al-Adha"] == date(2021, 7, 20)
    assert holidays_of("UK", 2024) == holidays_of("GB", 2024) != {}


@pytest.mark.parametrize(
    ("country", "year", "days"),
    [
        ("US", 2021, ["06-18", "07-05", "12-24", "12-31"]),
        ("GB", 2021, ["12-27", "12-28"]),
        ("GB", 2022, ["01-03", "12-27"]),
        ("LV", 2024, ["05-06"]),
        ("RS", 2023, ["01-03"]),
        ("DE", 2022, []),
    ],
)
def test_weekend_holidays_follow_country_observance_rules(
    holidays_of, country, year, days
):
    assert (
        sorted(
            f"{day:%m-%d}"
            for name, day in holidays_of(country, year).items()
            if "observed" in name
        )
        == days
    )


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "empty"])
def test_calendar_covers_all_order_years_and_countries(spark, data_dirs, tables):
    orders = run_duckdb_query(
        data_dirs[tables], "FROM eu_orders UNION ALL FROM us_orders"
    ).to_pandas()

    calendar = national_holiday_calendar(spark, data_dirs[tables]).toPandas()

    holidays = calendar[calendar.has_calendar]
    yearly_counts = holidays.groupby(
        ["country_code", holidays.holiday_date.map(lambda day: day.year)]
    ).size()
    assert (
        len(yearly_counts) == 53 * len({day.year for day in orders.order_date.dropna()})
        and (yearly_counts >= 7).all()
    )
    assert calendar.drop_duplicates("country_code").order_rows.sum() == len(orders)
    assert (
        calendar[~calendar.has_calendar].holiday_date.isna().all()
        and not calendar.duplicated().any()
    )


def test_parses_iso_strings_to_utc_dates(spark):
    feb_29 = date(2024, 2, 29)
    mar_1 = date(2024, 3, 1)
    valid_dates = {
        "2024-02-29": feb_29,
        "20240229": feb_29,
        "2024-02-29 23:59:60": feb_29,
        "2024-02-29T23:59:59.999Z": feb_29,
        "2024-02-29T23:30-00:30": mar_1,
        "2024-03-01T05:29:59+05:30": feb_29,
        "20240301T0530+0530": mar_1,
    }
    invalid_dates = [
        None,
        "",
        "2024-02-30T10:00",
        "2024-0229",
        "2024-02-29T24:00",
        "2024-2-9",
        "10:00",
        "2024-02-29\n",
    ]
    orders_df = spark.createDataFrame(
        zip([*valid_dates, *invalid_dates]), ["order_date"]
    ).selectExpr("*", "1 AS total_amount")

    assert_same_rows(
        valid_dated_amounts(orders_df, ["order_date"]).drop("amount"),
        valid_dates.items(),
    )
    assert valid_dated_amounts(orders_df, plain_dates=True).count() == 1
