"""Built-in calendar of European and US national holidays, used by forecasts when no calendar is provided.

The calendar is generated from ``holiday_rules.txt`` and excludes regional and one-off holidays. Current rules apply to
all years unless a rule specifies a start year. Islamic holidays follow the tabular calendar, which can differ from the
announced date by a day.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import date
from importlib.resources import files

import pyarrow as pa
from dateutil.easter import EASTER_ORTHODOX, easter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from orderloom.functions.sql import is_in
from orderloom.sources.scratch import ScratchDir

FIRST_YEAR, LAST_YEAR = 1986, 2100
# Years for which Easter dates can be computed.
SUPPORTED_YEARS = range(1583, 4100)
# Alternative country codes that order systems use alongside the ISO codes.
COUNTRY_CODE_ALIASES = {"GB": "UK", "GR": "EL"}
OBSERVED_SUFFIX = " (observed)"
# Countries grouped by when they observe a weekend holiday: on the nearest weekday, on the next business day, or on
# the next business day only if the holiday falls on a Sunday.
NEAREST_WEEKDAY = ("US",)
NEXT_WEEKDAY = ("AL", "AZ", "BG", "GB", "IE", "LV", "RU", "UA", "UK", "XK")
AFTER_SUNDAY = ("ME", "MK", "RS")

# Tabular Islamic calendar: its epoch and the day offsets of the two Eid holidays from the start of the year.
_HIJRI_EPOCH = date(622, 7, 19)
_FEAST_DAYS = {"fitr": 266, "adha": 334}
_DATE_RULE_PATTERN = re.compile(
    r"(?:(?P<weekday>\w+) from )?(?P<month>\d\d)-(?P<day>\d\d)|(?P<feast>[a-z]+) (?P<days>[+-]\d+)"
)


def public_holidays(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return ``country_code``, ``holiday_date`` and ``holiday_name`` for holidays and observed days in a year range."""
    return holidays_for_years(spark, range(first_year, last_year + 1))


def holidays_for_years(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Like ``public_holidays``, but for the given years. Years outside ``SUPPORTED_YEARS`` are ignored."""
    years = set(years).intersection(SUPPORTED_YEARS)
    # Include each following year, because a holiday can be observed in the preceding calendar year.
    anchors = [
        anchor
        for year in {*years, *(year + 1 for year in years), FIRST_YEAR}
        for anchor in _anchor_dates(year)
    ]
    rules = spark.createDataFrame(pa.Table.from_pylist(list(_load_rules())))
    date_expr = "date_add(add_months(anchor_date, int(months)), int(days))"
    holiday_dates = (
        spark.createDataFrame(pa.Table.from_pylist(anchors))
        .join(broadcast(rules), "anchor")
        .selectExpr(
            "*",
            f"coalesce(next_day({date_expr} - 1, weekday), {date_expr}) AS holiday_date",
        )
    )
    holidays = _with_observed_days(holiday_dates.filter("year(holiday_date) >= since"))
    return holidays.filter(is_in("year(holiday_date)", years))


def calendar_for_orders(orders: DataFrame, horizon: int) -> DataFrame:
    """Build the calendar for the years of the orders and their forecast horizon, with ``order_rows`` per country.

    A country that has orders but no calendar gets a single row with ``has_calendar`` set to false.
    """
    years_expr = f"array(year(order_date), year(order_date + {horizon}))"
    order_counts = ScratchDir(orders.sparkSession).save(
        orders.groupBy("country", expr(f"{years_expr} AS years")).count()
    )
    years = (
        order_counts.selectExpr("explode(years) AS year")
        .selectExpr("collect_set(year)")
        .first()[0]
    )
    countries = order_counts.groupBy(col("country").alias("country_code")).agg(
        F.sum("count").alias("order_rows")
    )
    has_calendar = f"coalesce({is_in('country_code', {rule['country_code'] for rule in _load_rules()})}, false)"
    holidays = holidays_for_years(orders.sparkSession, years).join(
        countries.filter(has_calendar), "country_code", "left"
    )
    return holidays.unionByName(
        countries.filter(f"NOT {has_calendar}"), allowMissingColumns=True
    ).selectExpr(
        "country_code",
        "holiday_date",
        "holiday_name",
        f"endswith(holiday_name, '{OBSERVED_SUFFIX}') AS is_observed",
        f"{has_calendar} AS has_calendar",
        "coalesce(order_rows, 0) AS order_rows",
    )


def _with_observed_days(holidays: DataFrame) -> DataFrame:
    """Add observed days in date order per country and year, so holidays on the same weekend get distinct dates."""
    country_col = "country_code"
    date_col = "own.holiday_date"
    needs_observed_day = f"""own.is_made_up_for AND weekday({date_col}) >= CASE WHEN {is_in(country_col, AFTER_SUNDAY)} THEN 6
        WHEN {is_in(country_col, NEAREST_WEEKDAY + NEXT_WEEKDAY)} THEN 5 END"""
    is_business_day = (
        "weekday(other) < 5 AND NOT array_contains(taken.holiday_date, other)"
    )
    observed_date = f"""if({is_in(country_col, NEAREST_WEEKDAY)}, {date_col} + if(weekday({date_col}) = 5, -1, 1),
        filter(transform(sequence(1, 14), later -> {date_col} + later), other -> {is_business_day})[0])"""
    observed_entry = f"array(struct({observed_date} AS holiday_date, own.holiday_name || '{OBSERVED_SUFFIX}' AS holiday_name))"
    array_type = "array<struct<holiday_date date, holiday_name string>>"
    base_holidays = f"CAST(transform(days, own -> struct(own.holiday_date, own.holiday_name)) AS {array_type})"
    all_holidays = f"aggregate(filter(days, own -> {needs_observed_day}), {base_holidays}, (taken, own) -> taken || {observed_entry})"
    sorted_days = sort_array(
        collect_list(struct("holiday_date", "holiday_name", "is_made_up_for"))
    ).alias("days")
    yearly_holidays = holidays.groupBy(country_col, F.year("holiday_date")).agg(
        sorted_days
    )
    return yearly_holidays.selectExpr(country_col, f"inline({all_holidays})")


def _anchor_dates(year: int) -> Iterator[dict]:
    """Yield the year's anchor dates, to which the holiday rules apply their offsets."""
    anchors = [
        ("year", date(year, 1, 1)),
        ("easter", easter(year)),
        ("orthodox", easter(year, EASTER_ORTHODOX)),
    ]
    islamic_year = (year - _HIJRI_EPOCH.year) * 10_957 // 10_631
    for elapsed_years in range(islamic_year - 2, islamic_year + 3):
        new_year_ordinal = (
            _HIJRI_EPOCH.toordinal()
            + 354 * elapsed_years
            + (11 * elapsed_years + 14) // 30
        )
        anchors += [
            (feast, date.fromordinal(new_year_ordinal + offset))
            for feast, offset in _FEAST_DAYS.items()
        ]
    return (
        {"anchor": name, "anchor_date": day}
        for name, day in anchors
        if day.year == year
    )


def _load_rules() -> Iterator[dict]:
    for line in (
        (files(__package__) / "holiday_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if not line or line.startswith("#"):
            continue
        date_rule, name, countries = map(str.strip, line.split("|"))
        match = _DATE_RULE_PATTERN.fullmatch(date_rule)
        rule = {
            "holiday_name": name,
            "anchor": match["feast"] or "year",
            "months": int(match["month"] or 1) - 1,
            "days": int(match["days"] or int(match["day"]) - 1),
            "weekday": match["weekday"],
        }
        for code, skip_observed, start_year in re.findall(
            r"([A-Z]{2})(!?)(?:>(\d+))?", countries
        ):
            for country_code in {code, COUNTRY_CODE_ALIASES.get(code, code)}:
                yield {
                    **rule,
                    "country_code": country_code,
                    "since": int(start_year or 0),
                    "is_made_up_for": not skip_observed,
                }
