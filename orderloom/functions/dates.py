"""Date conversions and calendar features, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from orderloom.functions.cells import parse
from orderloom.functions.sql import literal

MICROSECONDS_PER_DAY = 86_400_000_000

# ISO 8601, with or without separators. Groups: year, separator, month, day, hour, minute, offset sign/hours/minutes.
_ISO_8601 = literal(
    r"\A([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[Tt ]([01][0-9]|2[0-3])(?::?([0-5][0-9])(?::?(?:[0-5][0-9]|60)(?:[.,][0-9]++)?)?)?"
    r"(?:[Zz]| ?([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?\z"
)

# Tree model features derived from the date column ``ds``. Weekdays start at Monday = 0, and weeks are ISO weeks.
CALENDAR_FEATURES = {
    "dayofweek": "weekday(ds)",
    "month": "month(ds)",
    "year": "year(ds)",
    "weekofyear": "weekofyear(ds)",
    "dayofyear": "dayofyear(ds)",
    "quarter": "quarter(ds)",
}


def with_calendar_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{feature} AS {name}" for name, feature in CALENDAR_FEATURES.items())
    )


def utc_day(timestamp: str) -> str:
    midnight_micros = f"unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {MICROSECONDS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight_micros}) DIV {MICROSECONDS_PER_DAY}))"


def as_day(value: str, data_type: DataType, date_only: bool = False) -> str:
    """Convert a date, timestamp or ISO 8601 string to a UTC date, returning null for anything else.

    Times without an offset are treated as UTC. With ``date_only``, strings must be in ``YYYY-MM-DD`` format.
    """
    if isinstance(data_type, TimestampType):
        return utc_day(value)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return f"date({value})"
    parsed_date = parse(f"string({value})", "date")
    return (
        parsed_date
        if date_only
        else f"coalesce({parsed_date}, {_parse_iso_date(f'string({value})')})"
    )


def truncate_to_month(date_expr: str) -> str:
    return f"trunc({date_expr}, 'month')"


def _parse_iso_date(text: str) -> str:
    def extract(template: str) -> str:
        return f"regexp_replace({text}, {_ISO_8601}, '{template}')"

    offset_minutes = f"if({extract('$7')} = '-', -1, 1) * (int({extract('0$8')}) * 60 + int({extract('0$9')}))"
    day_shift = f"int(floor((int({extract('0$5')}) * 60 + int({extract('0$6')}) - {offset_minutes}) / 1440))"
    return f"if({text} RLIKE {_ISO_8601}, date_add({parse(extract('$1-$3-$4'), 'date')}, {day_shift}), NULL)"
