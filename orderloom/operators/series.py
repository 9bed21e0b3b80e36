"""Daily time series: ``y`` is the total amount per key and date ``ds``. Dates without orders have no row.

Daily aggregation is the step that reduces data volume. A series has at most one row per calendar day regardless of its
order count, so downstream steps can process a whole series in a single window partition or task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.cells import as_number
from orderloom.functions.dates import as_day
from orderloom.functions.sql import exprs, quote_identifiers, literal, quote
from orderloom.functions.values import is_finite, nan_to_null_expr
from orderloom.outcome import ERROR, SUCCESS
from orderloom.session import SORT_AGGREGATE_SETTINGS, session_defaults
from orderloom.sources.scratch import ScratchDir

DATE_COLUMN = "order_date"
AMOUNT_COLUMN = "total_amount"
HORIZON = 30

# Fitting a trend requires two days of history; fitting seasonality requires two full cycles.
MIN_TREND_DAYS = 2
WEEKLY_SPAN = 14
YEARLY_SPAN = 730
DORMANT_DAYS = 366

# Each sort between window operators buffers all of a task's daily rows, using about 1 KB per row in total.
DAYS_PER_TASK = 250_000


def valid_dated_amounts(
    orders: DataFrame,
    keep_columns: Sequence[str] = (),
    date_column: str = DATE_COLUMN,
    amount_column: str = AMOUNT_COLUMN,
    plain_dates: bool = False,
) -> DataFrame:
    """Return ``keep_columns``, ``ds`` and ``amount`` for orders with a valid date and a finite amount.

    Dates may be dates, timestamps or ISO 8601 strings (see ``as_day``). Amounts may be numbers or strings.
    """
    parsed_df = _select_day_and_amount(
        orders, keep_columns, date_column, amount_column, plain_dates
    )
    return parsed_df.filter(f"ds IS NOT NULL AND {is_finite('amount')}")


def undated_orders(
    orders: DataFrame, date_column: str = DATE_COLUMN, plain_dates: bool = False
) -> DataFrame:
    """The orders whose date is missing or unreadable."""
    (date_field,) = orders.selectExpr(quote(date_column)).schema
    return orders.filter(
        f"{as_day(quote(date_column), date_field.dataType, plain_dates)} IS NULL"
    )


def daily_totals(
    orders: DataFrame,
    keys: Sequence[str] = (),
    date_column: str = DATE_COLUMN,
    amount_column: str = AMOUNT_COLUMN,
    extras: Sequence[str] = (),
    plain_dates: bool = False,
) -> DataFrame:
    """Aggregate by key and ``ds`` into the total ``y``, the count ``order_rows`` and each extra column's maximum."""
    max_exprs = (
        f"max({nan_to_null_expr(orders.schema[name])}) AS {quote(name)}"
        for name in extras
    )
    by_day = valid_dated_amounts(
        orders, [*keys, *extras], date_column, amount_column, plain_dates
    ).groupBy(*keys, "ds")
    return by_day.agg(*exprs("sum(amount) AS y", "count(*) AS order_rows", *max_exprs))


def series_window(keys: Sequence[str], order_clause: str = "") -> str:
    """Build a SQL ``OVER`` clause partitioned by the series keys. Without keys, all rows form a single series."""
    return f"OVER ({'PARTITION BY ' + quote_identifiers(keys) if keys else ''} {order_clause})"


def repartition_by_day_count(
    daily_df: DataFrame,
    keys: Sequence[str],
    horizon: int,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Repartition by key so that each task gets at most roughly ``DAYS_PER_TASK`` rows, including future dates.

    Adaptive query execution only coalesces a window's partitions, and does so by compressed size. If the source
    ``orders`` are given, their count is used as an upper bound on the daily row count, which avoids a shuffle.
    """
    if not keys:
        return daily_df
    count_exprs = exprs(
        "count(*)", f"approx_count_distinct(xxhash64({quote_identifiers(keys)}))"
    )
    num_days, num_series = (
        (daily_df if orders is None else orders).agg(*count_exprs).first()
    )
    num_tasks = (
        num_days + num_series * _validate_horizon(horizon)
    ) // DAYS_PER_TASK + 1
    return daily_df.repartition(
        max(num_tasks, daily_df.sparkSession.sparkContext.defaultParallelism),
        *map(quote, keys),
    )


def with_future_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON,
    origin: date | None = None,
) -> DataFrame:
    """Append ``horizon`` future dates to each series, flagged ``is_future`` and with null measures.

    They start after each series' last date, or after a shared ``origin``. No series may extend past ``origin``.
    """
    measures = (quote(name) for name in daily_df.columns if name not in (*keys, "ds"))
    return (
        daily_df.selectExpr("*", f"max(ds) {series_window(keys)} AS _last")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(ds = _last, {_validate_horizon(horizon)}, 0))) AS _ahead",
        )
        .selectExpr(
            *map(quote, keys),
            f"if(_ahead = 0, ds, date_add(coalesce({literal(origin)}, ds), _ahead)) AS ds",
            *(f"if(_ahead = 0, {name}, NULL) AS {name}" for name in measures),
            "_ahead > 0 AS is_future",
        )
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], end_date: date | None
) -> DataFrame:
    """Fill dates without orders with ``y`` = 0, through ``end_date``. No series may extend past ``end_date``.

    After ``DORMANT_DAYS`` without an order, a series is treated as inactive and is not filled until its next order.
    An outlier date in another century therefore adds at most a year of rows.
    """
    gap_end_expr = f"date_sub(lead(ds) {series_window(keys, 'ORDER BY ds')}, 1)"
    fill_end_expr = (
        f"least({gap_end_expr}, {literal(end_date)}, date_add(ds, {DORMANT_DAYS}))"
    )
    return (
        daily_df.selectExpr(
            *map(quote, keys), "y", "ds AS _sold_on", f"{fill_end_expr} AS _until"
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(_sold_on), unix_date(_until))) AS _day"
        )
        .selectExpr(
            *map(quote, keys),
            "date_from_unix_date(_day) AS ds",
            "if(_day = unix_date(_sold_on), y, 0) AS y",
        )
    )


def future_days(
    df: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Generate the dates ``ds`` after each key's last date, with 1-based ``days_ahead``. Takes daily or order rows."""
    last_dates_df = df.groupBy(*keys).agg(expr("max(ds) AS last_day"))
    offsets_df = last_dates_df.selectExpr(
        "*", f"explode(sequence(0, {_validate_horizon(horizon)})) AS days_ahead"
    )
    future_df = offsets_df.filter("days_ahead > 0 AND last_day IS NOT NULL")
    return future_df.selectExpr(
        *map(quote, keys), "date_add(last_day, days_ahead) AS ds", "days_ahead"
    )


def forecast_readiness(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report history length, gaps and supported seasonalities per key, including keys with no valid orders.

    Each task shuffles one row per key containing its distinct dates, so the calendar bounds the row size even for a
    hot key. The report is computed eagerly and saved to scratch storage.
    """
    spark = orders.sparkSession
    parsed_df = _select_day_and_amount(orders, keys, DATE_COLUMN, AMOUNT_COLUMN)
    dates_df = parsed_df.withColumn("ds", expr(f"if({is_finite('amount')}, ds, NULL)"))
    agg_exprs = exprs(
        "sum(int(ds IS NULL)) AS skipped_rows", "sort_array(collect_set(ds)) AS _days"
    )
    span_expr = "datediff(array_max(_days), array_min(_days))"
    gaps_expr = "zip_with(_days, slice(_days, 2, size(_days)), (earlier, later) -> datediff(later, earlier) - 1L)"
    metric_exprs = exprs(
        "skipped_rows",
        "bigint(size(_days)) AS history_days",
        "array_min(_days) AS first_date",
        "array_max(_days) AS last_date",
        f"coalesce({span_expr} + 1L - size(_days), 0) AS missing_days",
        f"coalesce(array_max({gaps_expr}), 0) AS longest_gap",
        f"coalesce({span_expr}, 0) >= {WEEKLY_SPAN} AS weekly_season",
        f"coalesce({span_expr}, 0) >= {YEARLY_SPAN} AS yearly_season",
        f"if(size(_days) >= {MIN_TREND_DAYS}, '{SUCCESS}', '{ERROR}') AS status",
    )
    with session_defaults(spark, SORT_AGGREGATE_SETTINGS):
        return ScratchDir(spark).save(
            dates_df.groupBy(*keys).agg(*agg_exprs).select(*keys, *metric_exprs)
        )


def _validate_horizon(horizon: int) -> int:
    if horizon < 0:
        raise ValueError("The horizon must not be negative.")
    return horizon


def _select_day_and_amount(
    orders: DataFrame,
    keep_columns: Sequence[str],
    date_column: str,
    amount_column: str,
    plain_dates: bool = False,
) -> DataFrame:
    date_field, amount_field = orders.selectExpr(
        quote(date_column), quote(amount_column)
    ).schema
    date_expr = as_day(quote(date_column), date_field.dataType, plain_dates)
    amount_expr = as_number(quote(amount_column), amount_field.dataType)
    return orders.selectExpr(
        *map(quote, keep_columns), f"{date_expr} AS ds", f"{amount_expr} AS amount"
    )
