"""Streaming queries that incrementally update daily totals, forecasts and alerts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import truncate_to_month, utc_day
from orderloom.functions.sql import exprs, is_in, quote_identifiers, literal
from orderloom.functions.values import finite_or_null
from orderloom.operators.feed import MESSAGE_ORDER
from orderloom.operators.joins import size_aware_join
from orderloom.operators.runs import expected_ranges, outside_range
from orderloom.operators.seasonal import closed_form_forecast
from orderloom.operators.series import HORIZON, daily_totals, valid_dated_amounts
from orderloom.plans.merges import TOTALS_PARTITION
from orderloom.sources.sizes import SizedFrame
from orderloom.streaming.ledger import Ledger
from orderloom.streaming.runner import MicroBatch, start
from orderloom.warehouse.datasets import ANALYTICS, OPS, Warehouse
from orderloom.warehouse.tables import Partitioning, Table

DAILY_SALES_TABLE = "live_daily_sales"
FORECASTS_TABLE = "live_forecast_data"
ALERTS_TABLE = "open_alerts"
KEY_BUCKET_COLUMN = "key_bucket"

# Orders are keyed by source and order ID. A message without an order ID is a separate order, keyed by message ID.
_ORDER_KEY_EXPR = "coalesce(source || '/' || order_id, string(message_id)) AS order_key"


def keep_daily_sales(
    warehouse: Warehouse,
    messages: DataFrame,
    keys: Sequence[str] = ("country",),
    table: str = DAILY_SALES_TABLE,
    every: str | None = None,
    compact_after: int = 16,
) -> StreamingQuery:
    """Maintain a daily sales table using only the latest message for each order.

    The state store tracks each order's latest message and all dates seen in its messages. Orders updated by a
    micro-batch are recorded in ``ops.<table>_ledger``, and the affected daily totals are recomputed from that ledger.
    This avoids floating-point drift from subtracting retracted amounts.
    """
    totals_table = warehouse.table(ANALYTICS, table)
    daily_keys = [*keys, "ds"]
    ledger = Ledger(warehouse.table(OPS, f"{table}_ledger"), daily_keys, compact_after)

    def process_batch(batch: MicroBatch) -> None:
        affected_keys, dates = ledger.book(batch)
        _replace_days(
            totals_table, ledger.sums(affected_keys, dates), affected_keys, dates
        )
        ledger.compact(dates)

    entries_df = messages.selectExpr(
        "*",
        _ORDER_KEY_EXPR,
        f"{utc_day('ordered_at')} AS ds",
        f"{finite_or_null('total_amount')} AS amount",
    )
    latest_expr = f"max_by(struct({quote_identifiers(daily_keys)}, amount), struct({quote_identifiers(MESSAGE_ORDER)})) AS latest"
    orders = entries_df.groupBy("order_key").agg(
        *exprs(latest_expr, "collect_set(ds) AS days")
    )
    return start(totals_table, orders, process_batch, every, output_mode="update")


def keep_forecasts(
    warehouse: Warehouse,
    orders: DataFrame,
    keys: Sequence[str] = ("country",),
    table: str = FORECASTS_TABLE,
    horizon: int = HORIZON,
    every: str | None = None,
    buckets: int = 16,
) -> StreamingQuery:
    """Maintain a forecast for each series without rereading historical orders.

    The state store tracks running totals. Totals updated by a micro-batch are upserted into ``<table>_history``, which
    is used to refit the affected series. Both tables are hash-partitioned by key, and a batch reads and writes only
    the affected partitions. Size ``buckets`` to the number of series, and do not change it once the table exists.
    """
    forecasts_table = warehouse.table(ANALYTICS, table)
    history_table = warehouse.table(ANALYTICS, f"{table}_history")
    bucket_expr = pmod(xxhash64(lit(0), *keys), lit(buckets))

    def process_batch(batch: MicroBatch) -> None:
        updates, affected_buckets = batch.scratch.save_with_values(
            batch.rows.withColumn(KEY_BUCKET_COLUMN, bucket_expr), KEY_BUCKET_COLUMN
        )
        _replace_rows_in_partitions(
            history_table,
            updates.frame,
            updates.select(*keys, "ds"),
            KEY_BUCKET_COLUMN,
            affected_buckets,
        )
        affected_keys = updates.narrowed(updates.frame.select(*keys).distinct())
        history_df = (
            history_table.read()
            .filter(is_in(KEY_BUCKET_COLUMN, affected_buckets))
            .drop(KEY_BUCKET_COLUMN)
        )
        forecast_df = (
            closed_form_forecast(
                size_aware_join(history_df, affected_keys, keys, "left_semi"),
                keys,
                horizon,
            )
            .filter("is_future AND error IS NULL")
            .drop("y", "is_future", "error")
            .withColumnRenamed("ds", "forecast_date")
        )
        _replace_rows_in_partitions(
            forecasts_table,
            forecast_df.withColumn(KEY_BUCKET_COLUMN, bucket_expr),
            affected_keys,
            KEY_BUCKET_COLUMN,
            affected_buckets,
        )

    return start(
        forecasts_table,
        daily_totals(orders, keys),
        process_batch,
        every,
        output_mode="update",
    )


def keep_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    runs: DataFrame | str,
    keys: Sequence[str] = ("product",),
    table: str = ALERTS_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of days with sales outside the published forecast range. Later orders can clear an alert.

    The state store tracks running totals, and only the days updated by a micro-batch are re-evaluated.
    Dates on or before the earliest run known at startup cannot have a range, so they are excluded from state.
    """
    alerts_table = warehouse.table(ANALYTICS, table)
    daily_keys = [*keys, "ds"]

    def process_batch(batch: MicroBatch) -> None:
        updates, dates = batch.scratch.save_with_values(batch.rows, "ds")
        ranges_df = expected_ranges(
            warehouse.read(runs).filter(is_in("forecast_date", dates)), keys
        )
        evaluated_df = updates.frame.join(ranges_df.hint("merge"), daily_keys)
        evaluated_df = evaluated_df.selectExpr(
            "*", f"{outside_range('actual_sales')} AS direction"
        )
        _replace_days(
            alerts_table,
            evaluated_df.dropna(subset="direction"),
            updates.select(*daily_keys),
            dates,
        )

    sales_df = valid_dated_amounts(orders, keys)
    if first_run_date := warehouse.read(runs).selectExpr("min(run_date)").first()[0]:
        sales_df = sales_df.filter(f"ds > {literal(first_run_date)}")
    totals_df = sales_df.groupBy(*daily_keys).agg(F.sum("amount").alias("actual_sales"))
    return start(alerts_table, totals_df, process_batch, every, output_mode="update")


def _replace_days(
    table: Table,
    updates_df: DataFrame,
    affected_keys: SizedFrame,
    dates: Sequence[date],
) -> None:
    with_month_df = updates_df.withColumn(
        TOTALS_PARTITION, expr(truncate_to_month("ds"))
    )
    _replace_rows_in_partitions(
        table,
        with_month_df,
        affected_keys,
        TOTALS_PARTITION,
        {day.replace(day=1) for day in dates},
    )


def _replace_rows_in_partitions(
    table: Table,
    updates_df: DataFrame,
    keys: SizedFrame,
    partition_column: str,
    partition_values: Collection[date | int],
) -> None:
    """Replace rows matching ``keys`` with ``updates_df``, reading and writing only the given partitions."""
    existing_df = table.read_or_empty(updates_df.schema).filter(
        is_in(partition_column, partition_values)
    )
    merged_df = size_aware_join(
        existing_df, keys, keys.frame.columns, "left_anti"
    ).unionByName(updates_df)
    table.replace_partitions(
        merged_df.hint("rebalance", partition_column),
        Partitioning(partition_column),
        partition_values,
    )
