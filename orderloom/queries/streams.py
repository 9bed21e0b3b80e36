"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from orderloom.queries.inputs import LOOKUP_TABLES, Inputs
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.streaming import files, orders, totals
from orderloom.warehouse.datasets import ANALYTICS, DW, OPS, RAW, Warehouse


def stream_ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load each CSV file on arrival, then join its audit record to its row count in the raw layer.

    Returns one row per CSV file with its ``outcome``: ``loaded``, ``skipped`` or ``error``. All rows are written to one
    table, so files never overwrite each other.
    """
    warehouse = Warehouse.scratch(spark)
    files.start_csv_ingestion(
        warehouse, Inputs(spark, data_dir).stream("landing_files")
    ).awaitTermination()
    counts_df = (
        warehouse.table(RAW, files.LANDED_ROWS)
        .read()
        .groupBy("object_name")
        .count()
        .hint("merge")
    )
    audit_df = (
        warehouse.table(OPS, f"{files.LANDED_ROWS}_audit")
        .read()
        .join(counts_df, "object_name", "left")
    )
    rows_loaded = zeroifnull("count").alias("rows_loaded")
    return audit_df.select(
        "object_name", "outcome", "null_rows_dropped", "duplicates_dropped", rows_loaded
    )


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's orders with incomplete and duplicate records removed.

    A resent order is a duplicate even if it has a new message id. A correction differs from the original order, so both
    are kept.
    """
    warehouse = Warehouse.scratch(spark)
    orders.clean_orders(
        warehouse, Inputs(spark, data_dir).stream("order_feed")
    ).awaitTermination()
    return warehouse.table(RAW, orders.FEED_ORDERS_TABLE).read().drop(BATCH_COLUMN)


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's messages and enrich them with country name and product category.

    Lookups are joined as in the transform. No cleaning is applied, and corrections are treated as ordinary rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(dw=LOOKUP_TABLES)
    orders.enrich_orders(warehouse, inputs.stream("order_feed")).awaitTermination()
    message_columns = (
        "message_id",
        "source",
        "order_id",
        "order_date",
        "country",
        "product",
        "total_amount",
    )
    return (
        warehouse.table(DW, orders.FEED_SALES_TABLE)
        .read()
        .select(*message_columns, "country_name", "category")
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales per country, accounting for late orders and corrections.

    Only an order's latest message counts, so a correction can move sales to another day or country. Returns one row per
    country and UTC day.
    """
    warehouse = Warehouse.scratch(spark)
    totals.keep_daily_sales(
        warehouse, Inputs(spark, data_dir).stream("order_feed")
    ).awaitTermination()
    return (
        warehouse.table(ANALYTICS, totals.DAILY_SALES_TABLE)
        .read()
        .select("country", "ds", "y", "orders")
    )


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each country's 30-day forecast as its orders arrive.

    The closed-form model is refitted from running daily totals, only for the countries affected by each micro-batch.
    """
    warehouse = Warehouse.scratch(spark)
    totals.keep_forecasts(
        warehouse, Inputs(spark, data_dir).shop_order_stream()
    ).awaitTermination()
    forecasts_df = warehouse.table(ANALYTICS, totals.FORECASTS_TABLE).read()
    return forecasts_df.select(
        "country", "forecast_date", "forecasted_sales", "history_days"
    )


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for daily product sales that fall outside the published prediction interval.

    Each day is compared with the latest additive run before it. An alert's ``direction`` is ``below`` or ``above``, and
    the alert is cleared if later orders bring the day's total within the interval.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.keep_alerts(
        warehouse, inputs.shop_order_stream(), inputs.table("published_forecasts")
    ).awaitTermination()
    alerts_df = warehouse.table(ANALYTICS, totals.ALERTS_TABLE).read()
    return alerts_df.select(
        "product",
        "ds",
        "actual_sales",
        "run_date",
        "forecast_lower_bound",
        "forecast_upper_bound",
        "direction",
    )
