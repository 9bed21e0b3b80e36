"""Queries that inspect the raw layer's tables before they are merged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import feed, quality
from orderloom.operators.stacking import union_tables_with_source
from orderloom.plans.loads import clean_table
from orderloom.queries.inputs import LOOKUP_TABLES, ORDER_TABLES, SHOP_TABLES, Inputs
from orderloom.session import run_concurrently
from orderloom.warehouse.datasets import RAW


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's columns, with their merged types and null counts.

    Previews the transform's schema. Every table is listed with every merged column; a column missing from a table has
    no ``source_type`` and is null in all of that table's rows.
    """
    return quality.profile_merged_columns(Inputs(spark, data_dir).tables(*ORDER_TABLES))


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order and lookup table for nulls and duplicate rows.

    Returns one row per table. ``verdict`` is ``has_nulls``, ``has_duplicates`` or ``passed``, in that order of
    precedence, and ``clean_rows`` is the number of rows that would remain after cleaning.
    """
    return quality.quality_gate(
        Inputs(spark, data_dir).tables(*ORDER_TABLES, *LOOKUP_TABLES)
    )


def raw_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a working copy of each shop table in place and return the union of the results.

    Intended for tables loaded outside the ingest. Drops rows containing a null or NaN and removes exact duplicates.
    Rows are not deduplicated across tables.
    """
    warehouse = Inputs(spark, data_dir).warehouse(raw=SHOP_TABLES)
    for outcome in run_concurrently(
        spark, *(partial(clean_table, warehouse, name) for name in SHOP_TABLES)
    ):
        outcome.raise_on_failure()
    return union_tables_with_source(
        {name: warehouse.table(RAW, name).read() for name in SHOP_TABLES}
    )


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify order ids that are not unique in the merged shop tables.

    Shows why the id alone is unsafe as a join or deduplication key. ``kind`` indicates whether both shops use the id
    (``across_sources``), one shop assigned it to different rows (``reused``), or a row was loaded twice (``repeated``).
    """
    inputs = Inputs(spark, data_dir)
    return quality.id_collisions(
        {"eu": inputs.table("eu_orders"), "us": inputs.table("us_orders")}
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, which is the number of series or one-hot features it would produce.

    Returns one row per column of each raw table and of their union, ``merged``. ``value_count`` is exact;
    ``distinct_estimate`` comes from a sketch and is typically within 1%.
    """
    return quality.column_cardinality(Inputs(spark, data_dir).tables(*ORDER_TABLES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of order amounts per country and month to reveal outliers and unit errors.

    Count, minimum and maximum are exact. The three approximate quantiles are observed amounts, with a relative rank
    error of at most 1/2,000.
    """
    return quality.monthly_amount_quantiles(
        Inputs(spark, data_dir).shop_orders(), ["country"]
    )


def feed_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving sales, which the feed publishes after the order day.

    Forecasting from incomplete days picks up a false drop in sales. Returns one row per source and UTC order day;
    ``max_delay_days`` indicates how long to wait for late data.
    """
    return feed.late_arrival_stats(Inputs(spark, data_dir).table("order_feed"))
