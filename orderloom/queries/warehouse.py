"""Queries that load and maintain the warehouse, and reports on how the lookups treat the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from orderloom.functions.sql import exprs, literal
from orderloom.functions.values import finite_sum
from orderloom.operators import lookups
from orderloom.operators.changes import INSERTED, UNCHANGED, UPDATED
from orderloom.operators.stacking import union_tables, union_tables_with_source
from orderloom.plans import loads
from orderloom.plans.merges import (
    TOTALS_TABLE,
    add_to_daily_totals,
    merge_order_messages,
)
from orderloom.plans.transform import FACT_TABLE, refresh_lookups, transform
from orderloom.queries.inputs import LOOKUP_TABLES, ORDER_TABLES, SHOP_TABLES, Inputs
from orderloom.queries.landing import LOOKUP_FOLDER
from orderloom.sources.schemas import ORDERS
from orderloom.warehouse.datasets import ANALYTICS, DW, OPS, Warehouse

# Load steps that exercise each write mode, plus one invalid mode.
WRITE_MODE_STEPS = (
    ("us_orders", loads.WRITE_EMPTY),
    ("eu_orders", loads.WRITE_APPEND),
    ("us_orders", loads.WRITE_EMPTY),
    ("us_orders", "WRITE_MERGE"),
    ("eu_orders", loads.WRITE_TRUNCATE),
)


def transform_raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and enrich the raw tables, excluding a leftover staging table, and return the fact table.

    Columns are matched by name and widened where types differ. Every order is kept: an unmatched key gives null lookup
    columns, and a duplicate lookup key gives one row per match.
    """
    return _build_fact_table(
        Inputs(spark, data_dir), ORDER_TABLES, leftovers=("temp_order_rows",)
    )


def transform_guarded_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform only the reseller's orders, skipping the country lookup because its join key is missing.

    Schema drift causes a warning and missing columns instead of a failed load. The product lookup still applies.
    """
    return _build_fact_table(Inputs(spark, data_dir), ("reseller_orders",))


def warehouse_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one table in each write mode and report each load's outcome and the resulting table state.

    Returns one row per entry in ``WRITE_MODE_STEPS``. A rejected load has the status ``error`` and must leave the row
    count and sales total unchanged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(DW, "orders")
    report_table = warehouse.table(OPS, "load_reports")
    for step, (source, mode) in enumerate(WRITE_MODE_STEPS, 1):
        outcome = loads.load_table(
            warehouse, inputs.table(source), table.name, write_mode=mode
        )
        report_df = table.read_or_empty(ORDERS).selectExpr(
            f"{step} AS step",
            f"{literal(mode)} AS write_mode",
            f"{literal(outcome.status)} AS status",
            f"{literal(outcome.rows)} AS rows_loaded",
            "count(*) AS table_rows",
            f"{finite_sum('total_amount')} AS table_amount",
        )
        report_table.append(report_df)
    return report_table.read()


def warehouse_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders partitioned by month, reload the latest month and return partition statistics.

    There is one row per partition, including the one for undated orders. The reload must not change the statistics.
    """
    orders_df = Inputs(spark, data_dir).shop_orders()
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(DW, "orders")
    loads.write_rows(
        warehouse,
        orders_df,
        table.name,
        DW,
        loads.WRITE_TRUNCATE,
        loads.MonthlyLayout(),
    )
    loads.reload_month(table, orders_df, loads.latest_month(table)).raise_on_failure()
    aggregations = exprs(
        "count(*) AS row_count",
        f"{finite_sum('total_amount')} AS total_amount",
        "count(DISTINCT country) AS countries",
        "count(DISTINCT product) AS products",
        "min(order_date) AS first_date",
        "max(order_date) AS last_date",
    )
    return table.read().groupBy(loads.MONTH_COLUMN).agg(*aggregations)


def warehouse_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table with the landed lookups and compare sales per label before and after.

    Returns one row for each country name and each category in either version, with its row count and sales in both.
    Overall totals also change if the refresh changes which lookup keys are duplicated.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(raw=SHOP_TABLES, dw=LOOKUP_TABLES)
    fact_table = warehouse.table(DW, FACT_TABLE)
    transform(warehouse).raise_on_failure()
    before_df = fact_table.read_or_empty(ORDERS)
    refresh_lookups(warehouse, inputs.landing(LOOKUP_FOLDER)).raise_on_failure()
    labels = {lookups.COUNTRY: "country_name", lookups.PRODUCT: "category"}
    return lookups.compare_label_totals(
        before_df, fact_table.read_or_empty(ORDERS), labels
    )


def order_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected orders into the orders table and return it with each row's action.

    The merge key is source and order id. An order's latest message replaces its stored rows (``updated``) or adds it
    (``inserted``); all other rows are ``unchanged``. Messages without an id are excluded from the merge. The table is
    partitioned by month, and only partitions that lose or gain a row are rewritten.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(DW, "orders")
    table.replace(
        *loads.MonthlyLayout().arrange(
            union_tables_with_source(inputs.tables(*SHOP_TABLES), "source")
        )
    )
    merge_order_messages(
        warehouse, inputs.table("order_feed"), table.name
    ).raise_on_failure()
    return (
        table.read()
        .select("source", *ORDERS.names, "action")
        .fillna({"action": UNCHANGED})
    )


def daily_sales_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the reseller's orders into the shops' stored daily product totals and report the changes.

    The shop orders are not re-read. Returns one row per product and day, with the reseller batch's action:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    add_to_daily_totals(
        warehouse, inputs.shop_orders(), batch="shops"
    ).raise_on_failure()
    add_to_daily_totals(
        warehouse, inputs.table("reseller_orders"), batch="reseller"
    ).raise_on_failure()
    is_changed = array_contains("recent_batches", "reseller") & (col("added_rows") > 0)
    action = when(~is_changed, UNCHANGED).when(
        col("added_rows") == col("order_rows"), INSERTED
    )
    totals_df = warehouse.table(ANALYTICS, TOTALS_TABLE).read()
    return totals_df.select(
        "product", "ds", "y", "order_rows", action.otherwise(UPDATED).alias("action")
    )


def lookup_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the countries and products in the orders that have no match in the lookups.

    These sales reach the fact table without a country name or category. Returns one row per unmatched key, with its
    order count, total amount and share of all orders.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.unmatched_keys(inputs.shop_orders(), inputs.lookups())


def lookup_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup keys for unmatched countries and products that differ only in spelling.

    The suggestions are for source data owners; no data is modified. ``candidates`` above 1 means the match is
    ambiguous.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.key_repairs(inputs.shop_orders(), inputs.lookups())


def lookup_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that a lookup lists more than once, and how far each inflates the warehouse.

    ``extra_rows`` and ``extra_amount`` are what the fact table has too much because of that key alone. With one
    ``distinct_rows`` the lookup merely repeats itself; with more it is at odds with itself.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.duplicate_lookup_keys(inputs.shop_orders(), inputs.lookups())


def warehouse_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw table's row count and sales with the transform's output.

    Explains why the fact table's totals differ from the sources'. Row counts can only increase during the load, and
    only because of duplicate lookup keys.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.reconcile(inputs.tables(*ORDER_TABLES), inputs.measured_lookups())


def _build_fact_table(
    inputs: Inputs, sources: tuple[str, ...], leftovers: tuple[str, ...] = ()
) -> DataFrame:
    warehouse = inputs.warehouse(raw=sources + leftovers, dw=LOOKUP_TABLES)
    if transform(warehouse).raise_on_failure().rows:
        return warehouse.table(DW, FACT_TABLE).read()
    # The job writes no table when there are no orders, so derive the schema from the empty sources.
    return lookups.enrich(
        union_tables(list(inputs.tables(*sources).values())), inputs.measured_lookups()
    )[0]
