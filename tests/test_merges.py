"""Tests that merges are idempotent, can be retried after an interruption, and never overwrite newer changes."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom import (
    MonthlyLayout,
    add_to_daily_totals,
    load_table,
    merge_order_messages,
)
from orderloom.operators.stacking import union_tables_with_source
from orderloom.plans.merges import TOTALS_TABLE
from orderloom.queries.inputs import SHOP_TABLES, Inputs
from orderloom.queries.statements import load_statement
from orderloom.sources.schemas import ORDER_MESSAGES, ORDERS
from orderloom.warehouse.tables import NULL_PARTITION, Table
from tests.support import (
    Stopped,
    assert_same_rows,
    run_duckdb_query,
    plan_of,
    stopping_at,
    watching_actions,
)


def create_sales_df(spark, *days_and_amounts):
    values = ", ".join(
        f"('Lamp', DATE '{day}', {amount}D)" for day, amount in days_and_amounts
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS orders(product, order_date, total_amount)"
    )


def create_monthly_orders_table(warehouse, *ids_and_months):
    """Create a month-partitioned table with one 2024 order from source ``shop`` per (order ID, month) pair."""
    rows = [
        {"order_id": order_id, "order_date": month and date(2024, month, 15)}
        for order_id, month in ids_and_months
    ]
    orders_df = union_tables_with_source(
        {"shop": warehouse.spark.createDataFrame(rows, ORDERS)}, "source"
    )
    load_table(
        warehouse, orders_df, "orders", layout=MonthlyLayout()
    ).raise_on_failure()
    return warehouse.table("dw", "orders")


def merge_messages(warehouse, *messages):
    """Merge (message ID, source, order ID, month of 2024) tuples as messages with the same publish timestamp."""
    rows = [
        {
            "message_id": message_id,
            "published_at": datetime(2025, 1, 1, tzinfo=UTC),
            "source": source,
            "order_id": order_id,
            "ordered_at": month and datetime(2024, month, 15, tzinfo=UTC),
        }
        for message_id, source, order_id, month in messages
    ]
    return merge_order_messages(
        warehouse, warehouse.spark.createDataFrame(rows, ORDER_MESSAGES)
    ).raise_on_failure()


@pytest.mark.parametrize("layout", [None, MonthlyLayout()], ids=["plain", "monthly"])
def test_merge_handles_out_of_order_batches_and_replays(
    spark, warehouse, data_dirs, layout
):
    inputs = Inputs(spark, data_dirs["odd"])
    messages_df = inputs.table("order_feed")
    load_table(
        warehouse,
        union_tables_with_source(inputs.tables(*SHOP_TABLES), "source"),
        "orders",
        layout=layout,
    )

    for batch_filter in ("message_id >= 150", "message_id < 150"):
        merge_order_messages(warehouse, messages_df.filter(batch_filter))
    replay_result = merge_order_messages(warehouse, messages_df)

    expected = run_duckdb_query(
        data_dirs["odd"], load_statement("order_feed_upsert")
    ).drop_columns("action")
    assert replay_result.rows == 0
    assert_same_rows(
        warehouse.read("dw.orders").select(expected.column_names), expected
    )
    assert_same_rows(
        warehouse.read("ops.orders_rejected"),
        messages_df.filter("order_id IS NULL").distinct(),
    )


def test_merge_scans_unaffected_partitions_once(warehouse):
    table = create_monthly_orders_table(warehouse, (1, 1), (2, 2))
    (january_file,) = (
        table.read().filter("order_month = DATE '2024-01-01'").inputFiles()
    )

    with watching_actions(lambda df: january_file in df.inputFiles()) as reads_january:
        merge_messages(warehouse, (1, "shop", 2, 3))

    assert sum(reads_january) == 1


def test_merge_reuses_sort_to_collect_affected_partitions(warehouse):
    create_monthly_orders_table(warehouse, (1, 1))

    with watching_actions(plan_of) as plans:
        merge_messages(warehouse, (1, "shop", 1, 2))

    (aggregate_plan,) = [plan for plan in plans if "collect_set" in plan]
    assert "SortAggregate" in aggregate_plan and "HashAggregate" not in aggregate_plan


@pytest.mark.parametrize("shuffled", [False, True])
def test_merge_rewrites_only_affected_partitions(request, warehouse, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    table = create_monthly_orders_table(
        warehouse, (1, 1), (1, 1), (1, 2), (1, None), (2, 3), (None, 2), (None, 2)
    )

    merge_messages(
        warehouse, (5, "shop", 1, 4), (5, "shop", 1, 4), (6, "shop", None, 5)
    )
    assert table.partitions() == {"2024-02-01", "2024-03-01", "2024-04-01"}

    files_before = set(table.read().inputFiles())
    stale_message = (4, "shop", 1, 6)
    null_date_message = (7, "other shop", 2, None)
    assert merge_messages(warehouse, stale_message, null_date_message).rows == 1
    assert merge_messages(warehouse).rows == 0

    assert (
        files_before < set(table.read().inputFiles())
        and NULL_PARTITION in table.partitions()
    )
    assert set(table.columns()) == {
        "source",
        *ORDERS.names,
        "published_at",
        "message_id",
        "action",
        "order_month",
    }
    expected = [
        (1, 4, "updated"),
        (2, 3, None),
        (2, None, "inserted"),
        (None, 2, None),
        (None, 2, None),
    ]
    assert_same_rows(
        table.read().selectExpr("order_id", "month(order_month)", "action"), expected
    )


def make_second_call_predicate():
    call_counter = count(1)
    return lambda *_: next(call_counter) == 2


def test_retry_completes_merge_interrupted_between_partitions(
    spark, warehouse, data_dirs
):
    inputs = Inputs(spark, data_dirs["odd"])
    table = warehouse.table("dw", "orders")
    load_table(
        warehouse,
        union_tables_with_source(inputs.tables(*SHOP_TABLES), "source"),
        table.name,
        layout=MonthlyLayout(),
    )
    updates_df = (
        inputs.table("order_feed")
        .filter("order_id = 900")
        .withColumn("ordered_at", col("published_at"))
    )

    def get_unaffected_files():
        return set(
            table.read()
            .filter("order_month NOT IN ('2022-12-01', '2025-01-01')")
            .inputFiles()
        )

    files_before = get_unaffected_files()
    is_second_call = make_second_call_predicate()
    with stopping_at(
        Table, "_alter", lambda _, ddl: "PARTITION" in ddl and is_second_call()
    ), pytest.raises(Stopped):
        merge_order_messages(warehouse, updates_df)
    merge_order_messages(warehouse, updates_df)

    stored_df = table.read().filter("source = 'us_orders' AND order_id = 900")
    assert_same_rows(stored_df.select("order_month"), [(date(2025, 1, 1),)])
    assert get_unaffected_files() == files_before


def test_retrying_batch_interrupted_between_partitions_does_not_double_count(
    spark, warehouse
):
    table = warehouse.table("analytics", TOTALS_TABLE)
    add_to_daily_totals(
        warehouse,
        create_sales_df(spark, ("2024-01-01", 1), ("2024-02-01", 2), ("2024-03-01", 4)),
        "first",
    )
    march_files = table.read().filter("sales_month = DATE '2024-03-01'").inputFiles()
    second_batch_df = create_sales_df(spark, ("2024-01-01", 10), ("2024-02-01", 20))

    with stopping_at(Table, "_alter", make_second_call_predicate()), pytest.raises(
        Stopped
    ):
        add_to_daily_totals(warehouse, second_batch_df, "second")
    assert table.read().filter("order_rows = 2").count() == 1
    add_to_daily_totals(
        warehouse,
        create_sales_df(spark, ("2024-01-01", 100), ("2024-02-01", 200)),
        "third",
    )
    add_to_daily_totals(warehouse, second_batch_df, "second")

    assert (
        add_to_daily_totals(warehouse, second_batch_df, "second").message
        == "Batch second was added before."
    )
    expected = [
        (date(2024, 1, 1), 111.0, 3),
        (date(2024, 2, 1), 222.0, 3),
        (date(2024, 3, 1), 4.0, 1),
    ]
    assert_same_rows(table.read().select("ds", "y", "order_rows"), expected)
    assert (
        table.read().filter("sales_month = DATE '2024-03-01'").inputFiles()
        == march_files
    )


def test_adding_batch_shuffles_existing_totals_once(spark, warehouse):
    add_to_daily_totals(
        warehouse, create_sales_df(spark, ("2024-01-01", 1), ("2024-02-01", 2)), "first"
    )

    with watching_actions(plan_of) as plans:
        add_to_daily_totals(
            warehouse,
            create_sales_df(spark, ("2024-01-01", 4), ("2024-02-02", 8)),
            "second",
        )

    (merge_plan,) = [
        plan for plan in plans if re.search("ReadSchema: .*order_rows", plan)
    ]
    operators = re.findall(
        r"(?m)^\(\d+\) (Scan|\w*Exchange|\w*Aggregate|\w*Join)\b", merge_plan
    )
    assert operators == ["Scan", "Exchange", "Scan", "Exchange", "ShuffledHashJoin"]


@pytest.mark.parametrize("products", [1000, 4000])
def test_skewed_date_increases_task_count_not_task_size(
    spark, warehouse, monkeypatch, products
):
    monkeypatch.setattr("orderloom.operators.changes.TOTALS_PER_TASK", 1000)
    skewed_df = spark.range(products).selectExpr(
        "string(id)", "DATE '2024-02-01'", "1D"
    )
    orders_df = create_sales_df(
        spark, ("2024-01-01", 1), ("2024-01-02", 1), ("2024-03-01", 1)
    ).union(skewed_df)

    for batch_id in ("first", "second"):
        add_to_daily_totals(warehouse, orders_df, batch_id).raise_on_failure()

    stored_df = warehouse.read(f"analytics.{TOTALS_TABLE}")
    files_df = (
        stored_df.groupBy(F.month("ds").alias("month"), "_metadata.file_path")
        .count()
        .select("month", "count")
    )
    assert_same_rows(
        stored_df.groupBy("y", "order_rows", "added_rows").count(),
        [(2.0, 2, 1, products + 3)],
    )
    assert_same_rows(files_df.filter("month != 2 OR count > 600"), [(1, 2), (3, 1)])


def test_totals_keep_edge_case_keys_distinct_and_drop_invalid_orders(spark, warehouse):
    day = date(2024, 1, 31)
    outlier_date = date(9999, 12, 31)
    invalid = [
        ("Lamp", None, 1.0),
        ("Lamp", day, None),
        ("Lamp", day, float("nan")),
        (None, None, None),
    ]
    batches = {
        "first": [
            (None, day, 1.0),
            (None, day, 1.0),
            ("", day, 2.0),
            ("Lamp", day, 4.0),
            *invalid,
        ],
        "second": [
            (None, day, 8.0),
            ("lamp", day, 16.0),
            ("Lamp", day, -4.0),
            ("Lamp", outlier_date, 32.0),
            *invalid,
        ],
        "unusable": invalid,
        "empty": [],
    }

    for batch_id, rows in batches.items():
        orders_df = spark.createDataFrame(
            rows, "product string, order_date date, total_amount double"
        )
        add_to_daily_totals(warehouse, orders_df, batch_id).raise_on_failure()

    stored_df = warehouse.read(f"analytics.{TOTALS_TABLE}").select(
        "product", "ds", "y", "order_rows", "added_rows"
    )
    changed_rows = [
        (None, day, 10.0, 3, 1),
        ("Lamp", day, 0.0, 2, 1),
        ("lamp", day, 16.0, 1, 1),
    ]
    assert_same_rows(
        stored_df,
        [*changed_rows, ("Lamp", outlier_date, 32.0, 1, 1), ("", day, 2.0, 1, 0)],
    )


def test_totals_accept_batch_with_fewer_keys_and_narrower_types(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("orderloom.operators.changes.TOTALS_PER_TASK", 10)
    shops_df = spark.range(20).selectExpr("id % 10 AS shop", "id DIV 10 AS till")
    orders_df = create_sales_df(spark, ("2024-01-01", 1)).crossJoin(shops_df)

    add_to_daily_totals(warehouse, orders_df, "first", keys=["shop", "till"])
    add_to_daily_totals(
        warehouse,
        orders_df.withColumn("shop", expr("int(shop)")),
        "second",
        keys=["shop"],
    )

    stored_df = warehouse.read(f"analytics.{TOTALS_TABLE}").select(
        "shop", "till", "y", "order_rows", "added_rows"
    )
    assert_same_rows(stored_df, [(shop, None, 4.0, 4, 2) for shop in range(10)])


def test_totals_table_size_does_not_grow_with_batch_count(spark, warehouse):
    for i in range(4):
        add_to_daily_totals(
            warehouse, create_sales_df(spark, ("2024-01-01", 1)), f"batch {i}"
        )

    stored_df = warehouse.read(f"analytics.{TOTALS_TABLE}").select(
        "y", "order_rows", "added_rows", "recent_batches"
    )
    assert_same_rows(stored_df, [(4.0, 4, 1, ["batch 3"])])
