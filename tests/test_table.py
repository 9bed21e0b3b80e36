"""Tests that catalog table loads are atomic and safe to retry."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import add_months, col, lit

from orderloom import MonthlyLayout, clean_table, load_table, reload_month
from orderloom.plans.loads import (
    MONTH_COLUMN,
    WRITE_APPEND,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    write_rows,
)
from orderloom.queries.inputs import Inputs
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.warehouse.tables import Database
from tests.support import assert_same_rows, to_sorted_rows, stopping_at

ORDERS_SQL = """
    SELECT * FROM VALUES (DATE '2024-01-05', 'US', 'Lamp'), (DATE '2024-02-01', 'US', 'Mug'),
        (DATE '2024-02-29', 'DE', 'Mug'), (NULL, 'DE', 'Lamp') AS orders(order_date, country, product)
"""


def test_replace_supports_reading_from_target_table(spark, warehouse):
    table = warehouse.table("dw", "numbers")
    table.replace(spark.range(3))

    assert table.replace(table.read().selectExpr("id * 2 AS id")) == 3
    assert_same_rows(spark.sql(f"SELECT * FROM {table.full_name}"), [(0,), (2,), (4,)])
    table.replace(table.read().selectExpr("string(id) AS text"))
    assert_same_rows(table.read(), [("0",), ("2",), ("4",)])
    assert len(table.superseded_folders()) == 2


@pytest.mark.parametrize("write_mode", [WRITE_TRUNCATE, WRITE_APPEND])
def test_failed_load_leaves_table_unchanged(spark, warehouse, write_mode):
    table = warehouse.table("dw", "numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('bad row'), id) AS id", "1 AS new"
    )

    assert (
        load_table(warehouse, failing_df, table.name, write_mode=write_mode).status
        == "error"
    )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.superseded_folders() == []


def monthly(table, rows):
    return table.replace(*MonthlyLayout().arrange(rows))


# Each value pairs an initial load with a second write that introduces a new column.
WRITE_OPERATIONS = {
    "replace": (lambda table, rows: table.replace(rows),) * 2,
    "append": (lambda table, rows: table.append(rows),) * 2,
    "replace months": (monthly, monthly),
    "reload months": (
        monthly,
        lambda table, rows: table.replace_partitions(
            *MonthlyLayout().arrange(rows), [date(2024, 1, 1)]
        ),
    ),
    "append months": (
        monthly,
        lambda table, rows: table.append(*MonthlyLayout().arrange(rows)),
    ),
    "batch": (lambda table, rows: table.put_batch(rows, "it's 5:30%"),) * 2,
    "view": (
        lambda table, rows: table.replace(rows),
        lambda table, _: table.replace_by_view("SELECT 1 AS new"),
    ),
}


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_catalog_failure_at_any_step_leaves_data_and_schema_unchanged(
    spark, warehouse, change
):
    orders_df, table, (first_load, second_load) = (
        spark.sql(ORDERS_SQL),
        warehouse.table("dw", "orders"),
        WRITE_OPERATIONS[change],
    )
    drifted_df = orders_df.withColumns(
        {"order_date": add_months("order_date", 1), "new": lit(1)}
    )
    first_load(table, orders_df)

    def take_snapshot():
        return (
            table.columns(),
            to_sorted_rows(table.read()),
            warehouse.database("dw").table_names(),
        )

    initial_snapshot = take_snapshot()
    for failing_step in count():
        step_counter = count()
        with stopping_at(
            Database, "change", lambda *_: next(step_counter) == failing_step, OSError
        ):
            try:
                second_load(table, drifted_df)
            except OSError:
                assert take_snapshot() == initial_snapshot
            else:
                break
    assert failing_step and "new" in table.columns()


def test_append_does_not_restore_rows_of_truncated_partition(spark, warehouse):
    orders_df = spark.sql(ORDERS_SQL)
    table = warehouse.table("dw", "orders")
    monthly(table, orders_df)
    reload_month(table, orders_df.limit(0), date(2024, 2, 1))

    table.append(
        *MonthlyLayout().arrange(orders_df.filter("order_date = '2024-02-29'"))
    )

    assert table.read().count() == 3


def test_write_empty_succeeds_only_on_empty_table(spark, warehouse):
    warehouse.table("dw", "numbers").replace(spark.range(0))

    statuses = [
        load_table(warehouse, spark.range(2), "numbers", write_mode=WRITE_EMPTY).status
        for _ in range(2)
    ]

    assert statuses == ["success", "error"]


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("dw", "wide")
    table.append(spark.sql("SELECT 1 AS a, 'x' AS b"))
    table.append(spark.sql("SELECT true AS `c.d`, 2 AS a"))

    with pytest.raises(ValueError, match="Column a is int"):
        table.append(spark.sql("SELECT 'three' AS a"))
    assert_same_rows(table.read(), [(1, "x", None), (2, None, True)])


def test_put_batch_is_idempotent(spark, warehouse):
    table = warehouse.table("raw", "batches")
    special_char_id = "it's 5:30/a=b%"
    for batch_id, row_count in (
        (special_char_id, 2),
        ("second", 1),
        (special_char_id, 2),
    ):
        table.put_batch(spark.range(row_count), batch_id)

    assert_same_rows(
        table.read().select("id", BATCH_COLUMN),
        [(0, special_char_id), (1, special_char_id), (0, "second")],
    )


def test_replacing_attached_table_preserves_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    spark.sql(
        "SELECT explode(array(1D, 1D, 1D, 2D, NULL, double('NaN'))) AS price"
    ).write.parquet(source_path)
    warehouse.table("raw", "prices").attach(source_path)

    result = clean_table(warehouse, "prices")

    assert (result.rows, result.null_rows_dropped, result.duplicates_dropped) == (
        2,
        2,
        2,
    )
    assert_same_rows(warehouse.read("raw.prices"), [(1.0,), (2.0,)])
    assert spark.read.parquet(source_path).count() == 6


def test_managed_table_is_never_dropped(spark, warehouse):
    table = warehouse.table("dw", "managed")
    warehouse.database("dw").create()
    spark.range(2).write.saveAsTable(table.full_name)

    assert (
        "no external table"
        in load_table(warehouse, spark.sql("SELECT 'x' AS other"), table.name).message
    )
    assert table.read().count() == 2


def test_month_partitions_are_read_and_reloaded_independently(spark, warehouse):
    orders_df = spark.sql(ORDERS_SQL)
    table = warehouse.table("dw", "orders")
    load_table(warehouse, orders_df, table.name, layout=MonthlyLayout())

    def get_input_files(condition):
        return set(table.read().filter(condition).inputFiles())

    january_files = get_input_files(col(MONTH_COLUMN) == date(2024, 1, 1))
    reload_month(table, orders_df.filter("country = 'DE'"), date(2024, 2, 10))
    reload_month(table, orders_df.withColumn("country", lit("FR")), None)

    assert january_files and all(
        "order_month=2024-01-01" in path for path in january_files
    )
    assert get_input_files(col(MONTH_COLUMN) == date(2024, 1, 1)) == january_files
    assert_same_rows(
        table.read().select("country", "product"),
        [("US", "Lamp"), ("DE", "Mug"), ("FR", "Lamp")],
    )


def test_rows_are_clustered_by_country_and_product(spark, warehouse, data_dirs):
    orders_df = (
        Inputs(spark, data_dirs["sf0.001"])
        .shop_orders()
        .filter("year(order_date) = 2025")
        .dropna()
    )
    for write_mode in (WRITE_TRUNCATE, WRITE_APPEND):
        load_table(
            warehouse,
            orders_df,
            "orders",
            write_mode=write_mode,
            layout=MonthlyLayout(),
        )

    stored_df = warehouse.read("dw.orders").selectExpr(
        "(country, product) AS key", "_metadata.*"
    )
    lagged_df = stored_df.selectExpr(
        "key", "lag(key) OVER (PARTITION BY file_path ORDER BY row_index) AS before"
    )

    assert (
        stored_df.count() == 2 * orders_df.count()
        and lagged_df.filter("key < before").isEmpty()
    )
    assert (
        "partitioned by order_month"
        in load_table(warehouse, orders_df, "orders", write_mode=WRITE_APPEND).message
    )


def test_replacing_monthly_table_drops_stale_partitions(spark, warehouse):
    orders_df = spark.sql(ORDERS_SQL)
    load_table(warehouse, orders_df, "orders", layout=MonthlyLayout())
    load_table(
        warehouse, orders_df.filter("product = 'Mug'"), "orders", layout=MonthlyLayout()
    )
    load_table(
        warehouse,
        orders_df.filter("country = 'US'"),
        "orders",
        write_mode=WRITE_APPEND,
        layout=MonthlyLayout(),
    )

    monthly_counts_df = warehouse.read("dw.orders").groupBy(MONTH_COLUMN).count()
    assert_same_rows(monthly_counts_df, [(date(2024, 1, 1), 1), (date(2024, 2, 1), 3)])


def test_clean_table_preserves_monthly_partitioning(spark, warehouse):
    load_table(
        warehouse, spark.sql(ORDERS_SQL), "orders", "raw", layout=MonthlyLayout()
    )

    assert clean_table(warehouse, "orders").null_rows_dropped == 1
    assert warehouse.table("raw", "orders").partitions() == {"2024-01-01", "2024-02-01"}


@pytest.mark.parametrize("write_mode", [WRITE_TRUNCATE, WRITE_APPEND])
def test_retried_tasks_write_and_count_rows_exactly_once(spark, warehouse, write_mode):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    warehouse.table("dw", "numbers").replace(spark.range(0))
    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )

    assert write_rows(warehouse, df, "numbers", "dw", write_mode, None).rows == 60_000
    assert warehouse.read("dw.numbers").selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first() == (60_000, 60_000)


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="no valid name"):
        warehouse.table("dw", "../elsewhere")


def test_managed_table_partitions_are_never_dropped(spark, warehouse):
    orders_df = spark.sql(ORDERS_SQL)
    table = warehouse.table("dw", "managed")
    warehouse.database("dw").create()
    MonthlyLayout().arrange(orders_df)[0].write.saveAsTable(
        table.full_name, partitionBy=MONTH_COLUMN
    )

    assert (
        "no external table"
        in reload_month(table, orders_df.limit(0), date(2024, 1, 1)).message
    )
    assert table.read().count() == 4
