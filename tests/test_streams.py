"""Tests that streaming jobs match the batch results regardless of micro-batch boundaries and mid-batch failures."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import Warehouse
from orderloom.queries.inputs import LOOKUP_TABLES, SHOP_TABLES, TABLES, Inputs
from orderloom.queries.statements import load_statement
from orderloom.sources.landing import watch_objects
from orderloom.sources.scratch import ScratchDir
from orderloom.streaming import files, orders, totals
from orderloom.streaming.runner import deduplicate_stream, read_parquet_stream
from orderloom.warehouse.tables import Table
from tests.support import assert_same_rows, run_duckdb_query, stopping_at, write_files


@pytest.fixture
def feed_in_parts(spark, data_dirs, tmp_path):
    """Return a function that randomly splits the given tables into three batches and runs a job on each in turn.

    The second batch fails twice before it succeeds: first before writing the given table, then after all writes.
    """

    def run(job, table_names, fail_before_table):
        arrow_table = pa.concat_tables(
            pq.read_table(f"{data_dirs['odd']}/{name}.parquet") for name in table_names
        )
        source_dir = tmp_path / "arriving"
        source_dir.mkdir()

        def run_to_completion():
            job(
                read_parquet_stream(spark, str(source_dir), TABLES[table_names[0]])
            ).awaitTermination()

        for batch_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(arrow_table)), 3)
        ):
            pq.write_table(
                arrow_table.take(row_indices), source_dir / f"{batch_index}.parquet"
            )
            failure_points = [
                (Table, "stage", lambda table, *_: table.name == fail_before_table),
                (ScratchDir, "__exit__"),
            ]
            for failure_point in failure_points if batch_index == 1 else []:
                with stopping_at(*failure_point), pytest.raises(
                    StreamingQueryException
                ):
                    run_to_completion()
            run_to_completion()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows with a table's schema to the stream source and runs a job to completion."""
    source_dir = tmp_path / "delivered"
    file_ids = count()
    source_dir.mkdir()

    def run(job, table_name, rows):
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])),
            source_dir / f"{next(file_ids)}.parquet",
        )
        job(
            read_parquet_stream(spark, str(source_dir), TABLES[table_name])
        ).awaitTermination()

    return run


def assert_matches_reference(df, data_dirs, query_name):
    expected = run_duckdb_query(data_dirs["odd"], load_statement(query_name))
    assert_same_rows(df.select(expected.column_names), expected)


def test_orders_are_cleaned_across_batches(warehouse, data_dirs, feed_in_parts):
    feed_in_parts(
        lambda messages_df: orders.clean_orders(warehouse, messages_df),
        ["order_feed"],
        "feed_orders_report",
    )

    assert_matches_reference(
        warehouse.read("raw.feed_orders"), data_dirs, "stream_clean_orders"
    )
    incomplete_count_sql = """
        SELECT count(DISTINCT message_id) FROM order_feed WHERE message_id NOT IN (
            SELECT message_id FROM order_feed
            WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(price) OR isnan(item_total) OR isnan(total_amount))
        )
    """
    dropped_count_df = (
        warehouse.read("ops.feed_orders_report").groupBy().sum("dropped_for_nulls")
    )
    assert_same_rows(
        dropped_count_df, run_duckdb_query(data_dirs["odd"], incomplete_count_sql)
    )


def test_messages_are_enriched_exactly_once(spark, data_dirs, feed_in_parts):
    warehouse = Inputs(spark, data_dirs["odd"]).warehouse(dw=LOOKUP_TABLES)

    feed_in_parts(
        lambda messages_df: orders.enrich_orders(warehouse, messages_df),
        ["order_feed"],
        orders.FEED_SALES_TABLE,
    )

    assert_matches_reference(
        warehouse.read("dw.feed_sales"), data_dirs, "stream_enrich_orders"
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "least(id, 9) AS id"
    )
    source_dir = str(tmp_path / "flood")
    duplicates_df.write.parquet(source_dir)
    writer = deduplicate_stream(
        read_parquet_stream(spark, source_dir, duplicates_df.schema), ["id"]
    ).writeStream.trigger(availableNow=True)

    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (
        state_metrics.numRowsUpdated == 10
        and state_metrics.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_corrections_retract_sales_from_earlier_batches(
    warehouse, data_dirs, feed_in_parts
):
    feed_in_parts(
        partial(totals.keep_daily_sales, warehouse, compact_after=2),
        ["order_feed"],
        totals.DAILY_SALES_TABLE,
    )

    assert_matches_reference(
        warehouse.read("analytics.live_daily_sales"), data_dirs, "stream_daily_sales"
    )


def test_forecasts_refresh_as_orders_arrive(warehouse, data_dirs, feed_in_parts):
    feed_in_parts(
        lambda orders_df: totals.keep_forecasts(warehouse, orders_df),
        SHOP_TABLES,
        totals.FORECASTS_TABLE,
    )

    assert_matches_reference(
        warehouse.read("analytics.live_forecast_data"),
        data_dirs,
        "stream_forecast_refresh",
    )


def test_ledger_compaction_bounds_files_read_per_batch(warehouse, deliver):
    def make_message(message_id, order_id, month):
        ordered_at = datetime(2024, month, 1, tzinfo=UTC)
        timestamps = {"published_at": ordered_at, "ordered_at": ordered_at}
        return {
            "message_id": message_id,
            "source": "shop",
            "order_id": order_id,
            "total_amount": message_id,
            **timestamps,
        }

    def get_ledger_files(month):
        return (
            warehouse.read("ops.live_daily_sales_ledger")
            .where(f"month(sales_month) = {month}")
            .inputFiles()
        )

    job = partial(totals.keep_daily_sales, warehouse, compact_after=3)
    deliver(job, "order_feed", [make_message(0, 1, 1), make_message(1, 2, 2)])
    january_files = get_ledger_files(1)
    for message_id in range(2, 6):
        deliver(job, "order_feed", [make_message(message_id, 2, 2)])
        assert len(get_ledger_files(2)) < 3

    assert get_ledger_files(1) == january_files
    sales_df = warehouse.read("analytics.live_daily_sales").select("ds", "y", "orders")
    assert_same_rows(sales_df, [(date(2024, 1, 1), 0.0, 1), (date(2024, 2, 1), 5.0, 1)])


def test_batch_rewrites_only_affected_series_buckets(warehouse, deliver):
    def make_orders(countries, days):
        pairs = product(countries, days)
        return [
            {"country": country, "order_date": date(2024, 1, day), "total_amount": day}
            for country, day in pairs
        ]

    def get_table_files():
        table_names = (
            "analytics.live_forecast_data",
            "analytics.live_forecast_data_history",
        )
        return [set(warehouse.read(name).inputFiles()) for name in table_names]

    job = partial(totals.keep_forecasts, warehouse)
    deliver(job, "eu_orders", make_orders("ABCDEF", [1, 2]))
    files_before = get_table_files()
    deliver(job, "eu_orders", make_orders("A", [3]))

    assert [
        (len(old) > 3, len(old - new))
        for old, new in zip(files_before, get_table_files())
    ] == [(True, 1)] * 2


def test_failed_file_fetch_is_retried_in_next_batch(spark, warehouse, tmp_path):
    landing_dir = write_files(tmp_path / "listed", {"late.csv": "product\nLamp\n"})
    redirect_expr = "replace(path, '/listed/', '/store/') AS path"
    redirected_df = watch_objects(spark, landing_dir).selectExpr(
        "* EXCEPT (path)", redirect_expr
    )
    files.start_csv_ingestion(warehouse, redirected_df).awaitTermination()
    write_files(tmp_path / "store", {"late.csv": "product\nLamp\n"})

    for name in ("Mug", "Pen"):
        for subdir in ("listed", "store"):
            write_files(tmp_path / subdir, {f"{name}.csv": f"product\n{name}\n"})
        files.start_csv_ingestion(warehouse, redirected_df).awaitTermination()

    assert_same_rows(
        warehouse.read("raw.landed_rows").select("product"),
        [("Lamp",), ("Mug",), ("Pen",)],
    )


def test_later_orders_retract_alerts(spark, warehouse, data_dirs, feed_in_parts):
    forecasts_df = Inputs(spark, data_dirs["odd"]).table("published_forecasts")

    feed_in_parts(
        lambda orders_df: totals.keep_alerts(warehouse, orders_df, forecasts_df),
        SHOP_TABLES,
        totals.ALERTS_TABLE,
    )

    assert_matches_reference(
        warehouse.read("analytics.open_alerts"), data_dirs, "stream_band_alerts"
    )


def test_csv_ingestion_watches_directory_until_stopped(spark, warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "the landing", {"shop/first 50%.csv": "a\n1\n1\n", "bad.csv": '"'}
    )
    query = files.start_csv_ingestion(
        warehouse, landing_dir, every="1 second", columns=["a", "b"]
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"second.csv": "b,a\n3,2\n"})
        (tmp_path / "second.csv").rename(f"{landing_dir}/second.csv")
        query.processAllAvailable()
    finally:
        query.stop()

    ingested_df = warehouse.read("raw.landed_rows").select("object_name", "a", "b")
    assert_same_rows(
        ingested_df, [("shop/first 50%.csv", "1", None), ("second.csv", "2", "3")]
    )
    with pytest.raises(ValueError, match="would lose its rows"):
        files.start_csv_ingestion(
            Warehouse(spark, warehouse.root, "another_catalog_"), landing_dir
        )
