"""Tests for the raw-to-fact-table transform and the end-to-end pipeline."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom import forecast_closed_form, refresh_lookups, run_all, transform
from orderloom.plans import full_run
from orderloom.plans.loads import WRITE_APPEND
from orderloom.sources.schemas import ORDERS
from orderloom.warehouse.datasets import Warehouse
from tests.odd_tables import LANDING_FILES
from tests.support import Stopped, assert_same_rows, stopping_at, write_files


def write_table_from_sql(warehouse, name, sql):
    warehouse.table(*name.split(".")).replace(warehouse.spark.sql(sql))


def test_skips_unusable_tables_with_warning(spark, warehouse, tmp_path):
    write_table_from_sql(
        warehouse, "raw.shop", "SELECT 1L AS id, 'US' AS country, 'Lamp' AS product"
    )
    write_table_from_sql(warehouse, "raw.nothing", "SELECT 1 AS unused LIMIT 0")
    write_table_from_sql(warehouse, "raw.temp_leftover", "SELECT 9L AS id")
    write_table_from_sql(warehouse, "dw.country_lookup", "SELECT 'US' AS code")
    spark.sql("SELECT 'A-2' AS id").write.saveAsTable(
        warehouse.table("raw", "made_elsewhere").full_name
    )
    spark.sql(
        f"CREATE VIEW {warehouse.table('raw', 'a_view').full_name} AS SELECT 8 AS id"
    )
    # Simulate a corrupted Parquet file.
    warehouse.table("raw", "damaged").attach(
        write_files(tmp_path / "damaged", {"a.parquet": "garbage"}), ORDERS
    )

    outcome = transform(warehouse)

    assert (outcome.status, outcome.rows, len(outcome.preview)) == ("success", 2, 2)
    skipped = sorted(warning.split()[1] for warning in outcome.warnings)
    assert skipped == ["country_lookup:", "damaged:", "nothing:", "product_catalog:"]
    assert_same_rows(
        warehouse.read("dw.sales"),
        [("1", "US", "Lamp", None, None), ("A-2", None, None, None, None)],
    )
    assert warehouse.database("dw").table_names() == ["country_lookup", "sales"]


def test_writes_nothing_without_source_rows(warehouse):
    assert transform(warehouse).status == "error"
    assert not warehouse.table("dw", "sales").exists()


def test_rerun_respects_write_mode(warehouse):
    write_table_from_sql(warehouse, "raw.shop", "SELECT * FROM range(12)")

    assert len(transform(warehouse).preview) == 10
    transform(warehouse)
    transform(warehouse, write_mode=WRITE_APPEND)
    assert (
        "Unknown write mode" in transform(warehouse, write_mode="WRITE_MERGE").message
    )
    assert warehouse.read("dw.sales").count() == 24


def test_many_headerless_files_preserve_forecast_and_all_cells(warehouse, tmp_path):
    run_all(
        warehouse,
        write_files(tmp_path / "landing", LANDING_FILES) + "/orders",
        "before",
    )
    baseline_forecast = warehouse.read("BI.v_sales_forecast").toArrow()
    columns = warehouse.read("dw.sales").columns
    lines = [
        ",".join(f"{file_idx}.{col_idx}" for col_idx in range(10))
        for file_idx in range(1700)
    ]
    headerless_files = {
        f"orders/{file_idx}.csv": f"{line}\n{line}\n"
        for file_idx, line in enumerate(lines)
    }

    outcomes = run_all(
        warehouse,
        write_files(tmp_path / "landing", headerless_files) + "/orders",
        "after",
    )

    sales_df = warehouse.read("dw.sales")
    assert outcomes["forecast"].undated_rows == 1700
    assert (
        sales_df.columns,
        sales_df.selectExpr("sum(size(other_cells))").first(),
    ) == (columns, (17_000,))
    assert_same_rows(warehouse.read("BI.v_sales_forecast"), baseline_forecast)


def write_corrupted_table(folder, **columns):
    """Write a Parquet file with a valid footer and a corrupted data page in its last column."""
    folder.mkdir()
    pq.write_table(
        pa.table(columns), path := folder / "part.parquet", use_dictionary=False
    )
    with open(path, "r+b") as stream:
        stream.seek(
            pq.read_metadata(path)
            .row_group(0)
            .column(len(columns) - 1)
            .data_page_offset
        )
        stream.write(b"\xff" * 12)
    return str(folder)


def test_skips_only_corrupted_table_and_treats_corrupted_lookup_as_empty(
    warehouse, tmp_path
):
    write_table_from_sql(warehouse, "raw.shop", "SELECT 'Lamp' AS product")
    warehouse.table("raw", "damaged").attach(
        write_corrupted_table(tmp_path / "orders", product=["Mug"], quantity=[1])
    )
    catalog_path = write_corrupted_table(
        tmp_path / "catalog", product=["Lamp"], category=["Home"], price=[1.0]
    )
    warehouse.table("dw", "product_catalog").attach(catalog_path)

    outcome = transform(warehouse)

    assert outcome.status == "success"
    assert sorted(msg.split()[1] for msg in outcome.warnings) == [
        "country_lookup:",
        "damaged:",
        "product_catalog:",
    ]
    assert warehouse.read("dw.sales").first().asDict() == {
        "product": "Lamp",
        "category": None,
        "price": None,
    }


def test_lookup_refresh_applies_new_versions_and_is_idempotent(warehouse, tmp_path):
    write_table_from_sql(
        warehouse, "raw.shop", "SELECT 'US' AS country, 'Lamp' AS product"
    )
    write_table_from_sql(
        warehouse,
        "dw.country_lookup",
        "SELECT 'US' AS country_code, 'States' AS country_name",
    )
    write_table_from_sql(
        warehouse,
        "dw.product_catalog",
        "SELECT 'Lamp' AS product, explode(array('Old', 'Older')) AS category",
    )
    assert transform(warehouse).rows == 2
    landing_dir = write_files(
        tmp_path / "lookups", {"product_catalog.csv": "product,category\nLamp,New\n"}
    )

    for _ in range(2):
        assert refresh_lookups(warehouse, landing_dir).warnings == [
            "There is no new edition of country_lookup."
        ]
        assert_same_rows(
            warehouse.read("dw.sales").select("country_name", "category"),
            [("States", "New")],
        )


@pytest.mark.parametrize("with_text", [False, True])
def test_forecast_includes_sales_with_mixed_date_and_timestamp_types(
    warehouse, with_text
):
    date_exprs = {
        "days": "DATE '2024-01-01'",
        "instants": "TIMESTAMP '2024-01-01 23:30:00Z'",
        "none": "date(NULL)",
    }
    date_exprs["local"] = "TIMESTAMP_NTZ '2024-01-02 00:30:00'"
    if with_text:
        date_exprs["texts"] = "'2024-01-03T01:00+02'"
    for name, date_expr in date_exprs.items():
        write_table_from_sql(
            warehouse,
            f"raw.{name}",
            f"SELECT {date_expr} AS order_date, 1D AS total_amount",
        )
    transform(warehouse, lookups=())

    outcome = forecast_closed_form(warehouse, "dw.sales")

    assert dict(warehouse.read("dw.sales").dtypes)["order_date"] == (
        "string" if with_text else "timestamp"
    )
    assert outcome.warnings == ["Skipped 1 rows whose date is missing or unreadable."]
    history_df = outcome.frame.filter("NOT is_future").select("ds", "y")
    assert_same_rows(
        history_df, [(date(2024, 1, 1), 2.0), (date(2024, 1, 2), 1.0 + with_text)]
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(warehouse, tmp_path):
    orders_dir = (
        write_files(tmp_path / "landing", {**LANDING_FILES, "orders/broken.csv": '"'})
        + "/orders"
    )

    with stopping_at(Warehouse, "publish"), pytest.raises(Stopped):
        run_all(warehouse, orders_dir, "monday")
    with stopping_at(full_run, "ingest"), stopping_at(full_run, "transform"):
        run_all(warehouse, orders_dir, "monday")

    stages_df = warehouse.read("ops.run_stages").select("stage", "status", "rows")
    assert_same_rows(
        stages_df,
        [
            ("ingest", "warning", 4),
            ("transform", "success", 4),
            ("forecast", "success", 32),
        ],
    )
    assert warehouse.read("BI.v_sales_forecast").count() == 32


def test_failed_stage_skips_downstream_stages(warehouse, tmp_path):
    outcomes = run_all(
        warehouse, write_files(tmp_path / "landing", {"empty.csv": ""}), "monday"
    )

    assert {stage: outcome.status for stage, outcome in outcomes.items()} == {
        "ingest": "warning",
        "transform": "error",
    }
