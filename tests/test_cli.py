"""Tests for running jobs through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from orderloom import cli
from orderloom.queries.statements import load_statement
from tests.odd_tables import LANDING_FILES
from tests.support import assert_same_rows, run_duckdb_query, write_files


@pytest.fixture
def command(spark, warehouse, capsys, monkeypatch):
    """Provide a function that runs a CLI command and returns its exit code and per-job row counts."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        common_args = [
            "--warehouse",
            warehouse.root,
            "--catalog-prefix",
            warehouse.catalog_prefix,
        ]
        exit_code = cli.main(
            [*common_args, "--product-table", "products", *map(str, args)]
        )
        return exit_code, {
            job: result["rows"]
            for job, result in json.loads(capsys.readouterr().out).items()
        }

    return run


def test_cli_runs_pipeline_end_to_end(warehouse, tmp_path, command):
    landing_dir = Path(write_files(tmp_path / "landing", LANDING_FILES))

    pipeline_result = command(
        "run",
        landing_dir / "orders",
        "--lookups",
        landing_dir / "lookups",
        "--run-id",
        "1",
    )
    assert pipeline_result == (
        0,
        {"lookups": 4, "ingest": 4, "transform": 6, "forecast": 32},
    )
    actuals_df = (
        warehouse.read("analytics.sales_forecast_data_chart")
        .filter("kind = 'actual'")
        .select("value")
    )
    assert_same_rows(actuals_df, [(10.0,), (23.0,)])
    assert command("forecast", "--horizon", 3, "--trees", "XGBoost") == (
        0,
        {"additive": 5, "regression": 3},
    )
    assert command("chart", "BI.v_regression_forecast") == (0, {"chart": 3})
    assert command("chart", "dw.sales") == (1, {"chart": 0})


def test_table_maintenance_and_reporting_commands(
    warehouse, data_dirs, tmp_path, command
):
    landing_dir = Path(
        write_files(
            tmp_path / "landing",
            {**LANDING_FILES, "changes/1.csv": "product,category\nMug,Home\nx\n"},
        )
    )
    warehouse.table("raw", "feed").attach(f"{data_dirs['odd']}/order_feed.parquet")
    command("lookups", landing_dir / "lookups")

    assert command("merge-catalog", landing_dir / "changes") == (0, {"merge": 2})
    assert command("quarantine", landing_dir) == (0, {"quarantine": 1})
    assert command("append", landing_dir / "orders", "accepted") == (0, {"append": 4})
    assert command("clean", "accepted", "missing") == (1, {"accepted": 2, "missing": 0})
    assert [command("merge-orders", "raw.feed")[1]["merge"] > 0 for _ in range(2)] == [
        True,
        False,
    ]
    archive_result = command(
        "forecast", "raw.accepted", "--model", "closed_form", "--archive"
    )
    assert archive_result == (0, {"closed_form": 32, "closed_form_run": 32})
    assert command("digest") == (0, {"digest": 1})
    assert command("query", "raw_quality_gate", data_dirs["odd"]) == (0, {"query": 5})


def test_not_null_option_preserves_null_markers_as_values(tmp_path, command):
    landing_dir = write_files(
        tmp_path / "landing", {"country_lookup.csv": "country_code\nNA\nNULL\n"}
    )

    assert command("lookups", landing_dir, "--not-null", "NA") == (0, {"lookups": 1})
    assert command("ingest", landing_dir, "--not-null", "NA", "NULL") == (
        0,
        {"ingest": 2},
    )


def test_stream_command_processes_all_available_input(warehouse, data_dirs, command):
    for _ in range(2):
        assert command("stream", "clean", f"{data_dirs['odd']}/order_feed.parquet") == (
            0,
            {"clean": 0},
        )

    expected = run_duckdb_query(data_dirs["odd"], load_statement("stream_clean_orders"))
    assert_same_rows(
        warehouse.read("raw.feed_orders").select(expected.column_names), expected
    )


def test_name_refresh_and_archive_commands(tmp_path, command):
    landing_dir = Path(write_files(tmp_path / "landing", LANDING_FILES))
    command("ingest", landing_dir / "orders", "--only-new", "--retry-errors")

    assert command("name", "eu") == (0, {"name": 1})
    assert command("refresh", landing_dir / "lookups", "--columns", "channel") == (
        0,
        {"refresh": 6},
    )
    assert command("archive", "2024-01-02", "--horizon", 7) == (0, {"archive": 7})
