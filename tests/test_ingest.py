"""Tests for ingesting files from directories on disk."""

from __future__ import annotations

import os

import pytest

from orderloom import append_strict
from orderloom.functions.names import catalog_name, catalog_name_expr
from orderloom.queries.statements import load_statement
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.landing import list_objects
from orderloom.warehouse.tables import Table
from tests.support import assert_same_rows, write_files


def test_strict_append_preserves_existing_rows_and_adds_columns_after_wide_file(
    warehouse, tmp_path
):
    wide_header = ",".join(f"c{i}" for i in range(500))
    first_dir = write_files(
        tmp_path / "first", {"wide.csv": f"{wide_header}\n{wide_header}"}
    )
    append_strict(warehouse, first_dir, "accepted", columns=["c0"])
    files = {"more.csv": "total_amount,new,c0\n5,4,3\n", "nulls.csv": "a,b\n6,7\n8,\n"}

    result = append_strict(
        warehouse, write_files(tmp_path / "second", files), "accepted"
    )

    assert (result.status, result.rows) == ("warning", 1)
    assert (
        result.verdicts.filter("verdict = 'has_nulls'").first().reason
        == "A cell is null or missing."
    )
    stored_df = warehouse.read("raw.accepted").selectExpr(
        "c0", "total_amount", "other_cells.name", "other_cells.value"
    )
    assert_same_rows(
        stored_df,
        [("c0", None, *[wide_header.split(",")[1:]] * 2), ("3", "5", ["new"], ["4"])],
    )


def test_reports_error_for_large_file_modified_after_listing(spark, tmp_path):
    input_dir = write_files(
        tmp_path, dict.fromkeys(["grown.csv", "touched.csv", "same.csv"], "n\n1\n2\n")
    )
    listing = list_objects(spark, input_dir)
    write_files(tmp_path, {"grown.csv": "n\n1\n2\n3\n"})
    os.utime(tmp_path / "touched.csv", (0, 0))

    errors_df = (
        read_chunks(listing, block_bytes=2).select("object_name", "problem").distinct()
    )

    assert_same_rows(
        errors_df,
        [("grown.csv", "changed"), ("touched.csv", "changed"), ("same.csv", None)],
    )


def test_catalog_names_match_in_python_and_sql_without_collisions(spark):
    names = ["ab", "Ab", "aB", "AB", "_1_ab", "a0B1", "_"]

    sql_names_df = spark.createDataFrame(zip(names), "name string").selectExpr(
        "name", catalog_name_expr("name")
    )

    assert_same_rows(sql_names_df, [(name, catalog_name(name)) for name in names])
    assert len({catalog_name(name).lower() for name in names}) == len(names)
