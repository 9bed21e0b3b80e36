"""WARC tests: exact round trips, format conformance and selective reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from orderloom.llm import queries
from orderloom.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from tests.llm.corpus import collect_sorted_by_id, run_duckdb_query, table
from tests.support import assert_same_rows

# Synthetic pages, including one that resembles a WARC record and a URL that attempts header injection.
HTML = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "é" * 500,
    "a" * 999,
    "a" * 999,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "long" * 900_000,
]
URLS = [
    None,
    "",
    "http://example.com/ü x\r\nWARC-Type: revisit",
    *(f"http://example.com/{n}" for n in range(6)),
]


@pytest.fixture
def pages(spark):
    return table(
        spark,
        page_id=list(range(9)),
        url=URLS,
        html=HTML,
        payload=URLS,
        offset=URLS,
        response=URLS,
    )


def assert_matches_reference(spark, data_dir):
    expected = run_duckdb_query(
        queries.get_reference_sql("archived_pages"),
        pages=queries.read_table(spark, data_dir, "pages"),
    )
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_query_matches_reference_sql(spark, data_dirs):
    assert_matches_reference(spark, data_dirs["sf0.01"])


@pytest.mark.parametrize("condition", ["true", "false"])
def test_query_matches_reference_sql_on_edge_cases_and_empty_input(
    spark, pages, tmp_path, no_broadcasts, condition
):
    pages.filter(condition).write.parquet(f"{tmp_path}/pages.parquet")

    assert_matches_reference(spark, str(tmp_path))


def test_pages_round_trip_even_when_only_revisits_are_selected(spark, pages, tmp_path):
    write_archive(pages, f"{tmp_path}/the archive", file_bytes=600)
    index_df = read_index(spark, f"{tmp_path}/the archive")

    assert index_df.select("file").distinct().count() > 3
    assert_same_rows(
        read_pages(index_df, index_df), [(n, URLS[n], HTML[n] or "") for n in range(9)]
    )
    assert_same_rows(
        read_pages(index_df.filter("refers_to = 4"), index_df),
        [(n, URLS[n], HTML[4]) for n in (2, 3)],
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, f"{tmp_path}/the archive")


def test_index_points_to_well_formed_records(pages, tmp_path):
    index = collect_sorted_by_id(
        write_archive(
            pages, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
        ),
        "page_id",
    )

    headers = []
    for entry, html in zip(index, HTML):
        compressed = Path(entry["file"].removeprefix("file:")).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        header, body = gzip.decompress(compressed).split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        payload = (html or "").encode()
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            entry["record_type"],
            "2024-05-06T00:00:00Z",
        )
        assert body[:-4].split(b"\r\n\r\n", 1)[1] == (
            b"" if entry["refers_to"] else payload
        )
        headers.append(fields)
    assert headers[2]["WARC-Refers-To"] == headers[4]["WARC-Record-ID"]
    assert (
        headers[2]["WARC-Target-URI"]
        == "http://example.com/%C3%BC%20x%0D%0AWARC-Type:%20revisit"
    )
    assert sum(entry["length"] for entry in index) == sum(
        path.stat().st_size for path in tmp_path.glob("*.warc.gz")
    )


def test_tied_duplicates_are_responses_and_null_id_is_a_revisit(spark, tmp_path):
    pages_df = table(
        spark,
        page_id=[5, 5, 1, 1, None],
        url=pa.nulls(5, pa.string()),
        html=["x" * 1000] * 5,
    )

    records_df = read_records(write_archive(pages_df, str(tmp_path))).select(
        "page_id", "refers_to"
    )

    assert_same_rows(records_df, [(5, None), (5, None), (1, 5), (1, 5), (None, 5)])


def test_corrupt_record_raises_only_when_selected(pages, tmp_path):
    index_df = write_archive(pages.coalesce(1), str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 5").first()
    # Deliberately corrupt the record.
    with open(corrupt_entry.file.removeprefix("file:"), "r+b") as stream:
        stream.seek(corrupt_entry.offset + 20)
        stream.write(bytes(20))

    assert read_records(index_df.filter("page_id != 5")).count() == 8
    with pytest.raises(PySparkException):
        read_records(index_df).collect()


def test_archive_excludes_output_of_failed_task_attempts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    pages_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )

    records_df = read_records(
        write_archive(
            pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema), str(tmp_path)
        )
    )

    assert records_df.selectExpr("count(*)", "count(DISTINCT payload)").first() == (
        30_000,
        30_000,
    )


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (0, 10), (15, 30), (36, 40), (40, 80), (80, 90), (90, 300)]

    requests = list(coalesce_ranges(ranges, gap_bytes=5, request_bytes=50))

    assert requests == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]
