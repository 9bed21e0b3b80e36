"""Tests that CSV parsing matches a character-by-character reference parser, including across block boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from orderloom.operators.csv_rows import deduplicate_records, parse_records
from orderloom.sources.csv_files import BROKEN, read_chunks
from orderloom.sources.landing import NO_CONTENT, list_objects
from tests.odd_tables import FILES
from tests.support import assert_same_rows, write_files


def parse_csv_reference(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if it ends inside a quoted field."""
    records = []
    fields = []
    field = ""
    line = ""
    state = "start"
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\r\n"
    for pos, char in enumerate(text):
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == "\n":
            if line.strip(" \t"):
                records.append([*fields, field])
            fields, field, line, state = [], "", "", "start"
        elif not text.startswith("\r\n", pos):
            line += char
            if char == ",":
                fields = [*fields, field]
                field = ""
                state = "start"
            elif char == '"' and state != "plain":
                field = field + '"' * (state == "closed")
                state = "quoted"
            else:
                field, state = field + char, "plain"
    return None if state == "quoted" else records


def expected_records(name: str, text: str) -> list[tuple]:
    records = parse_csv_reference(text)
    if not records:
        return [(name, BROKEN if records is None else None, 0, None)]
    return [(name, None, record_no, fields) for record_no, fields in enumerate(records)]


def read_actual_records(spark, landing_dir, **options):
    records_df = parse_records(
        read_chunks(list_objects(spark, landing_dir), **options), "problem"
    )
    return records_df.select("object_name", "problem", "record_no", "cells")


@pytest.mark.parametrize("block_bytes", [3, 17, 1 << 20])
def test_parsing_fuzzed_text_matches_reference_parser(spark, tmp_path, block_bytes):
    # Synthetic fuzz input built from characters that are significant in CSV syntax.
    rng = random.Random(block_bytes)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", " ", "a", "ß"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(300)]
    files = {
        f"{i}.csv": text
        for i, text in enumerate([*texts, *filter(None, FILES.values())])
    }

    actual_df = read_actual_records(
        spark, write_files(tmp_path, files), block_bytes=block_bytes
    )

    assert_same_rows(
        actual_df,
        [
            record
            for name, text in files.items()
            for record in expected_records(name, text)
        ],
    )


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
@pytest.mark.parametrize(
    "markers", [[], ["", "NA"], ["a,NA", '"', "^]"]], ids=["none", "plain", "awkward"]
)
def test_classifies_and_deduplicates_random_records_by_parsed_fields(
    spark, tmp_path, block_bytes, markers
):
    # Synthetic fields, several of which are the same value quoted in different ways.
    rng = random.Random(5)
    fields = ["a", '"a"', "", '""', "NA", '"N"A', 'N"A', '"a,NA"', '""""', "^]"]
    files, expected = {}, []
    for name in (f"{i}.csv" for i in range(20)):
        files[name] = "\n".join(
            [
                "a,a",
                *(
                    ",".join(rng.choices(fields, k=rng.randint(1, 3)))
                    for _ in range(60)
                ),
            ]
        )
        records = [tuple(record) for record in parse_csv_reference(files[name])[1:]]
        expected.append((name, 0, 1, "header"))
        for record, count in Counter(records).items():
            is_complete = len(record) == 2 and not set(record) & set(markers)
            kind = (
                "overlong"
                if len(record) > 2
                else "complete" if is_complete else "has_null"
            )
            expected.append((name, records.index(record) + 1, count, kind))

    chunks_df = read_chunks(
        list_objects(spark, write_files(tmp_path, files)), block_bytes
    )

    actual_df = deduplicate_records(chunks_df, null_markers=markers)
    assert_same_rows(
        actual_df.select("object_name", "record_no", "copies", "kind"), expected
    )


def test_reads_long_fields_and_blank_line_runs_without_truncation(spark, tmp_path):
    text = (
        'a,b\n"' + 'x"",\n' * 100_000 + '",' + 'y"' * 100_000 + "\n" * 100_000 + "1,2"
    )

    actual_df = read_actual_records(spark, write_files(tmp_path, {"long.csv": text}))

    assert_same_rows(actual_df, expected_records("long.csv", text))


@pytest.mark.parametrize("block_bytes", [4, 1 << 20])
def test_invalid_utf8_file_is_reported_as_no_content(spark, tmp_path, block_bytes):
    # The last line is deliberately invalid UTF-8.
    landing_dir = write_files(tmp_path, {"latin.csv": b"name\nAnn\nBo\nJos\xe9\n"})

    assert_same_rows(
        read_actual_records(spark, landing_dir, block_bytes=block_bytes),
        [("latin.csv", NO_CONTENT, 0, None)],
    )


def test_listing_includes_empty_hidden_and_nested_files(spark, tmp_path):
    files = {
        "empty.csv": "",
        "_hidden.csv": "a",
        ".csv": "ab",
        "in/deep er/50% [x].txt": "abc",
    }
    landing_dir = write_files(tmp_path / "the bucket", files)

    def list_file_sizes(location):
        return list_objects(spark, location).select("object_name", "size_bytes")

    assert_same_rows(
        list_file_sizes(landing_dir),
        [(name, len(text)) for name, text in files.items()],
    )
    assert_same_rows(
        list_file_sizes(f"{landing_dir}/_hidden.csv"), [("_hidden.csv", 1)]
    )
    assert_same_rows(list_file_sizes(f"{landing_dir}/missing"), [])
