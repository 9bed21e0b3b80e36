"""Read and write indexed WARC archives.

Writing returns an index with the file, offset, length, URL and digest of every record. Readers can filter or join the
index freely. Only the byte ranges of the selected records are fetched, and nearby ranges are coalesced into one
request.

The index also serves as the archive's file manifest. Each task attempt writes to unique file names, so partial files
left by a lost executor are never indexed or read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    make_valid_utf8,
    sha1,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.sql import quote
from orderloom.llm.batches import rows_to_batches, iter_rows, text_or_empty
from orderloom.llm.warc_records import Record, serialize_record, unpack
from orderloom.operators.joins import size_aware_join
from orderloom.session import register_package_by_value, task_count
from orderloom.sources.files import HadoopFiles, ArrowFileSystems
from orderloom.sources.scratch import ScratchDir

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})
INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    *,
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a shared directory with no existing archive, and return the index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest integer key is stored as a response and the others as revisits of it. Rows
    tied on that key are all responses, and null keys rank lowest. Other columns are ignored. Empty input produces an
    empty index.
    """
    spark = pages_df.sparkSession
    fs = HadoopFiles(spark, archive_dir)
    if "index" in fs.names(archive_dir):
        raise FileExistsError(f"{archive_dir} holds an archive already.")
    fs.make_folder(archive_dir)
    root = fs.qualified(archive_dir)
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (record, serialize_record(record, warc_date, compression_level))
            for record in map(Record._make, iter_rows(batches))
        )
        yield from rows_to_batches(
            _write_files(members, root, file_bytes), INDEX_SCHEMA
        )

    payloads_df = pages_df.select(
        col(quote(key)).cast("long").alias("page_id"),
        make_valid_utf8(col(quote(url_col)).cast("string")).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    register_package_by_value()
    with ScratchDir(spark) as scratch:
        records_df = _mark_revisits(payloads_df, min_revisit_bytes, scratch)
        records_df.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{root}/index")
    return read_index(spark, root)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index, resolving file paths against the archive's current location."""
    root = HadoopFiles(spark, archive_dir).qualified(archive_dir)
    index_df = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{root}/index"
    )
    return index_df.withColumn("file", concat(lit(f"{root}/"), "file"))


def read_records(
    selected_df: DataFrame, *, gap_bytes: int = 64 << 10, request_bytes: int = 2 << 20
) -> DataFrame:
    """Fetch the record for each selected index row. All columns come from the archive; revisits have a null payload.

    Files are partitioned into splits of ``request_bytes``, so large files are read in parallel. Records at most
    ``gap_bytes`` apart are fetched in one request. A corrupt record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _fetch_record_bytes(iter_rows(batches), gap_bytes, request_bytes)
        yield from rows_to_batches(
            map(unpack, members),
            RECORD_SCHEMA,
            lambda record: len(record.payload or b""),
        )

    register_package_by_value()
    ranges_df = selected_df.select("file", "offset", "length")
    partitioned_df = ranges_df.repartition(
        task_count(ranges_df.sparkSession), "file", floor(col("offset") / request_bytes)
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(selected_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the selected index rows.

    Each response is read once and reused for all of its revisits.
    """
    scratch = ScratchDir(index_df.sparkSession)
    pages_df = selected_df.select("page_id", "url", "payload_digest")
    responses_df = index_df.where("record_type = 'response'").dropDuplicates(
        ["payload_digest"]
    )
    matched_df = responses_df.join(
        pages_df.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = scratch.save_measured(
        read_records(matched_df).selectExpr(
            "payload_digest", "CAST(payload AS string) AS html"
        )
    )
    return size_aware_join(
        pages_df, payloads, ["payload_digest"], nulls_match=False
    ).drop("payload_digest")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int, request_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into requests. Only single-range requests may exceed ``request_bytes``."""
    request: list[tuple[int, int]] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > gap_bytes or end - request[0][0] > request_bytes
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _mark_revisits(
    payloads_df: DataFrame, min_revisit_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Mark duplicate pages as revisits. Only digests are aggregated, and only duplicate digests are joined back."""
    hashed_df = payloads_df.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    by_digest = hashed_df.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates_df = by_digest.agg(
        F.max("page_id").alias("response"), count("*").alias("pages")
    ).where("pages > 1")
    joined_df = size_aware_join(
        hashed_df,
        scratch.save_measured(duplicates_df.drop("pages")),
        ["payload_digest"],
        "left",
        False,
    )
    is_revisit = expr("response IS NOT NULL AND NOT page_id <=> response")
    record_cols = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "refers_to": when(is_revisit, col("response")),
        "payload": when(~is_revisit, col("payload")),
    }
    return joined_df.withColumns(record_cols).select(*Record._fields)


def _write_files(
    members: Iterator[tuple[Record, bytes]], root: str, file_bytes: int
) -> Iterator[tuple]:
    """Write records, rolling over to a new file at ``file_bytes``, and yield an index row for each record."""
    fs, path = ArrowFileSystems().locate(root)
    for first in members:
        file_name = f"{uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            offset = 0
            for record, member in chain([first], members):
                stream.write(member)
                yield *record[:-1], file_name, offset, len(member)
                offset += len(member)
                if offset >= file_bytes:
                    break


def _fetch_record_bytes(
    entries: Iterator[tuple], gap_bytes: int, request_bytes: int
) -> Iterator[bytes]:
    filesystems = ArrowFileSystems()
    for file, file_entries in groupby(entries, itemgetter(0)):
        fs, path = filesystems.locate(file)
        ranges = ((offset, offset + length) for _, offset, length in file_entries)
        with fs.open_input_file(path) as stream:
            for request in coalesce_ranges(ranges, gap_bytes, request_bytes):
                base_offset = request[0][0]
                data = stream.read_at(request[-1][1] - base_offset, base_offset)
                yield from (
                    data[start - base_offset : end - base_offset]
                    for start, end in request
                )
