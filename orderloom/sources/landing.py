"""List and fetch the objects in a landing directory.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and they list on a single machine.
Ingestion must account for every file, so this module lists and reads the directory in tasks, using Arrow file systems.

Jobs accept a landing as a DataFrame with ``object_name``, ``updated_at``, ``size_bytes`` and either the object's
``content`` or the ``path`` to fetch it from. Files filtered out of that DataFrame are therefore never fetched.
"""

from __future__ import annotations

import io
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    substr,
    substring_index,
    timestamp_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.session import register_package_by_value, task_count
from orderloom.sources.files import HadoopFiles, ArrowFileSystems
from orderloom.sources.scratch import ScratchDir

# Storage latency dominates small fetches, so each task runs several concurrently.
MAX_CONCURRENT_FETCHES = 8
# Seconds to wait before each attempt to fetch a file.
FETCH_RETRY_DELAYS = (0, 0.1, 0.5)

NO_CONTENT = "no_content"
FETCH_FAILED = "fetch_failed"
CHANGED = "changed"

_ENTRY_COLUMNS = "path string, is_folder boolean, micros bigint, size_bytes bigint"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "micros": pa.int64(),
        "size_bytes": pa.int64(),
    }
)


def as_objects(spark: SparkSession, landing: DataFrame | str) -> DataFrame:
    """Return the objects in a landing, given as a directory, a single file or a DataFrame of objects."""
    return list_objects(spark, landing) if isinstance(landing, str) else landing


def list_objects(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list files at a location, with names relative to it. Each directory level is listed in parallel."""
    register_package_by_value()
    root = HadoopFiles(spark, location).qualified(location).rstrip("/")
    scratch, files_by_level = ScratchDir(spark), []
    pending_dirs = spark.range(1).select(lit(root).alias("path"))
    dir_count = 1
    while dir_count:
        listed = pending_dirs.repartition(min(dir_count, task_count(spark))).mapInArrow(
            _list_entries, _ENTRY_COLUMNS
        )
        entries, metrics = scratch.save_observed(
            listed, count_if("is_folder").alias("folders")
        )
        files_by_level.append(entries.filter("NOT is_folder"))
        pending_dirs = entries.filter("is_folder").select("path")
        dir_count = metrics["folders"]
    files = reduce(DataFrame.union, files_by_level).withColumn(
        "updated_at", timestamp_micros("micros")
    )
    return _with_relative_names(files, root)


def watch_objects(
    spark: SparkSession, directory: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream of the files arriving in a directory.

    This uses Spark's file source, which skips empty and hidden files. An incremental batch ingest picks those up.
    """
    root = HadoopFiles(spark, directory).qualified(directory).rstrip("/")
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(root, "binaryFile")
    return _with_relative_names(
        files.drop("content").toDF("path", "updated_at", "size_bytes"), root
    )


def fetch_lines(ranges: DataFrame) -> DataFrame:
    """Add ``content``: the lines of the file at ``path`` that begin in the byte range [``start``, ``end``).

    ``start`` is advanced to the first of these lines. If ``end`` is null, the current version of the file is read in
    full. When content is null, ``fetch_problem`` gives the reason: ``fetch_failed`` if all retries failed, ``changed``
    if the file was modified after the listing its ranges are based on, or ``no_content`` if it is not valid UTF-8.
    """
    register_package_by_value()
    ranges = ranges.withColumn("listed_millis", unix_millis("updated_at"))
    schema = StructType(
        [
            *ranges.schema,
            *(StructField(name, StringType()) for name in ("content", "fetch_problem")),
        ]
    )
    return ranges.repartition(
        task_count(ranges.sparkSession), "path", "start"
    ).mapInArrow(_fetch_ranges, schema)


def _with_relative_names(files: DataFrame, root: str) -> DataFrame:
    path = col("path")
    name = when(path == root, substring_index(path, "/", -1)).otherwise(
        substr(path, lit(len(root) + 2))
    )
    return files.select(name.alias("object_name"), "updated_at", "size_bytes", "path")


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stores = ArrowFileSystems()
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = stores.locate(path)
        path_info = filesystem.get_file_info(fs_path)
        file_infos = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            )
        )
        entries = {
            "path": [path + info.path[len(fs_path) :] for info in file_infos],
            "is_folder": [info.type == fs.FileType.Directory for info in file_infos],
            "micros": [(info.mtime_ns or 0) // 1000 for info in file_infos],
            "size_bytes": [info.size or 0 for info in file_infos],
        }
        yield pa.RecordBatch.from_pydict(entries, _ENTRY_SCHEMA)


def _fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fetch = partial(_fetch_range, ArrowFileSystems())
    sub_batches = (
        batch.slice(offset, MAX_CONCURRENT_FETCHES)
        for batch in batches
        for offset in range(0, len(batch), MAX_CONCURRENT_FETCHES)
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_FETCHES) as pool:
        for rows in sub_batches:
            fetch_args = (
                rows[name].to_pylist()
                for name in ("path", "start", "end", "size_bytes", "listed_millis")
            )
            starts, contents, problems = zip(*pool.map(fetch, *fetch_args))
            aligned = rows.set_column(
                rows.schema.get_field_index("start"),
                "start",
                pa.array(starts, pa.int64()),
            )
            with_content = aligned.append_column(
                "content", pa.array(contents, pa.string())
            )
            yield with_content.append_column(
                "fetch_problem", pa.array(problems, pa.string())
            )


def _fetch_range(
    stores: ArrowFileSystems, path: str, start: int, end: int | None, *listed: int
) -> tuple[int, str | None, str | None]:
    filesystem, fs_path = stores.locate(path)
    for delay in FETCH_RETRY_DELAYS:
        time.sleep(delay)
        with suppress(OSError), io.BufferedReader(
            filesystem.open_input_file(fs_path)
        ) as stream:
            aligned_start, data = (
                (0, stream.read()) if end is None else _read_lines(stream, start, end)
            )
            if (
                end is not None
                and _file_version(filesystem.get_file_info(fs_path)) != listed
            ):
                return start, None, CHANGED
            try:
                return aligned_start, data.decode(), None
            except UnicodeDecodeError:
                return start, None, NO_CONTENT
    return start, None, FETCH_FAILED


def _file_version(info: fs.FileInfo) -> tuple[int, int]:
    return info.size, (info.mtime_ns or 0) // 1_000_000


def _read_lines(stream: io.BufferedReader, start: int, end: int) -> tuple[int, bytes]:
    if start:
        stream.seek(start - 1)
        start += len(stream.readline()) - 1
    data = stream.read(max(end - start, 0))
    if data and not data.endswith(b"\n"):
        data += stream.readline()
    return start, data
