"""Shared helpers for Python tasks: size-bounded text batches and variable-length lists stored as flat arrays."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from orderloom.functions.sql import quote
from orderloom.session import register_package_by_value

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
ROW_CONVERSION_BATCH_SIZE = 256

TextBatchFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(quote(column)).cast("string"), lit(""))


def map_text_batches(
    text: Column,
    make_batch_fn: Callable[[], TextBatchFunction],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with a Python Arrow UDF.

    ``make_batch_fn`` runs once per task. The function it returns receives complete texts in batches of about
    ``slice_bytes``, so task memory scales with the longest text rather than the partition size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            chunk
            for texts in batches
            for chunk in slice_by_size(texts, pc.binary_length(texts), slice_bytes)
        )
        yield from map(make_batch_fn(), chunks)
        release_memory()

    register_package_by_value()
    return arrow_udf(process_batches, result_type)(make_valid_utf8(text))


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise idle at peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {
            name: temp_df[temp_col][name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def slice_by_size(
    values: pa.Array, sizes: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices, each no larger than ``limit`` plus the size of its last value."""
    weights = np.maximum(sizes.fill_null(0).to_numpy(), limit // SLICE_ROWS)
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, materializing only a small batch at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROW_CONVERSION_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROW_CONVERSION_BATCH_SIZE).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    size_of: Callable[[Any], int] = lambda _: 0,
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``SLICE_BYTES``."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_of(row)
        if buffered_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
            yield build_batch()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
