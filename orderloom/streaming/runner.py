"""Start streaming queries that write micro-batches to warehouse tables.

After a restart, Spark replays the uncommitted batch. Every write either overwrites that batch's own partition or stores
absolute values, so replays are idempotent even if the batch was interrupted between writes to two tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.session import SHUFFLE_PARTITIONS, session_defaults, task_count
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import ScratchDir, scratch_scope
from orderloom.warehouse.tables import Table

FILES_PER_BATCH = 10_000

# Orders can arrive arbitrarily late, so no watermark evicts state. Use RocksDB to keep it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its name and number (both stable across replays), and a batch-scoped scratch directory."""

    rows: DataFrame
    name: str
    number: int
    scratch: ScratchDir


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # Spark can only stream from a single file if the path is a glob pattern.
    pattern = "{" + re.sub(r"([\\{},*?\[\]])", r"\\\1", name) + "}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent_dir}/{pattern}" if parent_dir else pattern)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so a heavily duplicated row would skew
    a single task. To avoid this, exact duplicates are first removed map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def start(
    target: Table,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all available input and
    stops. The checkpoint is stored in the target table's directory.
    """
    spark = target.spark
    checkpoint = f"{target.folder}/checkpoint"
    if not target.exists() and HadoopFiles(spark, checkpoint).names(
        f"{checkpoint}/commits"
    ):
        raise ValueError(
            f"The catalog has no table {target.name}, so resuming from {checkpoint} would lose its rows."
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also changes the query ID, so batch names stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(), ScratchDir(spark) as scratch:
            process_batch(
                MicroBatch(batch_df, f"{query_id}-{batch_id}", batch_id, scratch)
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_defaults(
        spark, {**STATE_STORE_SETTINGS, SHUFFLE_PARTITIONS: str(task_count(spark))}
    ):
        return writer.start(checkpointLocation=checkpoint)
