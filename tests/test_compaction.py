"""Tests for compacting micro-batches appended by streaming queries."""

from __future__ import annotations

from uuid import uuid4

from orderloom import cli
from orderloom.streaming.compaction import compact_batches
from orderloom.streaming.runner import read_parquet_stream, start
from tests.support import assert_same_rows


def test_stream_resumes_after_compaction_and_compacted_files_are_not_rewritten(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.table("raw", "numbers")
    feed_dir = str(tmp_path / "feed")

    def ingest_range(start_id, end_id):
        numbers_df = spark.range(start_id, end_id, numPartitions=end_id - start_id)
        numbers_df.write.parquet(feed_dir, mode="append")
        stream_df = read_parquet_stream(
            spark, feed_dir, numbers_df.schema, files_per_batch=1
        )
        start(
            table, stream_df, lambda batch: table.put_batch(batch.rows, batch.name)
        ).awaitTermination()

    ingest_range(0, 4)
    assert compact_batches(warehouse, "numbers").rows == 3
    files_before = set(table.read().inputFiles())
    ingest_range(4, 6)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "--warehouse",
            warehouse.root,
            "--catalog-prefix",
            warehouse.catalog_prefix,
            "compact",
            "numbers",
        ]
    )

    assert (
        len(files_before),
        len(files_before & set(table.read().inputFiles())),
        len(table.partitions()),
    ) == (2, 1, 3)
    assert_same_rows(table.read().select("id"), [(i,) for i in range(6)])


def test_replaying_latest_batch_of_each_stream_is_idempotent_after_compaction(
    spark, warehouse
):
    table = warehouse.table("raw", "numbers")
    stream_a_id = uuid4()
    stream_b_id = uuid4()
    batch_names = [
        f"{stream_a_id}-8",
        f"{stream_a_id}-9",
        f"{stream_a_id}-10",
        f"{stream_b_id}-0",
        "loaded-by-hand",
    ]
    for i, batch_name in enumerate(batch_names):
        table.put_batch(spark.range(i, i + 1), batch_name)

    assert [compact_batches(warehouse, "numbers").rows for _ in range(2)] == [2, 0]
    for i in (2, 3, 4):
        table.put_batch(spark.range(i, i + 1), batch_names[i])

    assert_same_rows(table.read().select("id"), [(i,) for i in range(5)])


def test_rejects_tables_without_batches(spark, warehouse):
    warehouse.table("raw", "plain").replace(spark.range(2))

    assert [
        compact_batches(warehouse, name).status for name in ("plain", "missing")
    ] == ["error"] * 2
