"""Compaction for streaming sink tables, which gain a partition of small files with every micro-batch."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise
from uuid import uuid4

from orderloom.outcome import SUCCESS, Outcome, job
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.warehouse.datasets import RAW, Warehouse

# Matches a ``MicroBatch`` name: the query ID followed by the batch ID.
STREAM_BATCH_PATTERN = re.compile(r"([0-9a-f-]{36})-([0-9]+)")


@job("The compaction")
def compact_batches(warehouse: Warehouse, table: str, dataset: str = RAW) -> Outcome:
    """Merge the batches appended since the last compaction into one partition of large files.

    Run this while the table's stream is stopped. Each stream's latest batch is excluded because a restart may replay
    it. Previously compacted partitions are not rewritten. ``rows`` in the outcome is the number of rows rewritten.
    """
    target = warehouse.table(dataset, table)
    if target.partition_column() != BATCH_COLUMN:
        raise ValueError(f"No stream appends to {dataset}.{table}.")
    committed_batches = _batches_with_successor(target.partitions())
    if len(committed_batches) < 2:
        return Outcome(status=SUCCESS, message="There are no batches to merge.")
    row_count = target.merge_batches(committed_batches, f"merged-{uuid4().hex}")
    return Outcome(
        status=SUCCESS,
        message=f"Merged {len(committed_batches)} batches of {dataset}.{table}.",
        rows=row_count,
    )


def _batches_with_successor(names: Iterable[str]) -> list[str]:
    """Return the names of all stream batches except the latest one for each query."""
    batches = sorted(
        (match[1], int(match[2]))
        for match in map(STREAM_BATCH_PATTERN.fullmatch, names)
        if match
    )
    return [
        f"{query_id}-{batch_id}"
        for (query_id, batch_id), (next_query_id, _) in pairwise(batches)
        if query_id == next_query_id
    ]
