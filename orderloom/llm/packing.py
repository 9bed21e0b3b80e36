"""Pack tokenized documents into fixed-capacity training sequences using best-two-fit bin packing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` entries for any corpus. The result matches packing all chunks on a single machine, so partitioning adds
no underfilled sequences. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import (
    TextBatchFunction,
    to_binary_array,
    lengths_to_offsets,
    map_text_batches,
    to_struct_array,
    text_or_empty,
)
from orderloom.llm.tokens import TOKEN_ID_DTYPE, flatten_token_ids, build_encoder
from orderloom.operators.joins import size_aware_join
from orderloom.session import register_package_by_value, task_count
from orderloom.sources.scratch import ScratchDir

PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``, and ``ids``
    as little-endian 32-bit integers. A null or empty text produces one chunk containing only the end id. Duplicate rows
    and rows with a null key are processed too; other columns are ignored. Only the driver reads the tokenizer file.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one token.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def build_chunker() -> TextBatchFunction:
        # Workers retain a broadcast value while their tasks use it, so the encoder's word cache is reused across tasks.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = build_encoder(
                tokenizer_broadcast.value["definition"]
            )
        encode = tokenizer_broadcast.value["encoder"]
        return lambda texts: _chunk_token_ids(
            *flatten_token_ids(encode(texts)), capacity, end_id
        )

    return docs.select(
        col(quote(key)).alias("doc_id"),
        inline(map_text_batches(text_or_empty(text), build_chunker, PIECES_SCHEMA)),
    )


def pack_chunks(chunks: DataFrame, *, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Every row gets a unique slot, including duplicates.
    Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    scratch = ScratchDir(spark)
    salt = pmod(
        xxhash64("doc_id", "piece", spark_partition_id()), lit(task_count(spark))
    )
    salted = scratch.save(
        chunks.select("length", salt.alias("salt"), struct("*").alias("row"))
    )

    counts = salted.groupBy("length", "salt").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    counts = scratch.save_measured(counts.withColumn("earlier", rank_offset))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(counts.frame.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    rank_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", xxhash64(to_json("row"))
    )
    ranked = size_aware_join(
        salted, counts, ["length", "salt"], "inner", nulls_match=False
    ).withColumn("rank", col("earlier") + row_number().over(rank_window) - 1)
    return ranked.select("row", _assign_slot(histogram, capacity).alias("slot")).select(
        "row.*", "slot.*"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and chunk start ``offsets``."""
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", "length", col("parts.offset").alias("offsets"), ids.alias("ids")
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a length histogram, yielding each packing pattern (a sequence's chunk lengths) and its repeat count.

    Each sequence is filled greedily with the longest chunks that fit. If it has multiple chunks, the shortest is then
    swapped for the two unpacked chunks that best fill the resulting gap, repeating while this reduces unused capacity.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        selected_lengths, surplus_counts = _fill_sequence(
            remaining_counts.copy(), capacity
        )
        pattern = Counter(selected_lengths)
        repeats = 1 + int(
            min(surplus_counts[length] // count for length, count in pattern.items())
        )
        np.subtract.at(remaining_counts, selected_lengths, repeats)
        yield pattern, repeats


def _fill_sequence(
    remaining_counts: np.ndarray, capacity: int
) -> tuple[list[int], np.ndarray]:
    """Return the next sequence's chunk lengths and, per length, the number of chunks never used while filling it.

    Subsequent sequences repeat the same pattern until this surplus runs out.
    """
    free_space, selected_lengths = capacity, []
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        length = int(candidate_lengths[-1])
        count = int(min(remaining_counts[length], free_space // length))
        selected_lengths += [length] * count
        remaining_counts[length] -= count
        free_space -= length * count
    surplus_counts = remaining_counts.copy()
    while (
        free_space
        and len(selected_lengths) > 1
        and sum(
            pair := _find_best_pair(remaining_counts, free_space + selected_lengths[-1])
        )
        > selected_lengths[-1]
    ):
        free_space += selected_lengths[-1] - sum(pair)
        np.subtract.at(remaining_counts, pair, 1)
        surplus_counts = np.minimum(surplus_counts, remaining_counts)
        remaining_counts[selected_lengths.pop()] += 1
        selected_lengths = sorted(selected_lengths + pair, reverse=True)
    return selected_lengths, surplus_counts


def _find_best_pair(remaining_counts: np.ndarray, gap: int) -> list[int]:
    """Return the two chunk lengths with the largest sum within ``gap`` (most balanced on ties), or ``[]`` if no pair fits."""
    lengths = np.flatnonzero(remaining_counts[:gap])
    shorter = lengths[2 * lengths <= gap][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    sums = (shorter + longer) * ((shorter < longer) | (remaining_counts[shorter] > 1))
    return (
        [int(shorter[sums.argmax()]), int(longer[sums.argmax()])] if sums.any() else []
    )


def _assign_slot(histogram: Mapping[int, int], capacity: int) -> Column:
    """Map the ``length`` and ``rank`` columns to a sequence id and offset.

    Slots are run-length encoded by chunk length and packing pattern, so the lookup table does not grow with the corpus.
    """
    runs, num_sequences = [], 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            runs.append((length, num_sequences, offset, count, count * repeats))
            offset += length * count
        num_sequences += repeats
    chunk_length, first_sequence, first_offset, slots_per_sequence, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_slot = lengths_to_offsets(slot_counts)

    def look_up_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot = (
            first_slot[np.searchsorted(chunk_length, length.to_numpy())]
            + rank.to_numpy()
        )
        run = np.searchsorted(first_slot, slot, side="right") - 1
        sequence_idx, position = np.divmod(
            slot - first_slot[run], slots_per_sequence[run]
        )
        return to_struct_array(
            sequence_id=first_sequence[run] + sequence_idx,
            offset=first_offset[run] + position * chunk_length[run],
        )

    register_package_by_value()
    return arrow_udf(look_up_slot, "sequence_id long, offset long")("length", "rank")


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.Array:
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    list_offsets = lengths_to_offsets(chunk_counts)
    chunk_idx = np.arange(list_offsets[-1]) - np.repeat(list_offsets[:-1], chunk_counts)
    end = (
        np.repeat(token_counts - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_idx * capacity
    )
    length = np.minimum(end, capacity)
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    chunk_bytes = to_binary_array(terminated_ids, lengths_to_offsets(length)).cast(
        pa.binary()
    )
    chunks = to_struct_array(
        piece=chunk_idx.astype(np.int32),
        start=end - length,
        length=length,
        ids=chunk_bytes,
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), chunks)
