"""Parse formatted conversations to verify that turns are preserved and loss spans cover the right text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.batches import rows_to_batches, iter_rows
from orderloom.llm.chat_templates import parse_marked_turns, unescape
from orderloom.session import register_package_by_value, task_count

AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewritten": pa.bool_(),
    }
)


class _ParsedSample(NamedTuple):
    """The text and counts extracted from one formatted sample."""

    n_turns: int
    spoken: str
    trained: str
    formatted_chars: int
    rewritten: bool


# ``audit`` is set if the sample is a whole conversation; otherwise ``reading`` holds the parsed sample.
_PARSED_SAMPLE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", "section", "sample"], pa.int64()),
        "audit": pa.struct(list(AUDIT_SCHEMA)[1:]),
        "reading": pa.struct(
            zip(
                _ParsedSample._fields,
                [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()],
            )
        ),
        "size": pa.int64(),
    }
)


def audit_conversations(samples_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation, computed only from its formatted samples.

    The samples must come from ``format_conversations`` with the ``marked_turns`` template. ``turns_sha256`` hashes the
    role and text of every turn, each followed by a newline. ``loss_chars`` and ``loss_sha256`` are the length and hash
    of the concatenated, unescaped loss span text. Single-sample conversations are hashed before the shuffle. For the
    rest, all samples must stream in order through one task, which holds only a few in memory at a time.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows_to_batches(
            starmap(_parse_sample, iter_rows(batches)),
            _PARSED_SAMPLE_SCHEMA,
            lambda row: row[-1],
        )

    def finalize_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter(0, 1))
        audits = (
            (
                conv_id,
                *(
                    audit.values()
                    if audit
                    else _compute_audit_fields(_ParsedSample(**row[2]) for row in rows)
                ),
            )
            for (conv_id, audit), rows in conversations
        )
        yield from rows_to_batches(audits, AUDIT_SCHEMA)

    register_package_by_value()
    projected_df = samples_df.select(
        "conv_id", "section", "sample", "text", "loss_spans", "rewritten", "is_whole"
    )
    partitioned_df = projected_df.mapInArrow(
        parse_batches, from_arrow_schema(_PARSED_SAMPLE_SCHEMA)
    ).repartition(task_count(samples_df.sparkSession), "conv_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "sample"
    )
    return sorted_df.select("conv_id", "audit", "reading").mapInArrow(
        finalize_audits, from_arrow_schema(AUDIT_SCHEMA)
    )


def _parse_sample(
    conv_id: int,
    section: int,
    sample: int,
    text: str,
    loss_spans: list[dict],
    rewritten: bool,
    is_whole: bool,
) -> tuple:
    turns = parse_marked_turns(text)
    parsed = _ParsedSample(
        n_turns=len(turns),
        spoken="".join(f"{turn.role}\n{turn.text}\n" for turn in turns),
        trained="".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        ),
        formatted_chars=len(text),
        rewritten=rewritten,
    )
    return (
        conv_id,
        section,
        sample,
        *((_compute_audit_fields([parsed]), None) if is_whole else (None, parsed)),
        len(text),
    )


def _compute_audit_fields(parsed_samples: Iterable[_ParsedSample]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewritten = False
    for parsed in parsed_samples:
        turns_hash.update(parsed.spoken.encode())
        loss_hash.update(parsed.trained.encode())
        n_turns += parsed.n_turns
        loss_chars += len(parsed.trained)
        formatted_chars += parsed.formatted_chars
        rewritten |= parsed.rewritten
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewritten,
    )
