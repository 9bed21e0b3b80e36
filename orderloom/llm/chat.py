"""Format conversations into training samples with loss spans, using any chat template."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.batches import rows_to_batches, iter_rows, text_or_empty
from orderloom.llm.chat_templates import (
    Span,
    Template,
    Turn,
    marked_turns,
    render_incrementally,
)
from orderloom.operators.joins import size_aware_join
from orderloom.session import register_package_by_value, task_count
from orderloom.sources.scratch import ScratchDir

SPAN_TYPE = pa.struct(
    {name: pa.string() if name == "role" else pa.int32() for name in Span._fields}
)
SAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "sample": pa.int64(),
        "text": pa.string(),
        "spans": pa.list_(SPAN_TYPE),
        "rewritten": pa.bool_(),
        "is_whole": pa.bool_(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: Template = marked_turns,
    *,
    trained_role: str = "assistant",
    section_turns: int = 128,
    section_chars: int = 1 << 20,
) -> DataFrame:
    """Render conversation turns into training samples.

    The input needs ``conv_id``, ``turn`` (both integers), ``role`` and ``text``. Other columns are ignored.

    Each output row has the rendered ``text``, the ``spans`` of its turns, the ``loss_spans`` covering the text of
    ``trained_role``, and a ``rewritten`` flag, set if the template changed this text when rendering the next turn.
    ``section`` (nulls last) and ``sample`` define the order within a ``conv_id``. Most conversations produce a single
    sample, flagged ``is_whole``. Long ones are split at each turn number that is a multiple of ``section_turns``, and
    after ``section_chars`` characters, so they can be spread across tasks. Turns are never truncated or dropped.

    A null role or text is treated as empty. A null ``turn`` sorts last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input produces
    no samples.
    """

    def render_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (*key, is_multi_section), rows in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            chunks = _chunk_turns(
                (Turn(*row[3:]) for row in rows), section_turns, section_chars
            )
            samples = (
                sample
                for chunk in chunks
                for sample in render_incrementally(chunk, template)
            )
            for index, (sample, next_sample) in enumerate(
                pairwise(chain(samples, [None]))
            ):
                yield *key, index, *sample, not (
                    is_multi_section or index or next_sample
                )

    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        floor(col("turn") / section_turns).alias("section"),
        *(make_valid_utf8(text_or_empty(name)).alias(name) for name in Turn._fields),
        "turn",
    )
    partitioned_df = _flag_multi_section_conversations(normalized_df).repartition(
        task_count(turns_df.sparkSession), "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    register_package_by_value()
    rendered_df = sorted_df.select(
        "conv_id", "section", "is_divided", *Turn._fields
    ).mapInArrow(
        lambda batches: rows_to_batches(
            render_samples(batches), SAMPLE_SCHEMA, lambda row: len(row[3])
        ),
        from_arrow_schema(SAMPLE_SCHEMA),
    )
    trained_spans = F.filter("spans", lambda span: span["role"] == trained_role)
    loss_spans = transform(
        trained_spans,
        lambda span: struct(
            span["text_start"].alias("start"), span["text_end"].alias("end")
        ),
    )
    return rendered_df.withColumn("loss_spans", loss_spans)


def _flag_multi_section_conversations(df: DataFrame) -> DataFrame:
    """Flag the turns of the few conversations that span multiple sections. The lookup does not scan ``text``."""
    section_counts_df = (
        df.select("conv_id", "section").distinct().groupBy("conv_id").count()
    )
    multi_section = ScratchDir(df.sparkSession).save_measured(
        section_counts_df.where("count > 1")
    )
    return size_aware_join(df, multi_section, ["conv_id"]).withColumn(
        "is_divided", isnotnull("count")
    )


def _chunk_turns(
    turns: Iterable[Turn], max_turns: int, max_chars: int
) -> Iterator[list[Turn]]:
    chunk, n_chars = [], 0
    for turn in turns:
        if len(chunk) >= max_turns or n_chars >= max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += len(turn.text)
    yield chunk
