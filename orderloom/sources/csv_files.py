"""Read many CSV files in a single query plan, parsing each with its own header.

Files are read as *chunks*: sequences of complete records small enough for one task. Most files are a single chunk. A
chunk has the columns ``object_name``, ``updated_at``, ``size_bytes``, ``problem`` (null, ``broken`` or a fetch error),
``header`` (the file's header cells), ``records``, ``first_record_no`` and ``is_small``. The header is record 0. A small
file is a single chunk of at most one block, so the task that reads it can validate it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    last,
    lead,
    lit,
    when,
)

from orderloom.functions.csv_text import (
    has_unclosed_quote,
    first_record_with_line_end,
    split_cells,
    split_records,
    strip_byte_order_mark,
)
from orderloom.functions.names import is_csv
from orderloom.sources.landing import NO_CONTENT, fetch_lines
from orderloom.sources.scratch import ScratchDir

BROKEN = "broken"
BLOCK_BYTES = 4 << 20
RECORDS_PER_CHUNK = 500

_OBJECT_COLUMNS = ("object_name", "updated_at", "size_bytes")
_BLOCK_TEXT = f"if(start = 0, {strip_byte_order_mark('content')}, content)"
_HEADER = f"{split_cells('get(records, 0)')} AS header"


def read_chunks(objects: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read all ``*.csv`` objects as chunks. Each object yields at least one chunk, even if it has no records."""
    files = objects.filter(is_csv("object_name"))
    small = files.filter(f"size_bytes <= {block_bytes} OR size_bytes IS NULL")
    large = files.filter(f"size_bytes > {block_bytes}")
    if "content" in files.columns:
        missing_problem_expr = f"'{NO_CONTENT}'"
        chunks = _parse_whole_files(small, missing_problem_expr)
        return (
            chunks
            if large.isEmpty()
            else chunks.unionByName(
                _chunk_and_repartition(_parse_whole_files(large, missing_problem_expr))
            )
        )
    chunks = _parse_whole_files(
        fetch_lines(small.selectExpr("*", "0L AS start", "bigint(NULL) AS end")),
        "fetch_problem",
    )
    return (
        chunks
        if large.isEmpty()
        else chunks.unionByName(_split_large_files(large, block_bytes))
    )


def _parse_whole_files(files: DataFrame, missing_problem_expr: str) -> DataFrame:
    problem_expr = f"CASE WHEN records IS NULL THEN {missing_problem_expr} WHEN {has_unclosed_quote('records')} THEN '{BROKEN}' END"
    return (
        files.selectExpr(
            "*", f"{split_records(strip_byte_order_mark('content'))} AS records"
        )
        .selectExpr("*", f"{problem_expr} AS problem")
        .selectExpr(
            *_OBJECT_COLUMNS, "problem", "if(problem IS NULL, records, NULL) AS records"
        )
        .selectExpr("*", _HEADER, "0L AS first_record_no", "true AS is_small")
    )


def _chunk_and_repartition(files: DataFrame) -> DataFrame:
    """Split large, fully loaded files into chunks across tasks. The reading task only finds record boundaries."""
    offsets_expr = (
        f"sequence(0, greatest(array_size(records), 1) - 1, {RECORDS_PER_CHUNK})"
    )
    chunk_expr = f"struct(slice(records, start + 1, {RECORDS_PER_CHUNK}) AS records, bigint(start) AS first_record_no)"
    chunks = files.selectExpr(
        *_OBJECT_COLUMNS,
        "problem",
        "header",
        f"inline(transform({offsets_expr}, start -> {chunk_expr}))",
    )
    return chunks.repartition("object_name", "first_record_no").withColumn(
        "is_small", lit(False)
    )


def _split_large_files(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files at record boundaries without any task reading a whole file.

    A quoted cell can contain line breaks, so a block's first record boundary cannot be found from that block alone.
    The first pass summarizes each block for both initial quote states, and window functions over these small summaries
    resolve the actual state. The second pass then reads byte ranges aligned to record boundaries.
    """
    offsets = files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {block_bytes})) AS start"
    )
    blocks = fetch_lines(offsets.selectExpr("*", f"start + {block_bytes} AS end"))
    ranges = _record_ranges(
        _resolve_quote_state(
            ScratchDir(files.sparkSession).save(_describe_blocks(blocks))
        )
    )

    records_expr = f"""if(content IS NULL AND problem IS NULL,
        raise_error(path || ' changed or vanished while it was read.'), {split_records(_BLOCK_TEXT)})"""
    first_chunks = fetch_lines(ranges.filter("first_record_no = 0"))
    headers = first_chunks.selectExpr("path", f"{records_expr} AS records").selectExpr(
        "path", _HEADER
    )
    fetched = fetch_lines(ranges.join(headers.hint("merge"), "path"))
    return fetched.selectExpr(
        *_OBJECT_COLUMNS,
        "problem",
        f"{records_expr} AS records",
        "header",
        "first_record_no",
        "false AS is_small",
    )


def _describe_blocks(blocks: DataFrame) -> DataFrame:
    """Summarize each block for both initial quote states: ``outside`` and ``inside`` a quoted cell."""
    texts = blocks.selectExpr("*", f"{_BLOCK_TEXT} AS text").selectExpr(
        "*", """'"' || text AS reopened"""
    )
    parsed = texts.selectExpr(
        "*",
        f"{split_records('text')} AS if_outside",
        f"{split_records('reopened')} AS if_inside",
    )
    outside_fields = f"{has_unclosed_quote('if_outside')} AS ends_inside, size(if_outside) AS records, 0 AS lead_bytes"
    # Exclude the first record, which is counted in the earlier block where it starts.
    inside_fields = f"""{has_unclosed_quote("if_inside")} AS ends_inside, size(if_inside) - 1 AS records,
        octet_length({first_record_with_line_end("reopened")}) - 1 AS lead_bytes"""
    summary_exprs = (
        f"struct({outside_fields}) AS outside",
        f"struct({inside_fields}) AS inside",
    )
    return parsed.selectExpr(*blocks.drop("content").columns, *summary_exprs)


def _resolve_quote_state(blocks: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and select the matching summary.

    A block either ends in a fixed state regardless of its initial state, preserves the state, or flips it. The state
    after a block is therefore the most recent fixed state, inverted once for each flipping block since.
    """
    block_window = Window.partitionBy("path").orderBy("end")
    if_outside = col("outside.ends_inside")
    if_inside = col("inside.ends_inside")
    odd_flips = col("odd_flips")
    last_fixed_state = last(
        when(if_outside == if_inside, if_outside != odd_flips), ignorenulls=True
    ).over(block_window)
    begins_inside = lag("ends_inside", default=False).over(block_window)
    return (
        blocks.withColumn(
            "odd_flips",
            count_if(if_outside & ~if_inside).over(block_window).bitwiseAND(1) == 1,
        )
        .withColumn("ends_inside", coalesce(last_fixed_state, lit(False)) != odd_flips)
        .withColumn(
            "holds", when(begins_inside, col("inside")).otherwise(col("outside"))
        )
    )


def _record_ranges(blocks: DataFrame) -> DataFrame:
    """Return one byte range per block in which a record starts, or one empty range for a file with no usable records."""
    block_window = Window.partitionBy("path").orderBy("end")
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = col("holds.records")
    with_counts = blocks.withColumns(
        {
            "problem": coalesce(
                F.min("fetch_problem").over(file_window),
                when(last("ends_inside").over(file_window), BROKEN),
            ),
            "file_records": F.sum(record_count).over(file_window),
            "first_record_no": F.sum(record_count).over(block_window) - record_count,
        }
    )
    is_usable = isnull("problem") & (col("file_records") > 0)
    next_start = coalesce(lead("start").over(block_window), "size_bytes")
    return (
        with_counts.filter(
            when(is_usable, record_count > 0).otherwise(col("start") == 0)
        )
        .withColumn("start", col("start") + col("holds.lead_bytes"))
        .select(
            *_OBJECT_COLUMNS,
            "path",
            "problem",
            "start",
            when(is_usable, next_start).otherwise(0).alias("end"),
            when(is_usable, col("first_record_no"))
            .otherwise(0)
            .alias("first_record_no"),
        )
    )
