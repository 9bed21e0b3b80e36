"""Find, format and mask text spans using only Spark built-in functions.

A span is a struct of ``start``, ``end``, ``kind`` and ``score``. Offsets are zero-based code point positions, and
``end`` is exclusive. No operation is quadratic in the text length or the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40
# UTF-32 is fixed-width, which allows random access to code points. The byte order mark (BOM) specifies big-endian.
WIDE = "UTF-32"
WIDE_BYTES = 4
WIDE_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(F.array(value), lambda computed: body(computed))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus up to ``CONTEXT_CHARS`` of context ``before`` and ``after`` it,
    truncated at adjacent matches. Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis-Steele) in passes with strides 1, 2, 4 and so on."""

    def run_scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            apply_pass,
        )

    def apply_pass(array: Column, stride: Column) -> Column:
        return transform(
            array,
            lambda x, i: when(i < stride, x).otherwise(combine(array[i - stride], x)),
        )

    return let(values, run_scan)


def span(match: Column, kind: str, score: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(
        start, end, lit(kind).alias("kind"), score.cast("double").alias("score")
    )


def concat_and_sort_spans(span_lists: Sequence[Column]) -> Column:
    """Concatenate span lists and sort by start offset, breaking ties by input order."""
    keyed_spans = transform(
        concat(*span_lists), lambda s, i: struct(s["start"], i, s.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans into one mask. Spans must be sorted by start."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, utf32: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32, WIDE_BYTES * start + 1, WIDE_BYTES * (end - start)
            )
            return decode(concat(lit(WIDE_MARK), segment), WIDE)

        def render_gap_and_mask(current_span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(lit("["), upper(current_span["kind"]), lit("]"))
            return when(
                current_span["start"] >= previous_end,
                concat(slice_text(previous_end, current_span["start"]), mask),
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_mask), ""), suffix
        )

    def apply_masks(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(
            transform(sorted_spans, lambda s: s["end"]), greatest
        )
        masked_text = let(
            running_max_ends,
            lambda max_ends: let(
                encode(text, WIDE),
                lambda utf32: build_masked_text(sorted_spans, max_ends, utf32),
            ),
        )
        return when(size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)
