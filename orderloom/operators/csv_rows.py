"""Parse CSV file chunks into records and clean them. Validation and deduplication are scoped to each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.functions.cells import NULL_MARKERS, parse, header_index, nullify_markers
from orderloom.functions.csv_text import (
    cell_count,
    contains_any_cell,
    normalize_quoting,
    split_cells,
)
from orderloom.functions.names import disambiguate_column_names
from orderloom.functions.sql import exprs, is_in, quote, string_array_literal
from orderloom.operators.joins import size_aware_join
from orderloom.sources.schemas import BATCH_COLUMN, ORDERS
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame

OTHER_CELLS = "other_cells"

# SQL for a record's cell count minus the header width, and for its cells padded with nulls to the header width.
EXTRA_CELLS = f"({cell_count('record')} - width)"
PADDED_CELLS = f"concat(cells, array_repeat(string(NULL), -{EXTRA_CELLS}))"


def parse_records(chunks_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``record``, with its ``object_name``, ``record_no``, ``cells`` and header ``width``.

    Record 0 is the header. It exists for every file, but has no cells if the file is empty or unreadable.
    """
    return _with_cells(_explode_records(chunks_df, *keep_cols))


def classify_records(
    records_df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Add each record's ``kind``: ``header``, ``overlong``, ``has_null`` or ``complete``."""
    kind_expr = f"""CASE WHEN record_no = 0 THEN 'header'
        WHEN {EXTRA_CELLS} > 0 THEN 'overlong'
        WHEN {EXTRA_CELLS} < 0 OR {contains_any_cell("record", null_markers)} THEN 'has_null'
        ELSE 'complete' END"""
    return records_df.selectExpr("*", f"{kind_expr} AS kind")


def deduplicate_records(
    chunks_df: DataFrame, *keep_cols: str, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return each file's distinct records with their ``kind``, occurrence count (``copies``) and first ``record_no``.

    Only records from large files are shuffled, and they are partially aggregated before the shuffle.
    """
    small_files_df = _deduplicate_without_shuffle(
        chunks_df.filter("is_small"), *keep_cols
    )
    large_files_df = _deduplicate_with_shuffle(
        chunks_df.filter("NOT is_small"), *keep_cols
    )
    return classify_records(
        _with_cells(small_files_df.unionByName(large_files_df)), null_markers
    )


def materialize_records(deduped_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize ``deduplicate_records`` output for reuse. Recomputing ``cells`` is cheaper than storing it."""
    return _with_cells(scratch.save(deduped_df.drop("cells")))


def filter_valid_rows(deduped_df: DataFrame) -> DataFrame:
    """Filter ``deduplicate_records`` output to the data rows that match the header width and contain no nulls."""
    return deduped_df.filter("kind = 'complete'")


def file_headers(deduped_df: DataFrame) -> DataFrame:
    """Return each file's ``object_name`` and header ``names`` from ``deduplicate_records`` output."""
    return deduped_df.filter("kind = 'header'").selectExpr(
        "object_name", "cells AS names"
    )


def cleaning_counts(
    deduped_df: DataFrame, *keep_cols: str, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Count the kept and dropped records per file from ``deduplicate_records`` output.

    ``duplicates_found`` is counted before cleaning, treating all null markers as equal. It can exceed
    ``duplicates_dropped``, because rows with nulls are dropped first.
    """
    normalized_cells = (
        f"transform({PADDED_CELLS}, cell -> {nullify_markers('cell', null_markers)})"
    )
    null_row_count = "sum(if(kind = 'has_null', copies, 0))"
    duplicate_count = "sum(if(kind = 'complete', copies - 1, 0))"
    agg_exprs = exprs(
        "sum(copies) - 1 AS data_records",
        "sum(if(kind = 'overlong', copies, 0)) AS overlong_dropped",
        f"{duplicate_count} + {null_row_count} - count(DISTINCT if(kind = 'has_null', {normalized_cells}, NULL)) AS duplicates_found",
        f"{null_row_count} AS null_rows_dropped",
        f"{duplicate_count} AS duplicates_dropped",
        "count_if(kind = 'complete') AS rows_kept",
    )
    return deduped_df.groupBy("object_name", *keep_cols).agg(*agg_exprs)


def malformed_records(chunks_df: DataFrame) -> DataFrame:
    """Return the records whose cell count differs from the header width, plus one row per unreadable file."""
    malformed_df = parse_records(chunks_df, "problem").filter(
        f"problem IS NOT NULL OR {EXTRA_CELLS} != 0"
    )
    problem_expr = "coalesce(problem, if(size(cells) > width, 'overlong', 'short'))"
    return malformed_df.selectExpr(
        "object_name",
        "record_no",
        f"{problem_expr} AS problem",
        "width AS expected_cells",
        "cells",
    )


def typed_rows(
    chunks_df: DataFrame,
    schema: StructType,
    *keep_cols: str,
    with_repeats: bool = False,
) -> DataFrame:
    """Parse the cleaned rows of all files into ``schema``, along with ``object_name``, ``record_no`` and ``keep_cols``.

    Columns are matched by header name. Missing columns and cells that cannot be parsed as their type become null.
    """
    indexed_df = chunks_df.selectExpr(
        "*", _header_positions_expr("header", schema.names)
    )
    passthrough_cols = ("positions", *keep_cols)
    records_df = (
        classify_records(parse_records(indexed_df, *passthrough_cols))
        if with_repeats
        else deduplicate_records(indexed_df, *passthrough_cols)
    )
    column_exprs = (
        f"{parse(named_cell_expr(index), field.dataType.simpleString())} AS {quote(field.name)}"
        for index, field in enumerate(schema)
    )
    return filter_valid_rows(records_df).selectExpr(
        "object_name", "record_no", *keep_cols, *column_exprs
    )


def declared_columns(
    *name_lists: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Return the column names allowed when combining files: the given names, then the standard order columns.

    File headers are ignored, so a file cannot widen the schema or displace a column. Reserved names, empty names and
    case-insensitive duplicates of earlier names are excluded.
    """
    names = []
    for name in (
        name for name_list in (*name_lists, ORDERS.names) for name in name_list
    ):
        if disambiguate_column_names([name], [*names, *reserved, OTHER_CELLS]) == [
            name
        ]:
            names.append(name)
    return names


def other_cells_expr(names: str, cells: str, declared_cols: Sequence[str]) -> str:
    """Build SQL for the ``name`` and ``value`` of every cell except the first occurrence of each declared column."""
    is_declared = (
        f"{is_in('name', declared_cols)} AND place = {header_index(names, 'name')}"
    )
    other_cells = f"transform({names}, (name, place) -> if({is_declared}, NULL, struct(name, {cells}[place] AS value)))"
    has_other_cells = f"size(array_intersect({names}, {string_array_literal(declared_cols)})) < size({names})"
    return f"CAST(if({has_other_cells}, array_compact({other_cells}), array()) AS array<struct<name string, value string>>)"


def text_rows(
    rows_df: DataFrame, headers: SizedFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join rows to ``file_headers`` and select ``object_name``, the ``declared_columns`` in use and ``other_cells``."""
    declared_cols = declared_columns(columns, reserved=["object_name", BATCH_COLUMN])
    present_names = (
        headers.frame.selectExpr(
            f"explode(array_intersect(names, {string_array_literal(declared_cols)}))"
        )
        .distinct()
        .collect()
    )
    names = [name for name in declared_cols if (name,) in present_names]
    indexed_headers = headers.narrowed(
        headers.frame.selectExpr("*", _header_positions_expr("names", names)),
        4 * len(names),
    )
    joined_df = size_aware_join(
        rows_df, indexed_headers, ["object_name"], "inner", nulls_match=False
    )
    column_exprs = (
        f"{named_cell_expr(index)} AS {quote(name)}" for index, name in enumerate(names)
    )
    return joined_df.selectExpr(
        "object_name",
        *column_exprs,
        f"{other_cells_expr('names', 'cells', names)} AS {OTHER_CELLS}",
    )


def named_cell_expr(index: int) -> str:
    """Build SQL for the value of the requested column at ``index``, or null if the row's file lacks that column."""
    return f"get(cells, positions[{index}])"


def _header_positions_expr(header: str, column_names: Sequence[str]) -> str:
    return f"transform({string_array_literal(column_names)}, name -> {header_index(header, 'name')}) AS positions"


def _explode_records(chunks_df: DataFrame, *keep_cols: str) -> DataFrame:
    with_width_df = chunks_df.selectExpr(
        "object_name",
        *keep_cols,
        "array_size(header) AS width",
        "first_record_no",
        "records",
    )
    exploded_df = with_width_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (first_record_no, place)",
        "first_record_no + coalesce(place, 0) AS record_no",
    )


def _deduplicate_without_shuffle(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Sort each file's record array, header first, and collapse each run of equal records into one row."""
    file_cols = ("object_name", *keep_cols, "width")
    sort_key = f"struct(place > 0 AS is_data, {normalize_quoting('text')} AS record, bigint(place) AS record_no)"
    run_start = "if(place < 2 OR each.record != sorted[place - 1].record, place, NULL)"
    run_struct = """struct(sorted[start].record AS record, sorted[start].record_no AS record_no,
        bigint(coalesce(get(starts, number + 1), size(sorted)) - start) AS copies)"""
    return (
        files_df.selectExpr("*", "array_size(header) AS width")
        .selectExpr(
            *file_cols,
            f"sort_array(transform(records, (text, place) -> {sort_key})) AS sorted",
        )
        .selectExpr(
            "*",
            f"array_compact(transform(sorted, (each, place) -> {run_start})) AS starts",
        )
        .selectExpr(
            *file_cols,
            f"inline_outer(transform(starts, (start, number) -> {run_struct}))",
        )
        .selectExpr(
            *file_cols,
            "record",
            "coalesce(record_no, 0) AS record_no",
            "coalesce(copies, 1) AS copies",
        )
    )


def _deduplicate_with_shuffle(chunks_df: DataFrame, *keep_cols: str) -> DataFrame:
    dedup_keys = exprs(
        "record_no > 0 AS is_data", f"{normalize_quoting('record')} AS record"
    )
    grouped = _explode_records(chunks_df, *keep_cols).groupBy(
        "object_name", *keep_cols, "width", *dedup_keys
    )
    return grouped.agg(
        *exprs("min(record_no) AS record_no", "count(*) AS copies")
    ).drop("is_data")


def _with_cells(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr("*", f"{split_cells('record')} AS cells")
