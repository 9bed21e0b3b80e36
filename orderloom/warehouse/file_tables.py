"""Logical tables created during ingestion, one per landed file.

There can be millions of these tables, most with a few dozen rows. The overhead of a Spark job, a catalog entry and a
Parquet file per table would far exceed the cost of the data, so they share two catalog tables partitioned by ingestion
batch. ``audit`` records each file's load status and typed ``fields``. ``rows`` stores each row with its
``target_table`` and three arrays in header order: column ``names``, raw ``texts`` and ``typed`` values. This schema is
independent of the file headers. Reading one table uses predicate pushdown on Parquet statistics; reading all tables
takes a single scan. A view can be created on demand to query a table in SQL with its own columns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from orderloom.functions.cells import VALUE_TYPES, header_index
from orderloom.functions.names import (
    catalog_name,
    catalog_name_expr,
    disambiguate_column_names,
)
from orderloom.functions.sql import exprs, is_in, literal, quote, string_array_literal
from orderloom.functions.types import resolve_common_type
from orderloom.operators.csv_rows import OTHER_CELLS, other_cells_expr
from orderloom.operators.joins import size_aware_join
from orderloom.session import run_concurrently
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.sources.sizes import SizedFrame, size_metrics
from orderloom.warehouse.tables import MANAGED, Database, Table

# Matches audit records for files whose rows were stored.
ACTIVE_LOAD_FILTER = "load_status = 'success' AND NOT replaced"
FIELDS_EXPR = "transform(columns, each -> struct(each.column_name AS name, each.inferred_type AS type)) AS fields"
VIEWS_PER_BATCH = 4096
VIEWS_PER_SCRIPT = 32

_STORED_ROW_SCHEMA = f"""target_table string, names array<string>, texts array<string>,
    typed array<struct<{", ".join(f"as_{name} {name}" for name in VALUE_TYPES)}>>, {BATCH_COLUMN} string"""


class FileTables:
    """A dataset's file tables. Names are case-sensitive. Rows are visible only once their batch is in ``audit``."""

    def __init__(self, storage_database: Database, dataset: Database):
        self.audit = Table(storage_database, "audit")
        self.sql_names = Table(storage_database, "sql_names")
        self._rows = Table(storage_database, "rows")
        self._dataset = dataset

    def next_batch(self) -> str:
        """Return the next batch ID. A batch that stopped before writing its audit is overwritten under the same ID."""

        def is_unused(batch_number: int) -> bool:
            return not self.audit.has_batch(f"{batch_number:010d}")

        # Batch IDs are contiguous, so exponential search finds the next one with only a few catalog lookups.
        upper_bound = next(filter(is_unused, (2**power for power in count())))
        return f"{bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused):010d}"

    def listing(self) -> DataFrame:
        """Return the latest ``object_name``, ``rows_loaded``, ``fields`` and batch ID for each ``target_table``."""
        latest_expr = expr(
            f"max(struct({BATCH_COLUMN}, object_name, rows_loaded, fields)) AS latest"
        )
        active_loads_df = self.audit.read().filter(ACTIVE_LOAD_FILTER)
        return (
            active_loads_df.groupBy("target_table")
            .agg(latest_expr)
            .select("target_table", "latest.*")
        )

    def put_rows(self, tables: SizedFrame, rows_df: DataFrame, batch_id: str) -> None:
        """Cast and write the rows of multiple tables in a single job.

        ``tables`` has ``target_table``, ``object_name`` and ``fields``; ``rows_df`` has ``object_name`` and ``cells``.
        """
        file_schemas = tables.select(
            "object_name",
            "target_table",
            *exprs("fields.name AS names", "fields.type AS types"),
        )
        casts_sql = ", ".join(
            f"if(type = '{name}', CAST(cell AS {name}), NULL) AS as_{name}"
            for name in VALUE_TYPES
        )
        typed_expr = f"zip_with(cells, types, (cell, type) -> if(type = 'string', NULL, struct({casts_sql}))) AS typed"
        joined_df = size_aware_join(
            rows_df.select("object_name", "cells"),
            file_schemas,
            ["object_name"],
            "inner",
            nulls_match=False,
        )
        sorted_df = joined_df.drop("object_name").sortWithinPartitions("target_table")
        self._rows.put_batch(
            sorted_df.selectExpr("target_table", "names", "cells AS texts", typed_expr),
            batch_id,
        )

    def read(self, name: str, as_text: Sequence[str] = ()) -> DataFrame | None:
        """Read a table with its own schema, keeping ``as_text`` columns as raw strings. Return None if not found."""
        entry = (
            self.listing().filter(f"target_table = {literal(name)}").first()
            if self.audit.exists()
            else None
        )
        return entry and self.audit.spark.sql(self._query(entry, as_text))

    def read_stacked(
        self, columns: Sequence[str], as_text: Sequence[str] = (), wanted: str = "true"
    ) -> DataFrame | None:
        """Union the tables whose ``target_table`` matches the ``wanted`` predicate. Return None if none match.

        Each requested column found in at least one table is widened to a common type. All other cells are returned
        in ``other_cells`` with their column names.
        """
        if not self.audit.exists():
            return None
        first_matches_expr = f"transform({string_array_literal(columns)}, name -> get(fields, {header_index('fields.name', 'name')}))"
        fields_df = (
            self.listing()
            .filter(wanted)
            .selectExpr(f"inline_outer({first_matches_expr})")
            .distinct()
        )
        fields, rows_df = run_concurrently(
            self.audit.spark, fields_df.collect, lambda: self._current_rows(wanted)
        )
        types_by_column = {
            name: types
            for name in columns
            if (types := [field.type for field in fields if field.name == name])
        }
        column_exprs = (
            _named_column_sql(
                name, "string" if name in as_text else resolve_common_type(types)
            )
            for name, types in types_by_column.items()
        )
        other_cells_sql = (
            f"{other_cells_expr('names', 'texts', columns)} AS {OTHER_CELLS}"
        )
        return rows_df.selectExpr(*column_exprs, other_cells_sql) if fields else None

    def read_texts(self, columns: Sequence[str]) -> DataFrame:
        """Read ``target_table`` and the raw text of the given columns from all tables. Missing columns are null."""
        return self._current_rows("true").selectExpr(
            "target_table", *(_named_column_sql(name, "string") for name in columns)
        )

    def rows_per_file(self) -> DataFrame:
        """Return each table's source ``object_name`` and stored row ``count``."""
        counts_df = self._current_rows("true").groupBy("target_table").count()
        return (
            self.listing()
            .join(counts_df.hint("merge"), "target_table")
            .select("object_name", "count")
        )

    def describe_columns(self) -> DataFrame:
        """Return the column name, type, row count, distinct count and sum for each table and ``position``."""
        cells_df = self._current_rows("true").selectExpr(
            "target_table", "posexplode(arrays_zip(texts, typed)) AS (place, cell)"
        )
        value_exprs = exprs(
            "if(cell.typed IS NULL, cell.texts, NULL)",
            *(f"cell.typed.as_{name}" for name in VALUE_TYPES),
        )
        agg_exprs = exprs(
            "sum(count) AS row_count",
            "count(*) AS distinct_values",
            "coalesce(double(sum(CAST(as_bigint AS decimal(19)) * count)), sum(as_double * count)) AS value_sum",
        )
        stats_df = (
            cells_df.groupBy("target_table", "place", *value_exprs)
            .count()
            .groupBy("target_table", "place")
            .agg(*agg_exprs)
        )
        headers_df = self.listing().selectExpr(
            "target_table", "object_name", "posexplode(fields) AS (place, field)"
        )
        return headers_df.join(
            stats_df.hint("merge"), ["target_table", "place"]
        ).selectExpr(
            "target_table",
            "place + 1 AS position",
            "object_name",
            "field.name AS column_name",
            "field.type AS data_type",
            *stats_df.columns[2:],
        )

    def expose(self, wanted: str) -> None:
        """Create a view in the dataset for each table matching ``wanted``, unless it is already a catalog table.

        ``sql_names`` maps each ``target_table`` registered in the dataset to its ``sql_name``.
        """
        entries_df = (
            self.listing()
            .filter(wanted)
            .selectExpr("*", f"{catalog_name_expr('target_table')} AS sql_name")
        )
        name_mapping_df = entries_df.select("target_table", "sql_name")
        self.sql_names.replace(
            self.sql_names.read_or_empty(name_mapping_df.schema)
            .union(name_mapping_df)
            .distinct()
        )
        self._point_views(
            entries_df.filter(f"NOT {is_in('sql_name', self._dataset.table_names())}")
        )

    def show_in_sql(
        self, active_loads_df: DataFrame, batch_id: str, extra_names: Iterable[str]
    ) -> None:
        """Create or replace views for the batch's tables that are registered in the dataset or in ``extra_names``."""
        names = {*map(catalog_name, extra_names), *self._dataset.table_names()}
        if not names and not self.sql_names.exists():
            return
        name_mapping_df = active_loads_df.selectExpr(
            "target_table", f"{catalog_name_expr('target_table')} AS sql_name"
        )
        if names:
            existing_df = self.sql_names.read_or_empty(name_mapping_df.schema)
            self.sql_names.replace(
                existing_df.union(
                    name_mapping_df.filter(is_in("sql_name", names))
                ).distinct()
            )
        exposed_df = active_loads_df.join(
            self.sql_names.read(), "target_table", "left_semi"
        )
        self._point_views(exposed_df.withColumn(BATCH_COLUMN, lit(batch_id)))

    def blocked_tables(self) -> Mapping[str, str]:
        """Return the dataset's table names that files cannot be loaded into, each mapped to the reason."""
        managed_tables = [
            name
            for name in self._dataset.table_names()
            if Table(self._dataset, name).kind() == MANAGED
        ]
        return {
            name: f"The managed table {name} has its name." for name in managed_tables
        }

    def _point_views(self, entries_df: DataFrame) -> None:
        """Stream entries to the driver and create their views in batched scripts. Only existing tables need a swap."""
        entry_iter = entries_df.select(
            "target_table", "fields", BATCH_COLUMN
        ).toLocalIterator()
        self._dataset.create()
        existing_tables = set(self._dataset.table_names())

        def create_views(chunk: Sequence[Row]) -> None:
            views = {
                catalog_name(entry.target_table): self._query(entry) for entry in chunk
            }
            for name in existing_tables.intersection(views):
                Table(self._dataset, name).replace_by_view(views.pop(name))
            self._dataset.put_views(views)

        while entry_batch := list(islice(entry_iter, VIEWS_PER_BATCH)):
            chunks = (
                entry_batch[start : start + VIEWS_PER_SCRIPT]
                for start in range(0, len(entry_batch), VIEWS_PER_SCRIPT)
            )
            run_concurrently(
                self.audit.spark, *(partial(create_views, chunk) for chunk in chunks)
            )

    def _query(self, entry: Row, as_text: Sequence[str] = ()) -> str:
        """Build the query for one table. Columns are resolved by position, and duplicate names are numbered."""
        aliases = disambiguate_column_names([field.name for field in entry.fields])
        columns = (
            f"{_value_at_sql(index, 'string' if field.name in as_text else field.type)} AS {quote(aliases[index])}"
            for index, field in enumerate(entry.fields)
        )
        predicate = f"{BATCH_COLUMN} = {literal(entry[BATCH_COLUMN])} AND target_table = {literal(entry.target_table)}"
        return (
            f"SELECT {', '.join(columns)} FROM {self._rows.full_name} WHERE {predicate}"
        )

    def _current_rows(self, wanted: str) -> DataFrame:
        """Scan batches containing tables that match ``wanted``, excluding superseded and non-matching tables."""
        join_keys = ["target_table", BATCH_COLUMN]
        selected_expr = f"({wanted}) AND {BATCH_COLUMN} = max({BATCH_COLUMN}) OVER (PARTITION BY target_table) AS chosen"
        entries_df = (
            self.audit.read()
            .filter(ACTIVE_LOAD_FILTER)
            .selectExpr(*join_keys, selected_expr)
        )
        groups = (
            entries_df.groupBy(BATCH_COLUMN, "chosen")
            .agg(*size_metrics(entries_df.schema))
            .collect()
        )
        batch_ids = {group[BATCH_COLUMN] for group in groups if group.chosen}
        batch_filter = is_in(BATCH_COLUMN, batch_ids)
        rows_df = self._rows.read_or_empty(
            StructType.fromDDL(_STORED_ROW_SCHEMA)
        ).filter(batch_filter)
        if excluded_groups := [
            group
            for group in groups
            if not group.chosen and group[BATCH_COLUMN] in batch_ids
        ]:
            entry_count = sum(group.rows for group in excluded_groups)
            size_bytes = sum(group.size_bytes for group in excluded_groups)
            excluded_keys = SizedFrame(
                entries_df.filter(f"{batch_filter} AND NOT chosen").select(*join_keys),
                entry_count,
                size_bytes,
            )
            rows_df = size_aware_join(
                rows_df, excluded_keys, join_keys, "left_anti", nulls_match=False
            )
        return rows_df


def _value_at_sql(index: int | str, type_name: str, widened: bool = False) -> str:
    """Build SQL for the value at ``index`` in a stored row. If ``widened``, bigints can also be read as doubles."""
    if type_name == "string":
        return f"get(texts, {index})"
    value_expr = f"get(typed.as_{type_name}, {index})"
    return (
        f"coalesce({value_expr}, get(typed.as_bigint, {index}))"
        if widened and type_name == "double"
        else value_expr
    )


def _named_column_sql(name: str, type_name: str) -> str:
    return f"{_value_at_sql(header_index('names', literal(name)), type_name, widened=True)} AS {quote(name)}"
