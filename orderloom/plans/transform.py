"""From the raw layer to the warehouse: stack all raw tables, apply the lookups, load the fact table.

It is one plan, scan to write, so there is no staging table. With lookups that fit a broadcast it has no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from orderloom.functions.names import catalog_name_expr
from orderloom.functions.sql import is_in, literal
from orderloom.functions.values import nan_to_null
from orderloom.operators.csv_rows import declared_columns
from orderloom.operators.lookups import STANDARD_LOOKUPS, Lookup, enrich
from orderloom.operators.stacking import union_tables
from orderloom.outcome import (
    ERROR,
    JOB_ERRORS,
    SUCCESS,
    Outcome,
    summarize_error,
    job,
    log,
)
from orderloom.plans.ingest import ingest_lookups
from orderloom.plans.loads import WRITE_TRUNCATE, MonthlyLayout, write_rows
from orderloom.session import run_concurrently
from orderloom.sources.schemas import ORDERS
from orderloom.sources.sizes import SizedFrame, measure_full_scan
from orderloom.warehouse.datasets import DW, RAW, Warehouse
from orderloom.warehouse.file_tables import ACTIVE_LOAD_FILTER, FileTables
from orderloom.warehouse.tables import STAGING_PREFIX, create_empty_df

FACT_TABLE = "sales"
PREVIEW_ROWS = 10


@dataclass(frozen=True, kw_only=True)
class TransformOutcome(Outcome):
    """Transform result. ``preview`` holds the first rows of the union, before the lookup joins."""

    preview: list[Row] = field(default_factory=list)


@job("The transform", TransformOutcome)
def transform(
    warehouse: Warehouse,
    table: str = FACT_TABLE,
    *,
    raw: str = RAW,
    dw: str = DW,
    write_mode: str = WRITE_TRUNCATE,
    lookups: Sequence[Lookup] = STANDARD_LOOKUPS,
    layout: MonthlyLayout | None = None,
    columns: Sequence[str] = (),
) -> TransformOutcome:
    """Load the fact table from all raw tables except ``temp_*``. Orders are neither filtered nor deduplicated.

    Empty or unreadable tables are skipped with a warning, and unreadable lookups are treated as empty. The job fails if
    no rows remain. The fact table has the catalog tables' columns. File tables populate those columns plus the standard
    order columns; their remaining values go into ``other_cells``, so a file cannot add columns to the schema.

    Args:
        dw: Dataset containing the lookups and the fact table.
        columns: Additional fact table columns, added as null strings if no raw table has them.
    """
    (table_names, sources, source_warnings), (lookup_frames, missing_lookups) = (
        run_concurrently(
            warehouse.spark,
            lambda: _catalog_sources(warehouse, raw),
            lambda: read_lookups(warehouse, dw, lookups),
        )
    )
    join_keys = [lookup.order_key for lookup in lookups]
    known_columns = declared_columns(
        ORDERS.names, columns, join_keys, *(df.columns for df in sources.values())
    )
    file_dfs = _file_sources(
        warehouse.file_tables(raw), known_columns, join_keys, table_names
    )

    def load_facts(excluded: Mapping[str, str]) -> TransformOutcome:
        warnings = [*source_warnings, *excluded.values(), *missing_lookups.values()]
        source_dfs = [
            df for name, df in sources.items() if name not in excluded
        ] + file_dfs
        if not source_dfs:
            return TransformOutcome(
                status=ERROR, message=f"Dataset {raw} has no rows.", warnings=warnings
            )
        combined_df = _union_sources(source_dfs, columns)
        preview = combined_df.take(PREVIEW_ROWS)
        log.info("The first merged rows:\n%s", "\n".join(map(str, preview)))
        facts, skipped_lookups = enrich(combined_df, lookup_frames)
        outcome = write_rows(warehouse, facts, table, dw, write_mode, layout)
        warnings += [
            warning
            for lookup, warning in skipped_lookups.items()
            if lookup not in missing_lookups
        ]
        return TransformOutcome(
            status=SUCCESS,
            message=outcome.message,
            rows=outcome.rows,
            warnings=warnings,
            preview=preview,
        )

    try:
        return load_facts(excluded={})
    except JOB_ERRORS as error:
        # Detecting a corrupt table requires a full scan, so only check after the load has failed.
        if isinstance(error, ValueError) or not (
            corrupt_tables := _check_unreadable_sources(warehouse.spark, sources)
        ):
            raise
    return load_facts(excluded=corrupt_tables)


@job("The refresh", TransformOutcome)
def refresh_lookups(
    warehouse: Warehouse,
    landing: DataFrame | str,
    table: str = FACT_TABLE,
    *,
    lookups: Sequence[Lookup] = STANDARD_LOOKUPS,
    layout: MonthlyLayout | None = None,
    columns: Sequence[str] = (),
) -> TransformOutcome:
    """Ingest new versions of the lookups and rebuild the fact table from the raw orders.

    Lookups without a new version are left unchanged. The fact table is fully rebuilt rather than updated in place,
    because a changed lookup can also change the join fan-out of an order.
    """
    ingest_outcome = ingest_lookups(
        warehouse, landing, lookups=lookups
    ).raise_on_failure()
    names = [lookup.table for lookup in lookups]
    loads_df = ingest_outcome.audit.filter(
        f"{ACTIVE_LOAD_FILTER} AND {is_in('target_table', names)}"
    ).select("target_table")
    refreshed_tables = {row.target_table for row in loads_df.collect()}
    warnings = [
        f"There is no new edition of {name}."
        for name in names
        if name not in refreshed_tables
    ]
    if ingest_outcome.status == ERROR:
        warnings.append(f"Some lookup files failed: see {DW}_files.audit.")
    outcome = transform(
        warehouse, table, lookups=lookups, layout=layout, columns=columns
    )
    return replace(outcome, warnings=warnings + outcome.warnings)


def read_lookups(
    warehouse: Warehouse, dataset: str, lookups: Sequence[Lookup]
) -> tuple[dict[Lookup, SizedFrame], dict[Lookup, str]]:
    """Return the lookups with their sizes, plus warnings for missing or unreadable ones, which are treated as empty.

    Lookups loaded from files keep their keys and labels as the original strings, so ``007`` does not become 7.
    """

    def try_read(lookup: Lookup) -> SizedFrame | str:
        try:
            return measure_full_scan(
                warehouse.read(f"{dataset}.{lookup.table}", as_text=lookup.text_columns)
            )
        except JOB_ERRORS as error:
            return f"Skipped {lookup.table}: {summarize_error(error)}"

    results = dict(
        zip(
            lookups,
            run_concurrently(
                warehouse.spark, *(partial(try_read, lookup) for lookup in lookups)
            ),
        )
    )
    missing = {
        lookup: result for lookup, result in results.items() if isinstance(result, str)
    }
    return (
        results
        | {
            lookup: SizedFrame(create_empty_df(warehouse.spark, lookup.layout), 0, 0)
            for lookup in missing
        },
        missing,
    )


def _catalog_sources(
    warehouse: Warehouse, dataset: str
) -> tuple[list[str], dict[str, DataFrame], list[str]]:
    """Return a dataset's catalog table names, its readable non-empty tables, and a warning for each skipped table."""

    def try_read(name: str) -> DataFrame | str:
        try:
            df = warehouse.table(dataset, name).read()
            return f"Skipped {name}: it is empty." if df.isEmpty() else df
        except JOB_ERRORS as error:
            return f"Skipped {name}: {summarize_error(error)}"

    names = [
        name
        for name in warehouse.database(dataset).table_names()
        if not name.startswith(STAGING_PREFIX)
    ]
    results = dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, *(partial(try_read, name) for name in names)
            ),
        )
    )
    sources = {
        name: result
        for name, result in results.items()
        if isinstance(result, DataFrame)
    }
    return (
        names,
        sources,
        [warning for warning in results.values() if isinstance(warning, str)],
    )


def _file_sources(
    tables: FileTables,
    columns: Sequence[str],
    join_keys: Sequence[str],
    catalog_tables: Sequence[str],
) -> list[DataFrame]:
    """Return any file tables as a single source. Those already in the catalog are excluded to avoid double counting."""
    in_catalog = is_in(catalog_name_expr("target_table"), catalog_tables)
    is_staging = f"startswith(target_table, {literal(STAGING_PREFIX)})"
    combined_df = tables.read_stacked(
        columns, as_text=join_keys, wanted=f"NOT {in_catalog} AND NOT {is_staging}"
    )
    return [] if combined_df is None else [combined_df]


def _check_unreadable_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Return a warning for each table that fails a full scan."""

    def check_source(name: str) -> str | None:
        try:
            measure_full_scan(sources[name])
        except JOB_ERRORS as error:
            return f"Skipped {name}: {summarize_error(error)}"
        return None

    warnings = run_concurrently(
        spark, *(partial(check_source, name) for name in sources)
    )
    return {name: warning for name, warning in zip(sources, warnings) if warning}


def _union_sources(
    dfs: Sequence[DataFrame], required_columns: Sequence[str]
) -> DataFrame:
    if missing := [
        name
        for name in dict.fromkeys(required_columns)
        if all(name not in df.columns for df in dfs)
    ]:
        dfs = [*dfs, dfs[0].limit(0).select(*(lit("").alias(name) for name in missing))]
    return nan_to_null(union_tables(dfs))
