"""Data quality checks for nulls, duplicates and value ranges. NaN counts as null; strings such as ``N/A`` do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, spark_partition_id

from orderloom.functions.dates import truncate_to_month
from orderloom.functions.sql import exprs, literal, quote
from orderloom.functions.values import (
    any_missing,
    row_fingerprint,
    nan_to_null,
    nan_to_null_expr,
)
from orderloom.operators.series import valid_dated_amounts
from orderloom.operators.stacking import (
    merged_types,
    union_tables_with_source,
    union_all,
)
from orderloom.session import task_count

# An HLL sketch with 2**14 buckets takes at most 16 KiB and has a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding ``_copies`` and ``_has_null``. Duplicates are partially aggregated before the shuffle."""
    counts_df = (
        nan_to_null(df)
        .groupBy(*map(quote, df.columns))
        .agg(F.expr("count(*) AS _copies"))
    )
    return counts_df.selectExpr("*", f"{any_missing(df.schema)} AS _has_null")


def deduplicate_by_fingerprint(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Like ``deduplicate_with_counts``, but retain only ``keep_columns`` and shuffle fingerprints instead of full rows."""
    metadata_exprs = (
        *row_fingerprint(df.schema),
        f"{any_missing(df.schema)} AS _has_null",
    )
    projected_df = df.selectExpr(*map(quote, keep_columns), *metadata_exprs)
    return projected_df.groupBy(*map(quote, projected_df.columns)).agg(
        F.expr("count(*) AS _copies")
    )


def row_counts() -> list[Column]:
    """Return count aggregates for ``deduplicate_with_counts`` output. ``duplicate_rows`` includes duplicates with nulls."""
    return exprs(
        "coalesce(sum(_copies), 0) AS row_count",
        "coalesce(sum(if(_has_null, _copies, 0)), 0) AS rows_with_nulls",
        "coalesce(sum(_copies), 0) - count(*) AS duplicate_rows",
        "count_if(NOT _has_null) AS clean_rows",
    )


def clean_rows(deduplicated_df: DataFrame) -> DataFrame:
    """Drop rows containing nulls, and the helper columns, from ``deduplicate_with_counts`` output."""
    return deduplicated_df.filter("NOT _has_null").drop("_copies", "_has_null")


def quality_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_counts`` and the first matching verdict: ``has_nulls``, ``has_duplicates``, ``passed``."""
    count_exprs = row_counts()
    table_counts = [
        deduplicate_by_fingerprint(df).agg(lit(name).alias("table_name"), *count_exprs)
        for name, df in tables.items()
    ]
    verdict = "if(rows_with_nulls > 0, 'has_nulls', if(duplicate_rows > 0, 'has_duplicates', 'passed'))"
    return union_all(table_counts).selectExpr("*", f"{verdict} AS verdict")


def profile_merged_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the source type, merged type and null count for each table and each column of the merged schema."""
    target_types = merged_types(tables.values())

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        source_types = dict(df.dtypes)
        column_exprs = {field.name: nan_to_null_expr(field) for field in df.schema}
        entries = (f"""struct(
                {literal(table_name)} AS source_table, {literal(name)} AS column_name,
                string({literal(source_types.get(name))}) AS source_type, {literal(target_type)} AS merged_type,
                count(*) AS row_count, count(*) - count({column_exprs.get(name, "NULL")}) AS null_count
            )""" for name, target_type in target_types.items())
        return df.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
            "inline(entries)"
        )

    return union_all([profile_table(name, df) for name, df in tables.items()])


def column_cardinality(
    tables: Mapping[str, DataFrame], union_name: str = "merged"
) -> DataFrame:
    """Return the non-null count and approximate distinct count per column, for each table and for their union.

    Each table is scanned once and only HLL sketches are shuffled. Sketches are merged in two stages so that no task
    receives one from every input partition. The union's sketches are built by merging the per-table sketches.
    """
    target_types = merged_types(tables.values())

    def build_sketches(table_name: str, df: DataFrame) -> DataFrame:
        column_exprs = {}
        for field in df.schema:
            expr, same_type = (
                nan_to_null_expr(field),
                field.dataType.simpleString() == target_types[field.name],
            )
            column_exprs[table_name, field.name] = expr
            column_exprs[union_name, field.name] = (
                expr if same_type else f"CAST({expr} AS {target_types[field.name]})"
            )
        hash_cols = {
            expr: f"hash_{index}" for index, expr in enumerate(column_exprs.values())
        }
        hashed_df = df.selectExpr(
            *(
                f"nvl2({expr}, xxhash64({expr}), NULL) AS {hash_cols[expr]}"
                for expr in hash_cols
            )
        )
        entries = (
            f"""struct({literal(source_table)} AS source_table, {literal(name)} AS column_name,
                count({hash_cols[expr]}) AS value_count, hll_sketch_agg({hash_cols[expr]}, {SKETCH_BITS}) AS sketch)"""
            for (source_table, name), expr in column_exprs.items()
        )
        sketch_agg = F.expr(f"array({', '.join(entries)}) AS entries")
        partial_sketches = hashed_df.groupBy(
            spark_partition_id() % task_count(df.sparkSession)
        ).agg(sketch_agg)
        # An empty table produces no groups, so add a global aggregate to ensure its columns are still reported.
        return (
            partial_sketches.select("entries")
            .union(hashed_df.limit(0).agg(sketch_agg))
            .select(inline("entries"))
        )

    aggs = exprs(
        "sum(value_count) AS value_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
    )
    sketches = union_all([build_sketches(name, df) for name, df in tables.items()])
    return sketches.groupBy("source_table", "column_name").agg(*aggs)


def quantile_estimates(value_expr: str, **quantiles: float) -> list[str]:
    """Return a named aggregate expression for each quantile, all sharing one ``percentile_approx`` summary."""
    summary = f"percentile_approx({value_expr}, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    return [f"{summary}[{index}] AS {name}" for index, name in enumerate(quantiles)]


def monthly_amount_quantiles(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, min, max and approximate median, p90 and p99 of order amounts per key and month."""
    exact_aggs = [
        "count(*) AS n",
        "min(amount) AS min_amount",
        "max(amount) AS max_amount",
    ]
    by_month = valid_dated_amounts(orders, keys).groupBy(
        *keys, F.expr(f"{truncate_to_month('ds')} AS order_month")
    )
    return by_month.agg(
        *exprs(*exact_aggs, *quantile_estimates("amount", p50=0.5, p90=0.9, p99=0.99))
    )


def id_collisions(
    sources: Mapping[str, DataFrame], id_column: str = "order_id"
) -> DataFrame:
    """Find duplicate IDs, with their row count per source, number of distinct ``versions`` and collision ``kind``.

    The kind is the first match of ``across_sources``, ``reused`` (differing rows in one source) and ``repeated``.
    """
    union_df = union_tables_with_source(sources, "_source").filter(
        f"{quote(id_column)} IS NOT NULL"
    )
    count_exprs = {
        quote(f"{name}_rows"): f"sum(if(_source = {literal(name)}, _copies, 0))"
        for name in sources
    }
    source_count = " + ".join(f"int({name} > 0)" for name in count_exprs)
    return (
        deduplicate_by_fingerprint(union_df, "_source", id_column)
        .groupBy(id_column)
        .agg(
            *exprs(
                *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
                "count(*) AS versions",
            )
        )
        .filter(f"{' + '.join(count_exprs)} > 1")
        .selectExpr(
            "*",
            f"if({source_count} > 1, 'across_sources', if(versions > 1, 'reused', 'repeated')) AS kind",
        )
    )
