"""Enrich orders from lookup tables, and report unmatched keys and join fan-out.

Keys are compared as exact text, using null-safe equality. Unmatched orders are kept; duplicate lookup keys duplicate
the matching orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType, StructType

from orderloom.functions.names import disambiguate_column_names
from orderloom.functions.sql import exprs, literal, quote, string_array_literal
from orderloom.functions.types import resolve_common_type
from orderloom.functions.values import finite_or_null, nan_to_null
from orderloom.operators.joins import fits_broadcast, size_aware_join
from orderloom.operators.quality import deduplicate_with_counts
from orderloom.operators.series import daily_totals, valid_dated_amounts
from orderloom.operators.stacking import union_tables_with_source, union_all
from orderloom.sources.schemas import COUNTRIES, PRODUCTS
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame


@dataclass(frozen=True)
class Lookup:
    """A lookup table definition: the join key on each side and the expected ``schema``, if known."""

    name: str
    table: str
    order_key: str
    lookup_key: str
    schema: StructType | None = field(default=None, compare=False)

    @property
    def layout(self) -> StructType:
        """The fallback schema used when the table is missing."""
        return self.schema or StructType().add(self.lookup_key, StringType())

    @property
    def text_columns(self) -> list[str]:
        return [
            column.name for column in self.layout if column.dataType == StringType()
        ]


COUNTRY = Lookup(
    "country",
    table="country_lookup",
    order_key="country",
    lookup_key="country_code",
    schema=COUNTRIES,
)
PRODUCT = Lookup(
    "product",
    table="product_catalog",
    order_key="product",
    lookup_key="product",
    schema=PRODUCTS,
)
STANDARD_LOOKUPS = (COUNTRY, PRODUCT)


def enrich(
    orders: DataFrame, lookups: Mapping[Lookup, SizedFrame]
) -> tuple[DataFrame, dict[Lookup, str]]:
    """Join the lookups in order. Return the enriched orders and a warning for each skipped or empty lookup.

    A lookup whose join key is missing on either side adds no columns; an empty lookup adds null columns.
    """
    warnings = {}
    for lookup, lookup_table in lookups.items():
        if lookup.order_key not in orders.columns:
            warnings[lookup] = (
                f"Skipped {lookup.table}: the orders have no column {lookup.order_key}."
            )
        elif lookup.lookup_key not in lookup_table.frame.columns:
            warnings[lookup] = (
                f"Skipped {lookup.table}: it has no column {lookup.lookup_key}."
            )
        else:
            if not lookup_table.rows:
                warnings[lookup] = (
                    f"Skipped {lookup.table}: it is empty, so its columns are null."
                )
            orders = _join_lookup(orders, lookup, lookup_table)
    return orders, warnings


def _join_lookup(
    orders: DataFrame, lookup: Lookup, lookup_table: SizedFrame
) -> DataFrame:
    """Left-join one lookup. Lookup columns that collide with order columns get the suffix ``_<name>_lookup``."""
    existing_names = {name.lower() for name in orders.columns}
    added_cols = [
        name
        for name in lookup_table.frame.columns
        if not name == lookup.lookup_key == lookup.order_key
    ]
    candidate_names = [
        f"{name}_{lookup.name}_lookup" if name.lower() in existing_names else name
        for name in added_cols
    ]
    *aliases, join_key = disambiguate_column_names(
        [*candidate_names, "_key"], orders.columns
    )
    alias_exprs = (
        f"{quote(name)} AS {quote(alias)}" for name, alias in zip(added_cols, aliases)
    )

    key_type = resolve_common_type(
        [
            dict(orders.dtypes)[lookup.order_key],
            dict(lookup_table.frame.dtypes)[lookup.lookup_key],
        ]
    )
    order_key_expr = f"CAST({quote(lookup.order_key)} AS {key_type}) AS {join_key}"
    lookup_key_expr = f"CAST({quote(lookup.lookup_key)} AS {key_type}) AS {join_key}"
    keyed_lookup = lookup_table.narrowed(
        nan_to_null(lookup_table.frame).selectExpr(lookup_key_expr, *alias_exprs)
    )
    return size_aware_join(
        orders.selectExpr("*", order_key_expr), keyed_lookup, [join_key]
    ).drop(join_key)


def daily_totals_by_label(
    orders: DataFrame, labels: Mapping[str, tuple[Lookup, SizedFrame]]
) -> DataFrame:
    """Return daily sales ``y`` and ``fact_rows`` for the enriched orders, grouped by the given lookup columns.

    To avoid materializing the enriched rows, each order is weighted by its match count for each label value. If a
    lookup is too large to broadcast, the orders are pre-aggregated by key and day before the shuffle join.
    """
    join_keys = [lookup.order_key for lookup, _ in labels.values()]
    if all(fits_broadcast(lookup_table) for _, lookup_table in labels.values()):
        sales_df = valid_dated_amounts(orders, join_keys).selectExpr(
            "*", "amount AS y", "1L AS order_rows"
        )
    else:
        sales_df = daily_totals(orders, join_keys)
    for label, (lookup, lookup_table) in labels.items():
        sales_df = _with_match_counts(sales_df, lookup, lookup_table, label)
    weight = " * ".join(
        f"coalesce({lookup.name}_matches, 1)" for lookup, _ in labels.values()
    )
    agg_exprs = exprs(
        f"sum(y * {weight}) AS y", f"sum(order_rows * {weight}) AS fact_rows"
    )
    return sales_df.groupBy(*labels, "ds").agg(*agg_exprs)


def compare_label_totals(
    before_df: DataFrame, after_df: DataFrame, labels: Mapping[Lookup, str]
) -> DataFrame:
    """Compare row counts and sales between two fact table snapshots, per ``lookup_name`` and ``label``.

    A missing label column is treated as null.
    """

    def unpivot_labels(facts_df: DataFrame, state: str) -> DataFrame:
        label_exprs = {
            lookup: quote(label) if label in facts_df.columns else "NULL"
            for lookup, label in labels.items()
        }
        return facts_df.selectExpr(
            _unpivot_lookups_expr(label_exprs, "label"),
            f"'{state}' AS state",
            f"{finite_or_null('total_amount')} AS y",
        )

    agg_exprs = exprs(
        *(
            f"count_if(state = '{state}') AS rows_{state}"
            for state in ("before", "after")
        ),
        *(
            f"coalesce(sum(if(state = '{state}', y, NULL)), 0D) AS amount_{state}"
            for state in ("before", "after")
        ),
    )
    return (
        unpivot_labels(before_df, "before")
        .union(unpivot_labels(after_df, "after"))
        .groupBy("lookup_name", "label")
        .agg(*agg_exprs)
    )


def key_figures(orders: DataFrame, lookups: Mapping[Lookup, DataFrame]) -> DataFrame:
    """Aggregate lookup row counts, order row counts and sales per lookup and key.

    Uses a single scan of the orders and one aggregation over a union, with no join.
    """
    unpivot_expr = _unpivot_lookups_expr(
        {lookup: quote(lookup.order_key) for lookup in lookups}, "key_value"
    )
    input_dfs = [
        orders.selectExpr(unpivot_expr, "0L", "0", "1", finite_or_null("total_amount"))
    ]
    for lookup, lookup_df in lookups.items():
        key_expr = f"string({quote(lookup.lookup_key)})"
        input_dfs.append(
            deduplicate_with_counts(lookup_df).selectExpr(
                literal(lookup.name), key_expr, "_copies", "1", "0", "0D"
            )
        )
    metric_cols = ("lookup_rows", "distinct_rows", "order_rows", "amount")
    combined_df = union_all(
        [df.toDF("lookup_name", "key_value", *metric_cols) for df in input_dfs]
    )
    agg_exprs = exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols))
    return combined_df.groupBy("lookup_name", "key_value").agg(*agg_exprs)


def unmatched_keys(orders: DataFrame, lookups: Mapping[Lookup, DataFrame]) -> DataFrame:
    """Return the order keys that are missing from their lookup, with the affected row counts and sales."""
    order_count = (F.sum("order_rows") / len(lookups)).alias("orders")
    key_stats_df, metrics = ScratchDir(orders.sparkSession).save_observed(
        key_figures(orders, lookups), order_count
    )
    unmatched_df = key_stats_df.filter("lookup_rows = 0").drop(
        "lookup_rows", "distinct_rows"
    )
    return unmatched_df.withColumn(
        "share_of_rows", col("order_rows") / lit(metrics["orders"]).cast("double")
    )


def key_repairs(orders: DataFrame, lookups: Mapping[Lookup, DataFrame]) -> DataFrame:
    """Return unmatched keys that differ from a lookup key only in case, padding, Unicode form or invisible characters.

    ``candidates`` counts the lookup keys that match after normalization; ``listed_key`` is the first by code point.
    """
    normalized_key = r"collate(regexp_replace(key_value, r'(?U)\A\s+|\s+\z', ''), 'UNICODE_CI') AS loose_key"
    key_stats_df = (
        ScratchDir(orders.sparkSession)
        .save(key_figures(orders, lookups))
        .selectExpr("*", normalized_key)
    )
    lookup_keys_df = key_stats_df.filter("lookup_rows > 0")
    join_keys = ["lookup_name", "loose_key"]
    candidates_df = lookup_keys_df.groupBy(*join_keys).agg(
        *exprs("min(key_value) AS listed_key", "count(*) AS candidates")
    )
    repairs_df = key_stats_df.filter("lookup_rows = 0").join(
        candidates_df.hint("merge"), join_keys
    )
    return repairs_df.select(
        "lookup_name", "key_value", "listed_key", "candidates", "order_rows", "amount"
    )


def duplicate_lookup_keys(
    orders: DataFrame, lookups: Mapping[Lookup, DataFrame]
) -> DataFrame:
    """The keys that a lookup lists more than once, with the rows and sales that each adds to the warehouse."""
    fanout_exprs = (
        "order_rows * (lookup_rows - 1) AS extra_rows",
        "amount * (lookup_rows - 1) AS extra_amount",
    )
    return (
        key_figures(orders, lookups)
        .filter("lookup_rows > 1")
        .selectExpr("* EXCEPT (amount)", *fanout_exprs)
    )


def reconcile(
    sources: Mapping[str, DataFrame], lookups: Mapping[Lookup, SizedFrame]
) -> DataFrame:
    """Return row counts and sales per source, before and after the country and product lookups.

    To avoid materializing the enriched rows, each order is weighted by its lookup match counts.
    """
    orders = union_tables_with_source(sources)
    for lookup, lookup_table in lookups.items():
        orders = _with_match_counts(orders, lookup, lookup_table)
    amount = finite_or_null("total_amount")
    fanout = "coalesce(country_matches, 1) * coalesce(product_matches, 1)"
    agg_exprs = exprs(
        "count(*) AS rows_read",
        "sum(coalesce(country_matches, 1)) AS rows_after_country",
        f"sum({fanout}) AS rows_loaded",
        "count_if(country_matches IS NULL) AS unmatched_country",
        "count_if(product_matches IS NULL) AS unmatched_product",
        f"sum({amount}) AS amount_read",
        f"sum({amount} * {fanout}) AS amount_loaded",
        f"sum(if(order_date IS NULL OR {amount} IS NULL, 0, {fanout})) AS forecastable_rows",
    )
    source_names_df = orders.sparkSession.sql(
        f"SELECT explode({string_array_literal(sources)}) AS source_table"
    )
    return source_names_df.join(
        orders.groupBy("source_table").agg(*agg_exprs), "source_table", "left"
    ).fillna(0)


def _with_match_counts(
    orders: DataFrame, lookup: Lookup, lookup_table: SizedFrame, *labels: str
) -> DataFrame:
    """Add ``<name>_matches``, the number of lookup rows matching the order's key per label value; null if unmatched."""
    by_key = lookup_table.frame.groupBy(
        expr(f"{quote(lookup.lookup_key)} AS {quote(lookup.order_key)}"), *labels
    )
    match_counts = lookup_table.narrowed(
        by_key.agg(expr(f"count(*) AS {lookup.name}_matches"))
    )
    return size_aware_join(orders, match_counts, [lookup.order_key])


def _unpivot_lookups_expr(value_exprs: Mapping[Lookup, str], alias: str) -> str:
    """Build SQL that unpivots each row into one row per lookup, with ``lookup_name`` and the value cast to string."""
    structs = (
        f"struct({literal(lookup.name)} AS lookup_name, string({value_exprs[lookup]}) AS {alias})"
        for lookup in value_exprs
    )
    return f"inline(array({', '.join(structs)}))"
