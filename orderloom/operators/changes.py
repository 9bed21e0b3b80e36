"""Deduplicate change records by key and upsert them into target rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from orderloom.functions.sql import exprs, quote_identifiers, literal, quote
from orderloom.operators.joins import size_aware_join
from orderloom.sources.sizes import SizedFrame

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Each task builds a hash table of its incoming totals and sorts its output, which takes tens of megabytes at this size.
TOTALS_PER_TASK = 125_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Uses an aggregate so hot keys are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = expr(
        f"max_by(struct({quote_identifiers(value_cols)}), struct({quote_identifiers(order_cols)})) AS _latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def filter_by_changed_keys(
    target_df: DataFrame, changes: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose keys appear in ``changes``."""
    return size_aware_join(
        target_df, changes.select(*keys), keys, "left_semi", nulls_match=False
    )


def with_action(
    target_df: DataFrame, changes: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` to each change: ``updated`` if its key exists in the target, otherwise ``inserted``."""
    matched_df = (
        filter_by_changed_keys(target_df.select(*keys), changes, keys)
        .distinct()
        .withColumn("action", lit(UPDATED))
    )
    return changes.frame.join(matched_df.hint("merge"), list(keys), "left").fillna(
        {"action": INSERTED}
    )


def filter_newer_changes(
    target_df: DataFrame,
    changes: SizedFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Label changes as in ``with_action``, dropping stale and already applied ones.

    A change is kept if its key is new, or if it is newer than at least one target row for that key and older than none.
    Target rows with nulls in ``order_cols`` sort as oldest. ``extra_aggs`` are aliased aggregates over the target rows
    that a change replaces. They need no extra pass and are null for ``inserted`` changes.
    """
    version = f"struct({quote_identifiers(order_cols)})"
    version_bounds = exprs(f"min({version}) AS _oldest", f"max({version}) AS _newest")
    matched_df = (
        filter_by_changed_keys(target_df, changes, keys)
        .groupBy(*keys)
        .agg(*version_bounds, *extra_aggs)
    )
    return (
        changes.frame.join(matched_df.hint("merge"), list(keys), "left")
        .filter(f"_oldest IS NULL OR ({version} > _oldest AND {version} >= _newest)")
        .selectExpr(
            "* EXCEPT (_oldest, _newest)",
            f"if(_oldest IS NULL, '{INSERTED}', '{UPDATED}') AS action",
        )
    )


def apply_changes(
    target_df: DataFrame, changes: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert one change per key, replacing all target rows with that key. Rows with a null key are always retained.

    Changes labeled ``inserted`` replace nothing and are excluded from the anti join. The remaining keys are usually few
    enough to broadcast, which avoids shuffling the target.
    """
    updates_df = (
        changes.frame.filter(f"action != '{INSERTED}'")
        if "action" in changes.frame.columns
        else changes.frame
    )
    unchanged_df = size_aware_join(
        target_df,
        changes.narrowed(updates_df.select(*keys)),
        keys,
        "left_anti",
        nulls_match=False,
    )
    return unchanged_df.unionByName(changes.frame, allowMissingColumns=True)


def label_actions(
    merged_df: DataFrame, changes: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row returned by ``apply_changes`` with the ``action`` applied to it."""
    labeled_df = size_aware_join(
        merged_df, changes.select(*keys, "action"), keys, nulls_match=False
    )
    return labeled_df.fillna({"action": UNCHANGED})


def merge_totals(
    target_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    rows_per_month: Mapping[date, int],
) -> DataFrame:
    """Sum ``y`` and ``order_rows`` across both inputs, reporting the incoming ``order_rows`` as ``added_rows``.

    Both inputs are totals with one row per key; a target with additional keys is rolled up first. The first key is the
    month, and ``rows_per_month`` holds the combined row count of both inputs for each month. Each output partition
    contains a single month, so the result can be written partitioned by month without another shuffle.
    """
    if len(target_df.columns) > len(incoming_df.columns):
        target_df = target_df.groupBy(*keys).agg(
            *exprs("sum(y) AS y", "sum(order_rows) AS order_rows")
        )
    # Widen the incoming types, since equal keys only hash to the same value if their types match.
    widened_df = target_df.limit(0).unionByName(incoming_df)
    old_df = _repartition_by_month(target_df, keys, rows_per_month).alias("old")
    new_df = (
        _repartition_by_month(widened_df, keys, rows_per_month)
        .hint("shuffle_hash")
        .alias("new")
    )
    join_conditions = [
        "old._task = new._task",
        *(f"old.{key} <=> new.{key}" for key in map(quote, keys)),
    ]
    return old_df.join(new_df, expr(" AND ".join(join_conditions)), "full").selectExpr(
        *(f"coalesce(old.{key}, new.{key}) AS {key}" for key in map(quote, keys)),
        *(
            f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0) AS {name}"
            for name in ("y", "order_rows")
        ),
        "coalesce(new.order_rows, 0) AS added_rows",
    )


def _repartition_by_month(
    df: DataFrame, keys: Sequence[str], rows_per_month: Mapping[date, int]
) -> DataFrame:
    """Hash-partition each month by key, with one partition per ``TOTALS_PER_TASK`` rows and its ID in ``_task``."""
    if not rows_per_month:
        return df.withColumn("_task", lit(0))

    def build_month_lookup(values: Iterable[int]) -> str:
        entries = ", ".join(
            f"{literal(month)}, {value}" for month, value in zip(rows_per_month, values)
        )
        return f"map({entries})[{quote(keys[0])}]"

    partition_counts = [
        count // TOTALS_PER_TASK + 1 for count in rows_per_month.values()
    ]
    partition_offset = build_month_lookup(accumulate(partition_counts, initial=0))
    assigned_df = df.selectExpr(
        "*",
        f"{partition_offset} + pmod(hash({quote_identifiers(keys)}), {build_month_lookup(partition_counts)}) AS _task",
    )
    return assigned_df.repartitionById(sum(partition_counts), "_task")
