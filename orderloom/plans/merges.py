"""Merge changes into stored tables. An interrupted merge leaves the table readable and is safe to retry."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    when,
)

from orderloom.functions.dates import truncate_to_month
from orderloom.functions.sql import is_in
from orderloom.operators.changes import (
    INSERTED,
    merge_totals,
    apply_changes,
    latest_per_key,
    filter_newer_changes,
    with_action,
)
from orderloom.operators.csv_rows import typed_rows
from orderloom.operators.feed import MESSAGE_ORDER, ORDER_KEY, messages_as_orders
from orderloom.operators.lookups import PRODUCT
from orderloom.operators.series import daily_totals
from orderloom.outcome import SUCCESS, Outcome, job
from orderloom.plans.loads import MONTH_COLUMN, MonthlyLayout
from orderloom.session import (
    SORT_AGGREGATE_SETTINGS,
    session_defaults,
    run_concurrently,
)
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.landing import as_objects
from orderloom.sources.schemas import PRODUCTS
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import BYTES_PER_FIELD, SizedFrame
from orderloom.warehouse.datasets import ANALYTICS, DW, OPS, Warehouse
from orderloom.warehouse.tables import Partitioning, Table, create_empty_df

TOTALS_TABLE = "daily_product_sales"
TOTALS_PARTITION = "sales_month"


@dataclass(frozen=True, kw_only=True)
class MergeOutcome(Outcome):
    """Merge result. ``changes`` holds the upserted rows with their ``action``; ``rows`` is the table's row count."""

    changes: SizedFrame | None = None


@job("The catalog merge", MergeOutcome)
def merge_catalog_changes(
    warehouse: Warehouse,
    landing: DataFrame | str,
    table: str = PRODUCT.table,
    dataset: str = DW,
) -> MergeOutcome:
    """Upsert the latest change for each product in the landed change files, leaving one row per changed product.

    A valid change comes from a readable file and has non-null ``product`` and ``category`` columns. The changes from
    the most recent merge are stored in ``ops.<table>_changes``.
    """
    chunks = read_chunks(as_objects(warehouse.spark, landing))
    valid_df = typed_rows(chunks, PRODUCTS, "updated_at", with_repeats=True).dropna(
        subset=["product", "category"]
    )
    latest_df = latest_per_key(
        valid_df, ["product"], ["updated_at", "object_name", "record_no"]
    ).select(*PRODUCTS.names)
    has_required_columns = (
        "size(array_intersect(header, array('product', 'category'))) <=> 2"
    )
    changes, (num_skipped,) = run_concurrently(
        warehouse.spark,
        lambda: ScratchDir(warehouse.spark).save_measured(latest_df),
        chunks.selectExpr(
            f"count_if(first_record_no = 0 AND NOT {has_required_columns})"
        ).first,
    )
    existing_df = warehouse.read(f"{dataset}.{table}", as_text=PRODUCT.text_columns)
    changes_table = warehouse.table(OPS, f"{table}_changes")
    staged_changes = changes_table.stage(with_action(existing_df, changes, ["product"]))
    rows_written = warehouse.entry(dataset, table).replace(
        apply_changes(existing_df, changes, ["product"])
    )
    changes_table.replace(staged_changes)
    return MergeOutcome(
        status=SUCCESS,
        message=f"Merged {changes.rows} products into {dataset}.{table}.",
        rows=rows_written,
        warnings=(
            [
                f"Ignored {num_skipped} files that are unreadable or lack product or category."
            ]
            if num_skipped
            else []
        ),
        changes=changes.narrowed(
            staged_changes.read(), BYTES_PER_FIELD + len(INSERTED)
        ),
    )


@job("The order merge")
def merge_order_messages(
    warehouse: Warehouse,
    messages: DataFrame | str,
    table: str = "orders",
    dataset: str = DW,
) -> Outcome:
    """Upsert one row per order from its latest message. ``rows`` is the number of orders upserted.

    Each upserted row stores its message's feed position, so a late-arriving older message cannot overwrite it, and its
    ``action``: ``inserted`` or ``updated``. Messages without an order id go to ``ops.<table>_rejected``.
    If the table uses ``MonthlyLayout``, only the partitions that lose or gain a row are rewritten.
    """
    spark = warehouse.spark
    target = warehouse.table(dataset, table)
    rejects = warehouse.table(OPS, f"{table}_rejected")
    messages = warehouse.read(messages)
    orders = messages_as_orders(messages.dropna(subset="order_id"))
    existing_df = target.read_or_empty(orders.schema).unionByName(
        create_empty_df(spark, orders.schema), allowMissingColumns=True
    )

    rejected_df = rejects.read_or_empty(messages.schema).unionByName(
        messages.filter(isnull("order_id"))
    )
    with ScratchDir(spark) as scratch:
        incoming, num_rejected = run_concurrently(
            spark,
            lambda: scratch.save_measured(
                latest_per_key(orders, ORDER_KEY, MESSAGE_ORDER)
            ),
            lambda: rejects.replace(rejected_df.distinct()),
        )
        if target.partition_column() == MONTH_COLUMN:
            num_upserted = _merge_months(target, existing_df, incoming, scratch)
        else:
            changes = scratch.save_measured(
                filter_newer_changes(existing_df, incoming, ORDER_KEY, MESSAGE_ORDER)
            )
            target.replace(apply_changes(existing_df, changes, ORDER_KEY))
            num_upserted = changes.rows
    warnings = (
        [f"{OPS}.{rejects.name} holds {num_rejected} messages without an order id."]
        if num_rejected
        else []
    )
    message = f"Merged {num_upserted} orders into {dataset}.{table}."
    return Outcome(
        status=SUCCESS, message=message, rows=num_upserted, warnings=warnings
    )


@job("The merge of totals")
def add_to_daily_totals(
    warehouse: Warehouse,
    source: DataFrame | str,
    batch: str,
    keys: Sequence[str] = ("product",),
    table: str = TOTALS_TABLE,
) -> Outcome:
    """Add a named batch of orders to the daily totals in ``analytics``, rewriting only the affected month partitions.

    Completed batches are logged in ``ops.<table>_batches`` and skipped on later runs. Each partition also tracks its
    ``recent_batches``: any unfinished batches, followed by the latest one, whose contribution to each total is
    ``added_rows``. This keeps a retry idempotent even if the failed run had already written some partitions.
    """
    totals = warehouse.table(ANALYTICS, table)
    batch_log = warehouse.table(OPS, f"{table}_batches")
    if batch_log.has_batch(batch):
        return Outcome(status=SUCCESS, message=f"Batch {batch} was added before.")
    batch_df = daily_totals(warehouse.read(source), keys).withColumn(
        TOTALS_PARTITION, expr(truncate_to_month("ds"))
    )
    if totals.exists():
        batch_df, metrics = ScratchDir(warehouse.spark).save_observed(
            batch_df, collect_set(TOTALS_PARTITION).alias("months")
        )
        month_counts, recent_batches = _collect_month_counts_and_batches(
            totals.read().filter(is_in(TOTALS_PARTITION, metrics["months"])), batch_df
        )
        unfinished = _unfinished_batches(recent_batches, batch_log)
        pending_counts = {
            month: count
            for month, count in month_counts.items()
            if (month, batch) not in unfinished
        }
        is_pending = is_in(TOTALS_PARTITION, pending_counts)
        existing_df = (
            totals.read().filter(is_pending).drop("added_rows", "recent_batches")
        )
        merged_df = merge_totals(
            existing_df,
            batch_df.filter(is_pending),
            [TOTALS_PARTITION, *keys, "ds"],
            pending_counts,
        )
        output_df = _with_recent_batches(merged_df, unfinished, batch)
    else:
        initial_df = batch_df.withColumn("added_rows", col("order_rows"))
        output_df = _with_recent_batches(initial_df, [], batch).hint(
            "rebalance", TOTALS_PARTITION
        )
    rows_written = totals.replace_partitions(
        output_df, Partitioning(TOTALS_PARTITION), []
    )
    batch_log.put_batch(warehouse.log_entry(rows_written=rows_written), batch)
    return Outcome(
        status=SUCCESS,
        message=f"Added batch {batch} to {ANALYTICS}.{table}.",
        rows=rows_written,
    )


def _collect_month_counts_and_batches(
    existing_df: DataFrame, batch_df: DataFrame
) -> tuple[Counter[date], list[tuple[date, str]]]:
    """Collect the combined row count per month and the (month, batch) pairs from ``recent_batches`` in one pass."""
    combined_df = existing_df.unionByName(
        batch_df.select(TOTALS_PARTITION), allowMissingColumns=True
    )
    month_counts, recent_batches = Counter(), set()
    for month, batch_names, count in (
        combined_df.groupBy(TOTALS_PARTITION, "recent_batches").count().collect()
    ):
        month_counts[month] += count
        recent_batches.update((month, name) for name in batch_names or ())
    return month_counts, sorted(recent_batches)


def _unfinished_batches(
    recent_batches: Sequence[tuple[date, str]], batch_log: Table
) -> list[tuple[date, str]]:
    """Return the (month, batch) pairs whose batch was written to that month but never logged as complete."""
    unfinished = {
        name
        for name in {name for _, name in recent_batches}
        if not batch_log.has_batch(name)
    }
    return [(month, name) for month, name in recent_batches if name in unfinished]


def _with_recent_batches(
    totals_df: DataFrame, unfinished: Sequence[tuple[date, str]], batch: str
) -> DataFrame:
    prior_batches = (
        when(col(TOTALS_PARTITION) == month, name) for month, name in unfinished
    )
    return totals_df.withColumn(
        "recent_batches", array_compact(array(*prior_batches, lit(batch)))
    )


def _merge_months(
    target: Table, existing_df: DataFrame, incoming: SizedFrame, scratch: ScratchDir
) -> int:
    """Upsert newer changes into the affected month partitions and return the number of changes applied.

    A single scan of the existing keys finds both the newer changes and the partitions of the rows they replace.
    """
    # collect_set drops nulls, so wrap the month in a struct to keep the null partition (rows without a date).
    old_months = expr(f"collect_set(struct({MONTH_COLUMN})).{MONTH_COLUMN} AS _losing")
    with session_defaults(target.spark, SORT_AGGREGATE_SETTINGS):
        newer = scratch.save_measured(
            filter_newer_changes(
                existing_df, incoming, ORDER_KEY, MESSAGE_ORDER, old_months
            )
        )
    changes = newer.narrowed(newer.frame.drop("_losing"))
    affected_months_expr = f"explode(array_append(coalesce(_losing, array()), {truncate_to_month('order_date')}))"
    months = [
        month
        for (month,) in newer.frame.selectExpr(affected_months_expr)
        .distinct()
        .collect()
    ]
    is_affected = is_in(MONTH_COLUMN, filter(None, months))
    affected_df = existing_df.filter(
        f"if({MONTH_COLUMN} IS NULL, {None in months}, {is_affected})"
    ).drop(MONTH_COLUMN)
    target.replace_partitions(
        *MonthlyLayout().arrange(apply_changes(affected_df, changes, ORDER_KEY)), months
    )
    return changes.rows
