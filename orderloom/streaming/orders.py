"""Streaming jobs that clean and enrich order messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from orderloom.functions.dates import utc_day
from orderloom.functions.sql import quote
from orderloom.functions.values import any_missing, nan_to_null
from orderloom.operators.feed import MESSAGE_ORDER
from orderloom.operators.lookups import STANDARD_LOOKUPS, Lookup, enrich
from orderloom.outcome import log
from orderloom.plans.transform import read_lookups
from orderloom.streaming.runner import MicroBatch, deduplicate_stream, start
from orderloom.warehouse.datasets import DW, OPS, RAW, Warehouse

FEED_ORDERS_TABLE = "feed_orders"
FEED_SALES_TABLE = "feed_sales"


def clean_orders(
    warehouse: Warehouse,
    messages: DataFrame,
    table: str = FEED_ORDERS_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Append complete orders to a raw table, deduplicating by payload regardless of message ID.

    Messages with a null or NaN are dropped and counted per batch in ``ops.<table>_report``, excluding redeliveries.
    """
    target = warehouse.table(RAW, table)
    report = warehouse.table(OPS, f"{table}_report")
    payload_fields = messages.drop(*MESSAGE_ORDER).schema.fields
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_doubles = {
        field.name: col(quote(field.name)) + 0
        for field in payload_fields
        if field.dataType == DoubleType()
    }
    id_if_incomplete = when(expr(any_missing(payload_fields)), col("message_id"))
    orders = (
        nan_to_null(messages)
        .withColumns({**normalized_doubles, "_incomplete": id_if_incomplete})
        .drop(*MESSAGE_ORDER)
    )

    def process_batch(batch: MicroBatch) -> None:
        observation = Observation()
        observed_df = batch.rows.observe(
            observation, count("_incomplete").alias("dropped_for_nulls")
        )
        written_count = target.put_batch(
            observed_df.filter("_incomplete IS NULL").drop("_incomplete"), batch.name
        )
        report.put_batch(
            warehouse.log_entry(orders_kept=written_count, **observation.get),
            batch.name,
        )

    return start(
        target, deduplicate_stream(orders, orders.columns), process_batch, every
    )


def enrich_orders(
    warehouse: Warehouse,
    messages: DataFrame,
    table: str = FEED_SALES_TABLE,
    lookups: Sequence[Lookup] = STANDARD_LOOKUPS,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages by ID, add ``order_date`` and the lookup columns, and append to a fact table in ``dw``.

    Lookup tables are read and their sizes measured when the stream starts.
    """
    target = warehouse.table(DW, table)
    lookup_tables, missing_lookups = read_lookups(warehouse, DW, lookups)

    def process_batch(batch: MicroBatch) -> None:
        orders = nan_to_null(batch.rows).selectExpr(
            "*", f"{utc_day('ordered_at')} AS order_date"
        )
        facts, skipped_lookups = enrich(orders, lookup_tables)
        for warning in (skipped_lookups | missing_lookups).values():
            log.warning(warning)
        target.put_batch(facts, batch.name)

    return start(
        target, deduplicate_stream(messages, ["message_id"]), process_batch, every
    )
