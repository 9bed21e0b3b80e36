"""Process order messages. Delivery is at-least-once and unordered; an order's latest message supersedes the others."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.dates import utc_day
from orderloom.functions.sql import exprs
from orderloom.operators.series import valid_dated_amounts
from orderloom.sources.schemas import ORDERS

# IDs are unique only within a source. The latest published message per order wins; ties go to the highest message ID.
ORDER_KEY = ("source", "order_id")
MESSAGE_ORDER = ("published_at", "message_id")


def messages_as_orders(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the stored orders schema, keeping ``source`` and the message ordering columns."""
    dated_df = messages_df.selectExpr("*", f"{utc_day('ordered_at')} AS order_date")
    return dated_df.select("source", *ORDERS.names, *MESSAGE_ORDER)


def late_arrival_stats(messages_df: DataFrame) -> DataFrame:
    """Aggregate message counts and sales per source and order date, overall and for messages published on a later day.

    Redelivered messages are counted once. Negative delays caused by clock skew are clamped to 0.
    """
    delay_days = f"greatest(datediff({utc_day('published_at')}, ds), 0)"
    agg_exprs = exprs(
        "count(*) AS messages",
        "sum(amount) AS amount",
        f"count_if({delay_days} > 0) AS late_messages",
        f"sum(if({delay_days} > 0, amount, 0)) AS late_amount",
        f"max({delay_days}) AS max_delay_days",
    )
    deduped_df = valid_dated_amounts(
        messages_df, ["source", *MESSAGE_ORDER], "ordered_at"
    ).distinct()
    return deduped_df.groupBy("source", "ds").agg(*agg_exprs)
