"""A ledger of each order's contribution to the totals, so that corrections can retract it.

Each batch appends its order amounts with sign +1 and retractions of superseded entries with sign -1. The table is
partitioned by month and its files are sorted by day, so a batch reads only the days it affects. Once many batches have
written to a month, it is compacted to its net entries so that reads do not slow down over time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from orderloom.functions.dates import truncate_to_month
from orderloom.functions.sql import exprs, is_in
from orderloom.operators.changes import filter_by_changed_keys
from orderloom.operators.joins import size_aware_join
from orderloom.sources.sizes import SizedFrame
from orderloom.streaming.runner import MicroBatch
from orderloom.warehouse.tables import Partitioning, Table

MONTH_COLUMN = "sales_month"
MONTH_PARTITIONING = Partitioning(MONTH_COLUMN, ["ds"])


@dataclass(frozen=True)
class Ledger:
    """Signed order entries for daily totals.

    ``day`` lists the grouping columns, including ``ds``. A month is compacted once ``compact_after`` batches have
    written to it.
    """

    table: Table
    day: Sequence[str]
    compact_after: int

    def book(self, batch: MicroBatch) -> tuple[SizedFrame, list[date]]:
        """Record a batch of orders, each with an ``order_key``, its ``latest`` entry and the ``days`` of all versions.

        Only the delta against the ledger is appended, so replaying a batch is idempotent. Returns the grouping keys of
        the totals affected by the orders' previous or current entries, and their dates.
        """
        entries = self._net(self._differences(batch))
        entries, dates = batch.scratch.save_with_values(entries, "ds")
        self.table.append(self._arranged(entries.frame, batch.name), MONTH_PARTITIONING)
        return entries.narrowed(entries.frame.select(*self.day).distinct()), dates

    def sums(self, group_keys: SizedFrame, dates: Sequence[date]) -> DataFrame:
        """Aggregate ``y`` and ``orders`` for the given keys, omitting groups with no remaining orders."""
        matching_entries = size_aware_join(
            self._entries_on(dates), group_keys, self.day, "left_semi"
        )
        net_counts = matching_entries.groupBy(*self.day, "amount").agg(
            F.sum("sign").alias("n")
        )
        return (
            net_counts.groupBy(*self.day)
            .agg(*exprs("sum(amount * n) AS y", "sum(n) AS orders"))
            .filter("orders > 0")
        )

    def compact(self, dates: Sequence[date]) -> None:
        """Drop retracted entries from months due for compaction. Call only once the totals no longer need them."""
        batch_counts = (
            self._months_of(dates)
            .select(MONTH_COLUMN, "booked_by")
            .distinct()
            .groupBy(MONTH_COLUMN)
            .count()
        )
        if due_months := [
            row[MONTH_COLUMN]
            for row in batch_counts.filter(col("count") >= self.compact_after).collect()
        ]:
            self.table.replace_partitions(
                self._arranged(self._net(self._months_of(due_months)), "compaction"),
                MONTH_PARTITIONING,
                due_months,
            )

    def _differences(self, batch: MicroBatch) -> DataFrame:
        def to_positive_entries(orders: DataFrame) -> DataFrame:
            return orders.selectExpr("order_key", "latest.*", "1L AS sign").dropna(
                subset=["ds", "amount"]
            )

        if not self.table.exists():
            return to_positive_entries(batch.rows)
        changed_orders = batch.scratch.save_measured(batch.rows)
        dates = (
            changed_orders.frame.selectExpr("explode(days) AS ds")
            .selectExpr("collect_set(ds)")
            .first()[0]
        )
        existing_entries = filter_by_changed_keys(
            self._entries_on(dates), changed_orders, ["order_key"]
        ).drop(MONTH_COLUMN, "booked_by")
        return to_positive_entries(changed_orders.frame).unionByName(
            existing_entries.withColumn("sign", -col("sign"))
        )

    def _net(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("order_key", *self.day, "amount").agg(
            F.sum("sign").alias("sign")
        )

    def _arranged(self, entries: DataFrame, booked_by: str) -> DataFrame:
        metadata_columns = {
            "booked_by": lit(booked_by),
            MONTH_COLUMN: expr(truncate_to_month("ds")),
        }
        return (
            entries.filter("sign != 0")
            .withColumns(metadata_columns)
            .hint("rebalance", MONTH_COLUMN)
        )

    def _months_of(self, dates: Sequence[date]) -> DataFrame:
        return self.table.read().filter(
            is_in(MONTH_COLUMN, {day.replace(day=1) for day in dates})
        )

    def _entries_on(self, dates: Sequence[date]) -> DataFrame:
        return self._months_of(dates).filter(is_in("ds", dates))
