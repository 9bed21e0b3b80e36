"""Row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.sql import quote
from orderloom.operators.joins import size_aware_join
from orderloom.sources.scratch import ScratchDir


def with_group_row_number(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add ``row_no`` (1-based, ordered by ``order_col`` within each group) and ``group_size``.

    A plain window would send an entire group to one task. Instead, rows are range-partitioned and numbered within each
    partition. The few groups that span multiple partitions are then offset by their row counts in the other partitions.
    """
    scratch = ScratchDir(df.sparkSession)
    partitioned_df = scratch.save(
        df.repartitionByRange(group_col, order_col).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )

    group_window = f"PARTITION BY {quote(group_col)}"
    range_window = f"PARTITION BY {quote(group_col)}, range_no"
    range_counts = partitioned_df.groupBy(group_col, "range_no").count()
    offsets = range_counts.selectExpr(
        "* EXCEPT (count)",
        f"sum(count) OVER ({group_window} ORDER BY range_no) - count AS rows_before",
        f"sum(count) OVER ({group_window}) - count AS rows_elsewhere",
    ).filter("rows_elsewhere > 0")

    return size_aware_join(
        partitioned_df, scratch.save_measured(offsets), [group_col, "range_no"]
    ).selectExpr(
        *map(quote, df.columns),
        f"row_number() OVER ({range_window} ORDER BY {quote(order_col)}) + coalesce(rows_before, 0) AS row_no",
        f"count(*) OVER ({range_window}) + coalesce(rows_elsewhere, 0) AS group_size",
    )
