"""Build the regression models' features as inspectable tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from orderloom.functions.dates import with_calendar_features
from orderloom.functions.sql import literal, quote
from orderloom.operators.joins import size_aware_join
from orderloom.operators.series import daily_totals
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import measure

LEVELS_PER_BLOCK = 1000


def split_extras_by_type(
    df: DataFrame, extra_cols: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the extra feature columns into categorical and numeric columns."""
    numeric_cols = [
        name for name in extra_cols if isinstance(df.schema[name].dataType, NumericType)
    ]
    return [name for name in extra_cols if name not in numeric_cols], numeric_cols


def build_training_table(
    orders: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Return daily sales with each extra column's daily maximum and the calendar features.

    Days with a null numeric feature are dropped. Days with a null categorical feature are kept and set no indicator.
    """
    _, numeric_cols = split_extras_by_type(orders, extra_cols)
    daily_df = daily_totals(orders, keys, extras=extra_cols).drop("order_rows")
    return with_calendar_features(
        daily_df.dropna(subset=[quote(name) for name in numeric_cols])
    )


def distinct_levels(daily_df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null ``level`` of the column with the name of its indicator ``feature``."""
    levels_df = (
        daily_df.selectExpr(f"{quote(column)} AS level")
        .filter("level IS NOT NULL")
        .distinct()
    )
    return levels_df.selectExpr(
        "level", f"concat({literal(column)}, '_', level) AS feature"
    )


def one_hot_encode(daily_df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per series, day and observed level, with ``value`` 1 for that day's level and 0 otherwise.

    Levels are hashed into blocks and joined on the block number, so cardinality is not limited.
    """
    days_df = ScratchDir(daily_df.sparkSession).save(
        daily_df.select(*keys, "ds", quote(column))
    )
    levels = measure(distinct_levels(days_df, column))
    block_count = max(math.ceil(levels.rows / LEVELS_PER_BLOCK), 1)
    by_block = levels.frame.groupBy(expr(f"pmod(hash(level), {block_count}) AS block"))
    blocks = levels.narrowed(
        by_block.agg(expr("collect_list(struct(level, feature)) AS levels"))
    )
    day_blocks_df = days_df.selectExpr(
        "*", f"explode(sequence(0, {block_count - 1})) AS block"
    )
    return (
        size_aware_join(day_blocks_df, blocks, ["block"], "inner", nulls_match=False)
        .selectExpr(
            *map(quote, keys), "ds", f"{quote(column)} AS own_level", "inline(levels)"
        )
        .selectExpr(
            *map(quote, keys), "ds", "feature", "int(level <=> own_level) AS value"
        )
    )
