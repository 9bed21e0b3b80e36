"""Lookup join shared by all jobs: a broadcast join if the lookup is small enough, else a salted sort-merge join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from orderloom.functions.sql import is_in, quote_identifiers, quote
from orderloom.session import task_count
from orderloom.sources.sizes import SizedFrame, measure

BROADCAST_SETTING = "spark.orderloom.broadcastBytes"
BROADCAST_BYTES = 64 << 20
KEY_SAMPLE_FRACTION = 0.05
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 4


def fits_broadcast(side: SizedFrame) -> bool:
    """Return whether a join side is within the broadcast threshold.

    If its size is only an upper bound and exceeds the threshold, measure the actual size, which may avoid a shuffle.
    """
    threshold = int(
        side.frame.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return side.size_bytes <= threshold or (
        side.is_bound and threshold > 0 and measure(side.frame).size_bytes <= threshold
    )


def size_aware_join(
    left_df: DataFrame,
    right: SizedFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join on columns that have the same names and types on both sides, keeping the key columns of ``left_df``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The keys in ``left_df`` may be arbitrarily skewed.
    """
    key_aliases = {key: f"_other_key_{index}" for index, key in enumerate(join_keys)}
    right_df = right.frame.withColumnsRenamed(key_aliases)
    conditions = [
        f"{quote(key)} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    if fits_broadcast(right):
        right_df = broadcast(right_df)
    else:
        left_df, right_df = _salt_hot_keys(left_df, right_df, key_aliases)
        conditions.append("_salt = _other_salt")
    return left_df.join(right_df, expr(" AND ".join(conditions)), how).drop(
        "_salt", "_other_salt", *key_aliases.values()
    )


def _salt_hot_keys(
    left_df: DataFrame, right_df: DataFrame, key_aliases: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys to distribute them across all tasks.

    The salt is derived from the input partition ID, so even identical rows are spread out.
    """
    num_tasks = task_count(left_df.sparkSession)
    num_salts = SALTS_PER_TASK * num_tasks
    left_hash = f"xxhash64({quote_identifiers(key_aliases)})"
    right_hash = f"xxhash64({quote_identifiers(key_aliases.values())})"
    hot_keys = _find_hot_keys(left_df.selectExpr(f"{left_hash} AS key"), num_tasks)
    left_salt = f"if({is_in(left_hash, hot_keys)}, spark_partition_id() % {num_salts}, 0) AS _salt"
    right_salts = f"explode(sequence(0, if({is_in(right_hash, hot_keys)}, {num_salts - 1}, 0))) AS _other_salt"
    return left_df.selectExpr("*", left_salt), right_df.selectExpr(
        "*", right_salts
    ).hint("merge")


def _find_hot_keys(keys_df: DataFrame, num_tasks: int) -> list[int]:
    """Return the keys with over half the average row count per task. There are always fewer than ``2 * num_tasks``.

    Counts come from a sample, which affects only partitioning, never the join result.
    """
    counts_df = keys_df.sample(KEY_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    hot_keys_df = counts_df.filter(
        col("count") * 2 * num_tasks > counts_df.agg(F.sum("count")).scalar()
    )
    return [row.key for row in hot_keys_df.collect()]
