"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from orderloom.operators.joins import size_aware_join
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame, size_metrics


def find_connected_components(edges_df: DataFrame, scratch: ScratchDir) -> SizedFrame:
    """Reduce (``high``, ``low``) edges to a single edge from each non-root node to the minimum id in its component.

    In each iteration, a node picks its smallest neighbour as its parent, links to its grandparent (pointer jumping),
    and reattaches its other neighbours to its parent. Paths shrink by a fraction of their length per iteration.
    High-degree nodes only go through partial aggregations or skew-aware joins, and every iteration is checkpointed to
    the scratch directory.
    """
    current_edges = scratch.save_measured(edges_df)
    n_changed = current_edges.rows
    while n_changed:
        parents_df = current_edges.frame.groupBy("high").agg(
            F.min("low").alias("parent")
        )
        joined_df = current_edges.frame
        for endpoint in ("high", "low"):
            lookup = current_edges.narrowed(
                parents_df.toDF(endpoint, f"{endpoint}_parent")
            )
            joined_df = size_aware_join(
                joined_df, lookup, [endpoint], nulls_match=False
            )
        rewired_df = joined_df.selectExpr(
            "if(low = high_parent, high, high_parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )
        next_edges_df = (
            rewired_df.filter("one != other")
            .groupBy(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            )
            .agg(F.max("moved").alias("moved"))
        )
        saved_df, metrics = scratch.save_observed(
            next_edges_df,
            count_if("moved").alias("moved"),
            *size_metrics(edges_df.schema),
        )
        current_edges = SizedFrame(
            saved_df.drop("moved"), metrics["rows"], metrics["size_bytes"]
        )
        n_changed = metrics["moved"]
    return current_edges
