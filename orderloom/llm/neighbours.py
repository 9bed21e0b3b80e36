"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is stored in the partition that a classifier ranks highest for it. A query probes its top-ranked partitions
and is scored exactly against every vector in them. The number of probes is calibrated against brute-force search.

Large partitions are split by second-level classifiers, trained in parallel tasks. Adding vectors therefore increases
the partition count before the partition size, and the fraction of the index scanned per query falls as the index grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import lengths_to_offsets
from orderloom.llm.routing import Router, RouterTree, train_router
from orderloom.session import register_package_by_value, task_count
from orderloom.sources.scratch import ScratchDir

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
CANDIDATE_SCHEMA = "query_id long, probe int, vec_id long, score double"
MATRIX_TYPE = "array<array<float>>"
BRANCH_ROUTER_SCHEMA = f"part int, hidden {MATRIX_TYPE}, hidden_bias array<float>, output {MATRIX_TYPE}, output_bias array<float>"
# Per-task memory limits: vector components per index block or query block, and scores held at once.
BLOCK_COMPONENTS = 1 << 19
SCORES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """The router, the indexed ``rows`` (``vec_id``, ``vector``, ``part``), and the size of each partition."""

    router: RouterTree
    rows: DataFrame
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.router.root.hidden)


def select_valid_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows that are valid for search. Other columns are ignored.

    A row is dropped if its key is null, or if its vector is null, empty or all zeros, or has a null or non-finite
    component. Rows are deduplicated by key, keeping the lexicographically smallest vector.
    """
    vectors = rows.select(
        col(quote(key)).cast("long").alias("vec_id"), col(quote(vector)).alias("vector")
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )
    return (
        vectors.filter(col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    recall: float = 0.95,
    partitions: int = 64,
) -> DataFrame:
    """Find neighbours of the ``is_query`` rows in ``select_valid_vectors`` output. Empty input returns no rows."""
    index = build_index(vectors, partitions=partitions)
    if index is None:
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    queries = index.rows.filter(is_query)
    return search(
        index,
        queries,
        k=k,
        probes=estimate_probes_for_recall(index, queries, k=k, recall=recall),
    )


def build_index(
    vectors: DataFrame,
    *,
    partitions: int = 64,
    partition_rows: int = 2048,
    sample_size: int = 12_000,
) -> PartitionIndex | None:
    """Learn partitions from ``select_valid_vectors`` output and store each vector with its assigned partition.

    Each classifier is trained on at most ``sample_size`` vectors and has at most ``partitions`` classes. A partition
    with more than ``partition_rows`` vectors is split once more, targeting that size. Regardless of input size, the index
    has at most ``partitions`` squared partitions, and at most ``partitions`` + 1 classifiers are sent to tasks.

    A small sample produces fewer partitions, and empty input returns None. Vectors that do not have the most common
    dimension are dropped, because their inner product with the rest is undefined.
    """
    with ScratchDir(vectors.sparkSession) as scratch:
        vectors = scratch.save(vectors)
        dimension_mode = (
            vectors.groupBy(size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
            .first()
        )
        if dimension_mode is None:
            return None
        vectors = vectors.filter(size("vector") == dimension_mode.length)
        sample = _to_matrix(
            vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        coarse_router = RouterTree(train_router(sample, partitions))
        estimated_sizes = (
            np.bincount(coarse_router.homes(sample), minlength=coarse_router.partitions)
            * dimension_mode["count"]
            / len(sample)
        )
        fanouts = np.minimum(
            np.ceil(estimated_sizes / partition_rows), partitions
        ).astype(np.int64)
        # Building a neighbour graph is quadratic in the sample size, so this keeps its cost linear in the partition size.
        sample_limits = np.ceil(sample_size * np.sqrt(fanouts / partitions))
        branches = _train_branch_routers(
            vectors.withColumn("part", _assign_partition(coarse_router)),
            estimated_sizes,
            fanouts,
            sample_limits,
        )
        router = RouterTree(coarse_router.root, branches)
        rows = ScratchDir(vectors.sparkSession).save(
            vectors.withColumn("part", _assign_partition(router))
        )
    return PartitionIndex(router, rows, _count_by_partition(rows, router.partitions))


def estimate_probes_for_recall(
    index: PartitionIndex,
    queries: DataFrame,
    *,
    k: int,
    recall: float,
    sample_size: int = 300,
) -> int:
    """Estimate the minimum number of partitions to probe to reach the target recall.

    Uses a brute-force search of the whole index for at most ``sample_size`` queries.
    """
    num_partitions = index.router.partitions
    with ScratchDir(queries.sparkSession) as scratch:
        sample = scratch.save(
            _filter_matching_dimensions(index, queries)
            .orderBy(xxhash64("vec_id", lit(1)))
            .limit(sample_size)
        )
        probe_ranks = [
            row.probe
            for row in _search_partitions(index, sample, k, num_partitions)
            .select("probe")
            .collect()
        ]
    return (
        int(np.quantile(probe_ranks, recall, method="higher")) + 1
        if probe_ranks
        else num_partitions
    )


def search(
    index: PartitionIndex, queries: DataFrame, *, k: int, probes: int
) -> DataFrame:
    """Return the approximate top ``k`` for each query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries come from ``select_valid_vectors``. The score is the double-precision inner product, with ties broken by the
    smaller id. The indexed vector with the query's own id is excluded. If needed, a query scans more than ``probes``
    partitions, until they contain ``k`` other vectors or the index is exhausted.
    """
    return _search_partitions(
        index, _filter_matching_dimensions(index, queries), k, probes
    ).select("query_id", "rank", "vec_id", "score")


def _train_branch_routers(
    rows: DataFrame,
    estimated_sizes: np.ndarray,
    fanouts: np.ndarray,
    sample_limits: np.ndarray,
) -> dict[int, Router]:
    """Train a router for each partition with a fanout above 1, on a sample capped at that partition's limit.

    Pre-sampling based on ``estimated_sizes`` filters out nearly all unused vectors before the shuffle.
    """
    if fanouts.max() <= 1:
        return {}

    def train_branch(sample: pa.Table) -> pa.Table:
        partition_id = sample["part"][:1]
        router = train_router(
            _to_matrix(sample.sort_by("vec_id")["vector"].combine_chunks()),
            fanouts[partition_id[0].as_py()],
        )
        weights = {
            name: pa.array([list(values)]) for name, values in vars(router).items()
        }
        return pa.table({"part": partition_id, **weights})

    def deserialize_router(branch: Row) -> Router:
        return Router(*(np.array(values, np.float32) for values in branch[1:]))

    partition_id = col("part")
    sample_key = xxhash64("vec_id", lit(2)) / 2.0**64 + 0.5
    fractions = np.where(
        fanouts > 1, sample_limits / np.maximum(estimated_sizes, 1), 0.0
    )
    presampled = rows.filter(sample_key < lit(fractions)[partition_id]).repartition(
        task_count(rows.sparkSession), "part"
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(sample_key, "vec_id")
    )
    samples = presampled.withColumn("place", row_number).filter(
        col("place") <= lit(sample_limits)[partition_id]
    )
    return {
        branch.part: deserialize_router(branch)
        for branch in samples.groupBy("part")
        .applyInArrow(train_branch, BRANCH_ROUTER_SCHEMA)
        .collect()
    }


def _search_partitions(
    index: PartitionIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Split each partition's vectors and queries into bounded blocks, score all block pairs and keep each query's top ``k``."""
    sizes = index.sizes
    probe_partitions = posexplode(
        _select_probe_partitions(index.router, sizes, k, probes)
    ).alias("probe", "part")
    routed_queries = queries.select(
        col("vec_id").alias("query_id"), col("vector").alias("query"), probe_partitions
    )
    block_rows = max(1, BLOCK_COMPONENTS // index.dimensions)
    num_index_blocks = _partition_block_count(sizes, block_rows)
    num_query_blocks = _partition_block_count(
        _count_by_partition(routed_queries, len(sizes)), block_rows
    )
    indexed_vectors = index.rows.select(
        "*",
        pmod(xxhash64("vec_id"), num_index_blocks).alias("stored_block"),
        explode(sequence(lit(0), num_query_blocks - 1)).alias("visit_block"),
    )
    routed_queries = routed_queries.select(
        "*",
        pmod(xxhash64("query_id"), num_query_blocks).alias("visit_block"),
        explode(sequence(lit(0), num_index_blocks - 1)).alias("stored_block"),
    )
    cogroup_keys = ("part", "stored_block", "visit_block")
    num_tasks = task_count(queries.sparkSession)
    routed_queries, indexed_vectors = (
        df.repartition(num_tasks, *cogroup_keys).groupBy(*cogroup_keys)
        for df in (routed_queries, indexed_vectors)
    )
    candidates = routed_queries.cogroup(indexed_vectors).applyInArrow(
        lambda query_block, index_block: _rerank(query_block, index_block, k),
        CANDIDATE_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _rerank(query_block: pa.Table, index_block: pa.Table, k: int) -> pa.Table:
    query_ids = query_block["query_id"].to_numpy()
    vec_ids = index_block["vec_id"].to_numpy()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(query_ids) and len(vec_ids):
        queries = _to_matrix(query_block["query"].combine_chunks())
        vectors = _to_matrix(index_block["vector"].combine_chunks())
        results += _top_k_pairs(queries, query_ids, vectors, vec_ids, k)
    query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
    probe_ranks = query_block["probe"].to_numpy()[query_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "probe": probe_ranks,
            "vec_id": vec_ids[vector_idx],
            "score": scores,
        }
    )


def _top_k_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, vector indices and scores for each query's top ``k`` vectors.

    Matrix multiplication can round identical pairs differently depending on their position. It is therefore only used
    to shortlist candidates, with a tolerance for rounding error; these are then rescored component by component.
    """
    score_bounds = np.abs(queries) @ np.abs(vectors).max(axis=0)
    tolerances = 4 * queries.shape[1] * np.finfo(float).eps * score_bounds
    batch_size = max(1, SCORES_AT_ONCE // len(vectors))
    kth = max(0, len(vectors) - k)
    query_components = queries.T.copy()
    vector_components = vectors.T.copy()
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        non_self_mask = query_ids[batch, None] != vec_ids
        approx_scores = np.where(non_self_mask, queries[batch] @ vectors.T, -np.inf)
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, kth] - tolerances[batch]
        )
        query_idx, vector_idx = np.nonzero(
            non_self_mask & (approx_scores >= thresholds[:, None])
        )
        query_idx += start
        scores = sum(
            q[query_idx] * v[vector_idx]
            for q, v in zip(query_components, vector_components)
        )
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield query_idx[top_k], vector_idx[top_k], scores[top_k]


def _assign_partition(router: RouterTree) -> Column:
    """Return the index partition id for the ``vector`` column."""

    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.homes(_to_matrix(vectors)))

    register_package_by_value()
    return arrow_udf(predict_partition, "int")("vector")


def _select_probe_partitions(
    router: RouterTree, sizes: np.ndarray, k: int, probes: int
) -> Column:
    """Return the top ``probes`` partitions for ``vector``, extended until they contain more than ``k`` vectors."""
    batch_size = max(1, SCORES_AT_ONCE // len(sizes))

    def route(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors))
        probe_counts = np.maximum(
            probes, (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1
        )
        probe_mask = np.arange(len(sizes)) < probe_counts[:, None]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32),
            ranking[probe_mask],
        )

    def route_in_batches(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                route(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    register_package_by_value()
    return arrow_udf(route_in_batches, "array<int>")("vector")


def _filter_matching_dimensions(index: PartitionIndex, queries: DataFrame) -> DataFrame:
    return queries.select("vec_id", "vector").filter(size("vector") == index.dimensions)


def _count_by_partition(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition_id, 0) for partition_id in range(partitions)])


def _partition_block_count(counts: np.ndarray, block_rows: int) -> Column:
    return lit(np.maximum(1, -(-counts // block_rows)).astype(np.int64))[col("part")]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
