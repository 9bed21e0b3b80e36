"""Tests for nearest neighbour search, checked against brute-force results."""

from __future__ import annotations

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderloom.llm import neighbours, queries, routing
from orderloom.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    estimate_probes_for_recall,
    search,
    select_valid_vectors,
)
from tests.llm.corpus import collect_sorted_by_id, table
from tests.support import assert_same_rows


def create_vectors_df(spark, matrix):
    return select_valid_vectors(
        table(spark, vec_id=list(range(len(matrix))), embedding=matrix.tolist())
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + rng.normal(
        0, 0.3, (count, 16)
    )


def compute_exact_neighbours(matrix, k):
    scores = {
        query_id: (matrix * matrix[query_id]).sum(axis=1)
        for query_id in range(0, len(matrix), 20)
    }
    return {
        query_id: [
            vec_id for vec_id in np.argsort(-row, kind="stable") if vec_id != query_id
        ][:k]
        for query_id, row in scores.items()
    }


def collect_neighbours(result_df, matrix):
    neighbours_by_query = defaultdict(list)
    for row in collect_sorted_by_id(result_df, "rank"):
        neighbours_by_query[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
        assert row["score"] == pytest.approx(
            matrix[row["query_id"]] @ matrix[row["vec_id"]], abs=1e-12
        )
    return neighbours_by_query


def compute_recall(result_df, matrix, k):
    actual = collect_neighbours(result_df, matrix)
    expected = compute_exact_neighbours(matrix, k)
    assert {query_id: len(ids) for query_id, ids in actual.items()} == dict.fromkeys(
        expected, k
    )
    return np.mean(
        [
            len(set(ids) & set(actual[query_id])) / k
            for query_id, ids in expected.items()
        ]
    )


def test_query_recall_is_at_least_90_percent(spark, data_dirs):
    embedding_rows = collect_sorted_by_id(
        queries.read_table(spark, data_dirs["sf0.1"], "embeddings"), "vec_id"
    )

    result_df = queries.embedding_neighbours(spark, data_dirs["sf0.1"])

    assert (
        compute_recall(
            result_df, np.array([row["embedding"] for row in embedding_rows]), 20
        )
        >= 0.9
    )


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    matrix = generate_clustered_vectors(4000)
    index = build_index(
        create_vectors_df(spark, matrix), partitions=32, sample_size=1500
    )
    queries_df = index.rows.filter("vec_id % 20 = 0")

    probes = estimate_probes_for_recall(
        index, queries_df, k=10, recall=0.95, sample_size=100
    )

    assert (
        probes <= 8
        and index.sizes.sum() == 4000
        and index.sizes.max() < 2.5 * index.sizes.mean()
    )
    assert (
        compute_recall(search(index, queries_df, k=10, probes=probes), matrix, 10)
        >= 0.9
    )
    assert compute_recall(search(index, queries_df, k=400, probes=1), matrix, 400) > 0


def test_splitting_large_partitions_halves_comparisons_at_same_recall(spark):
    matrix = generate_clustered_vectors(6000)
    comparison_counts = []
    for partition_rows in (6000, 100):
        index = build_index(
            create_vectors_df(spark, matrix),
            partitions=6,
            partition_rows=partition_rows,
            sample_size=600,
        )
        queries_df = index.rows.filter("vec_id % 20 = 0")
        probes = estimate_probes_for_recall(
            index, queries_df, k=10, recall=0.95, sample_size=100
        )
        comparison_counts.append(
            index.sizes[index.router.ranking(matrix[::20])[:, :probes]].sum()
        )

    assert (len(index.sizes), index.sizes.sum()) == (36, 6000)
    assert comparison_counts[1] < comparison_counts[0] / 2
    assert (
        compute_recall(search(index, queries_df, k=10, probes=probes), matrix, 10)
        >= 0.9
    )


def test_splitting_partition_with_duplicates_preserves_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SCORES_AT_ONCE", 50)
    matrix = generate_clustered_vectors(900)
    matrix[::3] = matrix[0]
    index = build_index(
        create_vectors_df(spark, matrix), partitions=4, partition_rows=200
    )

    result_df = search(
        index, index.rows.filter("vec_id % 20 = 0"), k=20, probes=len(index.sizes)
    )

    assert 0 < len(index.router.branches) < 4
    assert collect_neighbours(result_df, matrix) == compute_exact_neighbours(matrix, 20)


def test_router_separates_nearly_parallel_vectors():
    points = 1 + generate_clustered_vectors(2000) / 100

    partition_ids = routing.RouterTree(routing.train_router(points, 8)).homes(points)

    graph = routing.build_knn_graph(routing.normalize_vectors(points), 10)
    assert np.bincount(partition_ids).max() < 1.5 * 250
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_duplicate_vectors_span_blocks_and_ties_break_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 16 * 25)
    matrix = generate_clustered_vectors(900)
    matrix[::3] = matrix[0]
    index = build_index(create_vectors_df(spark, matrix), partitions=4)

    result_df = search(index, index.rows.filter("vec_id % 20 = 0"), k=20, probes=4)

    assert collect_neighbours(result_df, matrix) == compute_exact_neighbours(matrix, 20)


def test_drops_invalid_vectors_and_deduplicates_by_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    ids = [0, 0, 1, 1, 2, 3, None, *range(20, 160, 20)]
    embeddings = [
        [1.0, 0.0],
        [1.0, 0.0],
        [-2.0, 5.0],
        [9.0, 9.0],
        [3.0, 1.0],
        [3.0, 1e-30],
        [9.0, 9.0],
        *invalid_embeddings,
    ]
    embeddings_df = table(
        spark, vec_id=ids, embedding=embeddings, vector=ids, part=ids, score=ids
    )

    result_df = find_nearest_neighbours(
        select_valid_vectors(embeddings_df), col("vec_id") % 20 == 0
    )

    assert_same_rows(result_df, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -2.0)])


@pytest.mark.parametrize(
    "ids", [[], [0], [1, 2]], ids=["no vectors", "no candidates", "no queries"]
)
def test_returns_no_rows_without_queries_or_candidates(spark, ids):
    embeddings = pa.array([[1.0]] * len(ids), pa.list_(pa.float32()))
    vectors_df = select_valid_vectors(
        table(spark, vec_id=pa.array(ids, pa.int64()), embedding=embeddings)
    )

    result_df = find_nearest_neighbours(vectors_df, col("vec_id") == 0)

    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = routing.normalize_vectors(generate_clustered_vectors(2000)).astype(
        np.float32
    )
    graph = routing.build_knn_graph(points, 10)

    partition_ids = routing.partition_graph(points, graph, 8, np.random.RandomState(0))

    assert np.bincount(partition_ids).max() <= np.ceil(routing.MAX_IMBALANCE * 250)
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1
