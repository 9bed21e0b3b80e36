"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from orderloom.llm import minhash, queries
from orderloom.llm.components import find_connected_components
from orderloom.llm.minhash import CirculantMinHash, SimilarityConfig
from orderloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from orderloom.sources.scratch import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    run_duckdb_query,
    generate_prose,
    table,
)
from tests.support import assert_same_rows


def compute_reference_groups(texts, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles_a
            and 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def mutate_text(rng, text, num_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_prose(rng, 1, "bb")
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Generate a shuffled corpus for near-duplicate detection.

    Includes large groups of exact and near duplicates, texts around the similarity threshold,
    a chain of successive edits, and texts that share a passage.
    """
    rng = random.Random(1)
    duplicated_text, borderline_text, passage, chain_text = (
        generate_prose(rng, 60) for _ in range(4)
    )
    overlapping_texts = [
        f"{passage} {generate_prose(rng, rng.randint(5, 25))}" for _ in range(70)
    ]
    texts = [
        *[duplicated_text] * 40,
        *(mutate_text(rng, duplicated_text, 1) for _ in range(60)),
        *(mutate_text(rng, borderline_text, rng.randint(1, 4)) for _ in range(70)),
        *(chain_text := mutate_text(rng, chain_text, 2) for _ in range(30)),
        *overlapping_texts,
        *(mutate_text(rng, text, 1) for text in overlapping_texts[:15]),
        *(generate_prose(rng, 30) for _ in range(20)),
    ]
    return rng.sample(texts, len(texts))


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_duckdb_query(
        queries.get_reference_sql("near_duplicate_documents"),
        documents=queries.read_documents(spark, data_dirs["sf0.01"]),
    )

    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dirs["sf0.01"]), expected
    )


@pytest.mark.parametrize("block_size", [7, 400])
def test_groups_match_reference_with_skewed_buckets_at_any_block_size(
    spark, block_size
):
    texts = generate_near_duplicate_corpus()

    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts),
        SimilarityConfig(shingle_words=2),
        block_size=block_size,
    )

    assert_same_rows(groups_df, compute_reference_groups(texts, 2))


def test_handles_edge_case_texts_and_exact_threshold_without_broadcasts(
    spark, no_broadcasts
):
    words = generate_prose(random.Random(2), 104).split()
    long_text = generate_prose(random.Random(3), 300_000)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        " ".join(words),
        at_threshold,
        below_threshold,
        long_text,
        f"new {long_text}",
    ]

    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts, kept=texts, component_id=texts, leader=texts)
    )

    expected = compute_reference_groups(texts, 5)
    assert [kept for *_, kept in expected[-10:]] == [
        True,
        False,
        True,
        True,
        True,
        True,
        False,
        True,
        True,
        False,
    ]
    assert_same_rows(groups_df, expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    ids = [1, 1, 2, 3, 3, None, 4, 5, 6, 6]
    texts = ["a", "a", "A", "b", "a", "a", None, None, "c", "d"]
    docs_df = create_documents_df(
        spark, texts, doc_id=ids, row=["r"] * 10, kept=[False] * 10
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    expected = [(1, "a"), (None, "a"), (4, None), (5, None), (6, "c"), (6, "d")]
    assert_same_rows(deduplicated_df, [(*row, "r", False) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_by_id(drop_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_finds_connected_components_of_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((leaf, 9999) for leaf in range(5000, 5200)),
    ]
    edges_df = table(spark, high=list(map(max, edges)), low=list(map(min, edges)))

    with ScratchDir(spark) as scratch:
        components_df = find_connected_components(edges_df, scratch).frame

        expected = [
            (min_id + offset, min_id)
            for min_id in (0, 1000, 5000)
            for offset in range(1, 200)
        ]
        assert_same_rows(components_df, [*expected, (9999, 5000)])


def test_signature_values_are_minima_of_circularly_shifted_permutation():
    shingles = np.random.default_rng(5).integers(0, 2**64, 1500, np.uint64)
    rng = np.random.RandomState(9)
    size = 1 << minhash.POSITION_BITS
    initial_permutation = rng.permutation(size)
    hash_permutation = rng.permutation(size)
    positions = initial_permutation[shingles >> np.uint64(64 - minhash.POSITION_BITS)]

    hasher = CirculantMinHash(2000, seed=9)

    assert list(hasher.signature(shingles)[:20]) == [
        np.roll(hash_permutation, -shift)[positions].min() for shift in range(20)
    ]
    estimated_jaccard = np.mean(
        hasher.signature(shingles[:1200]) == hasher.signature(shingles[300:])
    )
    assert estimated_jaccard == pytest.approx(0.6, abs=0.04)


def test_lsh_bands_satisfy_configured_miss_rate():
    config = SimilarityConfig()

    assert (1 - 0.8**config.band_rows) ** config.bands <= config.miss_rate
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(percent=0)
