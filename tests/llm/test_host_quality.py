"""Tests for host filtering and quality signals, checked against reference SQL and hand-computed values."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderloom.llm import queries
from orderloom.llm.host_quality import (
    apply_host_scores,
    apply_quality_rules,
    estimate_prior,
    extract_host,
    score_hosts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    run_duckdb_query,
    generate_fuzz_texts,
    generate_prose,
    table,
)
from tests.support import assert_same_rows

GOOD_TEXT = generate_prose(random.Random(1), 20)
SPAM_TEXT = GOOD_TEXT.replace(" ", "$$ ")


def assert_matches_reference(spark, data_dir):
    expected = run_duckdb_query(
        queries.get_reference_sql("host_quality_verdicts"),
        documents=queries.read_documents(spark, data_dir),
    )
    assert_same_rows(queries.host_quality_verdicts(spark, data_dir), expected)


def test_query_matches_reference_sql(spark, data_dirs):
    assert_matches_reference(spark, data_dirs["sf0.01"])


@pytest.mark.parametrize("count", [0, 300])
def test_query_matches_reference_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, count
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(
            ["a b c ", "a b c\n", "é\n", "\r\n", " \n", "#", "\x0b", "\u00a0"], 300
        ),
    ][:count]
    sources = pa.array(
        random.Random(2).choices(["a", "b", "c", None], k=count), pa.string()
    )
    create_documents_df(spark, texts, source=sources).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert_matches_reference(spark, str(tmp_path))


def test_signals_match_hand_computed_values(spark):
    texts = ["a b c d e f\n \na b c d e f\n \n<é> z", "go " * 1_000_000, None]

    signals_df = apply_quality_rules(create_documents_df(spark, texts)).drop(
        "doc_id", "text", "failed_rules"
    )

    assert_same_rows(
        signals_df,
        [
            (14, 16, 2, 1, 12, True),
            (10**6, 2 * 10**6, 0, 0, 10**6, True),
            (0, 0, 0, 0, 0, True),
        ],
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_rejects_entire_large_low_quality_host_but_keeps_small_sample_host(
    spark, request, joins
):
    request.getfixturevalue(joins)
    counts = {f"fair{n}": (45, 5) for n in range(60)} | {
        "farm": (40, 160),
        "unlucky": (1, 2),
        None: (1, 30),
    }
    rows = [
        (host, text)
        for host, (good_count, spam_count) in counts.items()
        for text in [GOOD_TEXT] * good_count + [SPAM_TEXT] * spam_count
    ]
    hosts, texts = map(list, zip(*rows, ("fair0", "short")))
    checked_df = apply_quality_rules(
        create_documents_df(
            spark, texts, source=hosts, kept=hosts, host=texts, n_words=texts, row=hosts
        )
    )

    scored_df = apply_host_scores(checked_df, score_hosts(checked_df))

    assert_same_rows(
        scored_df.filter("NOT kept").groupBy("source").count(),
        [("farm", 200), ("fair0", 1)],
    )
    assert scored_df.filter("host = text AND row <=> source").count() == len(texts)


def test_estimate_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))

    prior = estimate_prior(table(spark, documents=doc_counts, failures=failures))

    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_keeps_host_at_exact_threshold(spark):
    checked_df = apply_quality_rules(
        create_documents_df(spark, [GOOD_TEXT, SPAM_TEXT], source=["only"] * 2)
    )

    assert [
        row["kept"]
        for row in collect_sorted_by_id(
            apply_host_scores(checked_df, score_hosts(checked_df))
        )
    ] == [True, True]


def test_extracts_host_from_url(spark):
    urls_df = create_documents_df(
        spark,
        ["https://WWW.Example.com:80/a?b", "http://m.example.net", "no url", None],
    )

    hosts = collect_sorted_by_id(urls_df.withColumn("host", extract_host(col("text"))))

    assert [row["host"] for row in hosts] == [
        "example.com",
        "m.example.net",
        None,
        None,
    ]
