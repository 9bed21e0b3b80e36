"""Secret scan tests using baseline regexes, random tokens and ordinary tokens. All credentials are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.llm import queries
from orderloom.llm.randomness import (
    ENCODING_ALPHABETS,
    run_randomness_tests,
    randomness_p_value,
    benjamini_hochberg_threshold,
)
from orderloom.llm.secret_scan import detect_secrets, mask_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_fuzz_texts,
    table,
)
from tests.support import plan_of

BASELINE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameOrDefault",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "src/main/resources/templates/index",
    "how-to-bake-bread-in-10-easy-steps",
    "12345678901234567890",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "x" * 40,
    "-" * 80,
]


def keys(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def assert_baseline_spans(spark, data_dir):
    docs = collect_sorted_by_id(queries.read_documents(spark, data_dir))
    rows = collect_sorted_by_id(queries.secret_report(spark, data_dir))
    for doc, row in zip(docs, rows, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in BASELINE_RULES.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        ]
        expected = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in BASELINE_RULES
        ] == expected, doc["text"]
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASELINE_RULES] == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_RULES
        ]
    return rows


def test_corpus_spans_match_baseline_and_prose_is_not_flagged_as_random(
    spark, data_dirs
):
    rows = assert_baseline_spans(spark, data_dirs["sf0.01"])

    assert any(row["n_assign"] for row in rows) and not any(
        "random" in row["spans"] for row in rows
    )


def test_fuzzed_text_spans_match_baseline(spark, tmp_path):
    parts = [
        *"::== \"'é\n\U0001f600",
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "AKIA",
        "ABCD2345",
        "0123456789ab",
    ]
    create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *generate_fuzz_texts(parts, 6000)]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    rows = assert_baseline_spans(spark, str(tmp_path))

    assert all(any(row[f"n_{kind}"] for row in rows) for kind in BASELINE_RULES)


def test_random_token_statistics_are_standard_normal_in_every_encoding(spark):
    tokens = [
        key
        for alphabet in ENCODING_ALPHABETS.values()
        for key in keys(alphabet, 200, 400)
    ]

    rows = collect_sorted_by_id(
        create_documents_df(spark, tokens).select(
            "doc_id", run_randomness_tests(col("text")).alias("tests")
        )
    )

    for i, encoding in enumerate(ENCODING_ALPHABETS):
        results = [row["tests"] for row in rows[400 * i :][:400]]
        z_scores = np.array(
            [
                [result[test] for test in ("uniformity", "runs", "serial")]
                for result in results
            ]
        )
        assert np.mean([result["encoding"] == encoding for result in results]) > 0.98
        assert z_scores.mean(axis=0) == pytest.approx([0] * 3, abs=0.2)
        assert z_scores.std(axis=0) == pytest.approx([1] * 3, abs=0.15)


def test_each_randomness_test_detects_its_target_pattern(spark):
    alphabet = ENCODING_ALPHABETS["base62"]
    shuffled = random.Random(1).sample(alphabet, len(alphabet))
    by_class = "".join(
        sorted(shuffled, key=lambda char: (char.isdigit(), char.islower()))
    )
    tokens = [keys("0Az", 62, 1)[0], by_class, alphabet, "not+in_any/alphabet-"]

    skewed, grouped, sequential, mixed = collect_sorted_by_id(
        create_documents_df(spark, tokens).withColumn(
            "text", run_randomness_tests(col("text"))
        )
    )

    assert (
        skewed["text"]["uniformity"] > 5
        and grouped["text"]["runs"] < -5
        and sequential["text"]["serial"] > 5
    )
    assert mixed["text"] is None


def test_p_value_is_lower_tail_of_noncentral_chi_squared(spark):
    docs_df = create_documents_df(spark, keys(ENCODING_ALPHABETS["base64"], 20, 20))
    samples = np.random.default_rng(2).normal(size=(200_000, 3)) + [
        np.sqrt(0.2 * 20),
        0,
        0,
    ]

    rows = docs_df.select(
        run_randomness_tests(col("text")), randomness_p_value(col("text"), 0.2)
    ).collect()

    for (_, *statistics), p_value in rows:
        assert p_value == pytest.approx(
            np.mean((samples**2).sum(axis=1) <= np.square(statistics).sum()), abs=0.005
        )


def test_benjamini_hochberg_threshold_is_largest_significant_p_value(spark):
    p_values_df = table(
        spark, doc_id=[0, 1, 2], chances=[[0.9, 0.03, 0.035, 0.02], [0.03, 0.9], []]
    )

    thresholds = collect_sorted_by_id(
        p_values_df.withColumn(
            "limit", benjamini_hochberg_threshold(col("chances"), 0.05)
        )
    )

    assert [row["limit"] for row in thresholds] == [0.035, None, None]


def test_detection_rate_increases_with_key_length_and_is_zero_for_ordinary_tokens(
    spark,
):
    def compute_detection_rate(tokens):
        rows = collect_sorted_by_id(
            detect_secrets(
                create_documents_df(spark, [f"use {token} here" for token in tokens])
            )
        )
        return np.mean(
            [
                [(s["start"], s["end"]) for s in row["spans"]]
                == [(4, len(row["text"]) - 5)]
                for row in rows
            ]
        )

    def generate_mixed_keys(length):
        return [
            key
            for encoding in ("base32", "base62", "base64url")
            for key in keys(ENCODING_ALPHABETS[encoding], length, 100)
        ]

    assert (
        0.6
        < compute_detection_rate(generate_mixed_keys(20))
        < 0.98
        < compute_detection_rate(generate_mixed_keys(40))
    )
    assert (
        compute_detection_rate(
            [
                f"demo_live_{key}=="
                for key in keys(ENCODING_ALPHABETS["base64"], 42, 100)
            ]
        )
        > 0.95
    )
    assert compute_detection_rate(NON_SECRET_TEXTS) == 0


def test_masking_handles_long_texts_duplicate_rows_and_column_name_collisions(spark):
    (key,), (blob,) = keys(ENCODING_ALPHABETS["base62"], 48, 1), keys(
        ENCODING_ALPHABETS["base64"], 200_000, 1
    )
    cases = {text: text for text in [*EDGE_CASE_TEXTS, "token" + " " * 300_000]} | {
        f"é {key} {key} {blob}.": "é [RANDOM] [RANDOM] [RANDOM].",
        "\U0001f600 Password = hunter22;" * 10_000: "\U0001f600 [ASSIGN];" * 10_000,
    }
    texts = list(cases) * 2

    rows = collect_sorted_by_id(
        mask_secrets(create_documents_df(spark, texts, spans=texts))
    )

    assert [(row["spans"], row["text"]) for row in rows] == list(cases.items()) * 2


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    scanned_df = detect_secrets(
        spark.range(2).selectExpr("string(id) AS text", "id AS spans")
    )

    assert not re.search("Python|Arrow|Exchange", plan_of(scanned_df))
    assert scanned_df.collect() == [("0", []), ("1", [])]


def test_empty_input_returns_no_rows(spark):
    assert detect_secrets(create_documents_df(spark, [])).collect() == []
