"""Tests for PII detection and masking, with plain Python regexes as a baseline. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

from orderloom.llm import queries
from orderloom.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_fuzz_texts,
)
from tests.support import plan_of

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn_check(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def assert_baseline_spans(spark, data_dir):
    docs = collect_sorted_by_id(queries.read_documents(spark, data_dir))
    rows = collect_sorted_by_id(queries.personal_data_report(spark, data_dir))
    kinds_seen = set()
    for doc, row in zip(docs, rows, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in BASELINE_RULES.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match[0])
        ]
        expected_spans = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in BASELINE_RULES
        ] == expected_spans, doc["text"]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASELINE_RULES] == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_RULES
        ]
        kinds_seen |= {span[0] for span in spans}
    assert kinds_seen == set(BASELINE_RULES)


def test_spans_match_baseline_on_documents(spark, data_dirs):
    assert_baseline_spans(spark, data_dirs["sf0.01"])


def test_spans_match_baseline_on_fuzzed_texts(spark, tmp_path):
    fragments = [
        *"..  --@@+()_é\n\U0001f600a07",
        "1.2.",
        "255.",
        "256",
        "0000001",
        "a@b.c",
        "+49 30 ",
        "123456",
        CARD_NUMBER,
    ]
    create_documents_df(
        spark, [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", *generate_fuzz_texts(fragments, 4000)]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    assert_baseline_spans(spark, str(tmp_path))


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        f"paid {CARD_NUMBER}": [("card", 0.7)],
        f"VISA: {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the tracking number": [("card", 0.5)],
        f"discard {CARD_NUMBER}": [("card", 0.7)],
        f"card{' ' * 50}{CARD_NUMBER}": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "Konto BE68 5390 0754 7034 BIC": [("iban", 1.0)],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "12345678Z and 12345678A": [("dni", 0.5)],
        "SÉCURITÉ sociale 1 84 12 76 451 089 46": [("nir", 0.7)],
        "1 84 12 76 451 089 46": [],
        "SSN 219-09-9999, not 666-09-9999": [("ssn", 0.8)],
        "part 219-09-9999": [],
        "call (202) 555-0143": [("tel", 0.6)],
        "sum (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        "On 2024-05-06 at 10:30 we sold 1,200 for 3.50.": [],
    }

    rows = collect_sorted_by_id(detect_pii(create_documents_df(spark, list(expected))))

    assert {
        row["text"]: [(span["kind"], span["score"]) for span in row["spans"]]
        for row in rows
    } == expected


def test_masking_preserves_non_pii_text_and_other_columns(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "\ufeff\U0001f600 a@b.example\ufeffé 10.0.0.1": "\ufeff\U0001f600 [EMAIL]\ufeffé [IP]",
        f"x10.0.0.1@b.example,{CARD_NUMBER}!": "[EMAIL],[CARD]!",
    }
    texts = list(cases) * 2

    rows = collect_sorted_by_id(
        mask_pii(create_documents_df(spark, texts, spans=texts))
    )

    assert [(row["spans"], row["text"]) for row in rows] == list(cases.items()) * 2


def test_masking_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.example" * 20_000,
    ]

    rows = collect_sorted_by_id(mask_pii(create_documents_df(spark, texts)))

    assert [row["text"] for row in rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_detection_plan_has_no_python_udf_or_shuffle(spark):
    result_df = detect_pii(
        spark.range(2).selectExpr("string(id) AS text", "id AS spans")
    )

    assert not re.search("Python|Arrow|Exchange", plan_of(result_df))
    assert result_df.collect() == [("0", []), ("1", [])]


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
