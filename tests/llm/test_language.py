"""Tests for language identification, using held-out texts and a set-based kernel ridge regression reference."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import language, queries
from orderloom.llm.language import (
    NgramConfig,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)


def create_labelled_documents(spark, docs_per_language, num_words, seed):
    rng = random.Random(seed)
    labels = list(SYLLABLES) * docs_per_language
    return create_documents_df(
        spark, [generate_prose(rng, num_words, label) for label in labels], lang=labels
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_labelled_documents(spark, 40, 30, seed=1),
        texts_per_language=25,
        landmarks=30,
    )


def test_identifies_language_of_held_out_documents(spark, data_dirs):
    labelled_docs = collect_sorted_by_id(
        queries.read_documents(spark, data_dirs["sf0.01"])
    )

    rows = collect_sorted_by_id(queries.document_languages(spark, data_dirs["sf0.01"]))

    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 for doc in labelled_docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(rows, labelled_docs)
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs_df = create_labelled_documents(spark, 10, 20, seed=2)
    docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'secret', lang) AS lang"
    ).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted_by_id(queries.document_languages(spark, str(tmp_path)))

    assert [row["lang_pred"] for row in rows] == list(SYLLABLES) * 10


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + size]
            for size in (1, 2)
            for i in range(len(normalized) - size + 1)
        }

    def compute_kernel(rows, columns):
        rows, columns = (
            [extract_ngrams(doc["text"]) for doc in docs] for docs in (rows, columns)
        )
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for b in columns] for a in rows]
        )

    train_df = create_labelled_documents(spark, 3, 4, seed=3)
    test_df = create_documents_df(spark, ["Kari, SCHUNG!", "eauou 12 kato", "verei"])
    train_docs = collect_sorted_by_id(train_df)
    targets = np.array(
        [[doc["lang"] == name for name in SYLLABLES] for doc in train_docs]
    )
    outputs = compute_kernel(
        collect_sorted_by_id(test_df), train_docs
    ) @ np.linalg.solve(
        compute_kernel(train_docs, train_docs) + 0.1 * np.eye(9), targets
    )
    odds = np.exp(language.SHARPNESS * outputs)

    fitted_model = fit_language_model(
        train_df, ridge=0.1, spectrum=NgramConfig(longest_gram=2, bits=20)
    )

    scores = [
        row["score"]
        for row in collect_sorted_by_id(identify_language(test_df, fitted_model))
    ]
    assert scores == pytest.approx(odds.max(axis=1) / (odds.sum(axis=1) + 1), abs=1e-3)


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    valid_text = generate_prose(random.Random(4), 30, "bb")
    texts = [
        None,
        "",
        "12 _ ½ \U0001f600",
        "1 " * 1_500_000 + valid_text,
        valid_text,
        valid_text,
        "語語 слово",
    ]
    docs_df = create_documents_df(
        spark, texts, score=["old"] * 7, lang_pred=[1] * 7, **{"a.b": [None] * 7}
    )

    rows = collect_sorted_by_id(identify_language(docs_df, model))

    assert [row["lang_pred"] for row in rows[:6]] == ["und"] * 3 + ["bb"] * 3
    assert [row["score"] for row in rows[:6]] == pytest.approx(
        [0] * 3 + [rows[4]["score"]] * 3
    )
    assert (
        rows[6]["lang_pred"] in SYLLABLES
        and rows[6]["score"] < 0.4 < 0.95 < rows[4]["score"]
    )
    assert (
        collect_sorted_by_id(filter_by_language(docs_df, model))
        == collect_sorted_by_id(docs_df)[3:6]
    )


def test_ties_resolve_to_first_language(spark):
    weights = np.ones((1 << 16, 2), np.float32)

    rows = collect_sorted_by_id(
        identify_language(
            create_documents_df(spark, ["a"]),
            language.LanguageModel(NgramConfig(), ("x", "y"), weights),
        )
    )

    assert (rows[0]["lang_pred"], rows[0]["score"]) == ("x", pytest.approx(0.5))


def test_learns_rare_language_despite_many_duplicates(spark):
    rng = random.Random(5)
    texts = [generate_prose(rng, 30, "aa")] * 5000 + [
        generate_prose(rng, 30, "cc"),
        None,
        generate_prose(rng, 30, "bb"),
    ]

    fitted_model = fit_language_model(
        create_documents_df(spark, texts, lang=["aa"] * 5000 + ["cc", "dd", None]),
        texts_per_language=3,
    )

    assert fitted_model.languages == ("aa", "cc")


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark, model
):
    empty_df = create_documents_df(spark, [], lang=pa.array([], pa.string()))
    empty_model = fit_language_model(empty_df)
    docs_df = create_documents_df(spark, ["word", "1", None])

    assert {
        (row["lang_pred"], row["score"])
        for row in collect_sorted_by_id(identify_language(docs_df, empty_model))
    } == {("und", 0)}
    assert [
        row["text"]
        for row in collect_sorted_by_id(filter_by_language(docs_df, empty_model))
    ] == ["word"]
    assert collect_sorted_by_id(identify_language(empty_df, model)) == []
