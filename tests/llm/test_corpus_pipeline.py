"""Tests for the corpus pipeline, using a corpus with test cases for every stage. All PII is synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of 60 clean documents plus edge cases.

    The ``kept`` column names the stage expected to drop each document, if any. Its name
    deliberately collides with a column used by the pipeline.
    """
    rng = random.Random(1)
    clean_rows = [
        (generate_prose(rng, 100, label), label, f"host{n % 10}", None)
        for n, label in enumerate(list(SYLLABLES) * 20)
    ]
    edge_case_rows = [
        (
            f"{generate_prose(rng, 30)} ann@mail.example {generate_prose(rng, 30)}",
            "aa",
            "host1",
            None,
        ),
        (generate_prose(rng, 40_000), None, None, None),
        (None, None, None, "language"),
        ("1 2 3 4 5 6 7 8 9 10 11", "aa", "host2", "language"),
        ("слово и дело " * 9, None, "host3", "language"),
        (generate_prose(rng, 9), "aa", "host4", "quality"),
        (f"{generate_prose(rng, 10)} " * 5, "aa", "host5", "quality"),
        *(
            (generate_prose(rng, 40).replace(" ", "## "), "aa", "farm", "quality")
            for _ in range(20)
        ),
        (generate_prose(rng, 40), "aa", "farm", "quality"),
        (clean_rows[0][0].upper(), "aa", "host6", "near_duplicates"),
        (f"{clean_rows[3][0]} kari", "aa", "host7", "near_duplicates"),
    ]
    texts, labels, hosts, drop_stages = map(list, zip(*clean_rows, *edge_case_rows))
    return create_documents_df(
        spark,
        texts,
        lang=labels,
        source=hosts,
        n_chars=pa.nulls(len(texts), pa.int64()),
        kept=drop_stages,
    )


def get_expected_clean_texts(corpus):
    clean_docs = collect_sorted_by_id(corpus.filter("kept IS NULL"))
    return {
        doc["doc_id"]: doc["text"].replace("ann@mail.example", "[EMAIL]")
        for doc in clean_docs
    }


def test_each_stage_drops_only_expected_documents(spark, corpus, tmp_path):
    docs_df, input_docs = corpus.union(
        corpus.filter("doc_id = 5")
    ), collect_sorted_by_id(corpus)
    completed_stages = set()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        completed_stages.add(name)
        assert docs_df.dtypes == corpus.dtypes
        assert {doc["doc_id"] for doc in collect_sorted_by_id(docs_df)} == {
            doc["doc_id"] for doc in input_docs if doc["kept"] not in completed_stages
        }

    texts = get_expected_clean_texts(corpus).values()
    assert [(doc["text"], doc["n_chars"]) for doc in collect_sorted_by_id(docs_df)] == [
        (text, len(text)) for text in texts
    ]


def test_run_packs_filtered_and_masked_texts(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )

    token_counts = Counter()
    for chunk in collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path))):
        token_counts[chunk["doc_id"]] += chunk["length"]

    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in get_expected_clean_texts(corpus).items()
    }


def test_interrupted_build_resumes_and_writes_token_ids(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    def raise_interrupt(*_):
        raise InterruptedError

    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    original_stages = corpus_pipeline.STAGES
    argv = [str(tmp_path), f"{tmp_path}/built"]
    failing_stages = [(name, raise_interrupt) for name, _ in original_stages]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    # Simulate a partial file left by an attempt that was killed mid-write.
    partial_file = tmp_path / "built" / "near_duplicates" / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main(argv)

    report = json.loads(capsys.readouterr().out)
    texts = get_expected_clean_texts(corpus).values()
    sequences = collect_sorted_by_id(
        spark.read.parquet(report["sequences"]["path"]), "sequence_id"
    )
    stored_ids = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), "<u4"
    )
    assert sorted(stored_ids) == sorted(
        token_id
        for text in texts
        for token_id in [*tokenizer.encode(text).ids, queries.EOS_TOKEN_ID]
    )
    assert (
        max(sequence["length"] for sequence in sequences) == queries.MAX_SEQUENCE_LENGTH
    )
    assert report["personal_data"]["rows"] == len(texts) and partial_file.exists()


def test_empty_input_returns_no_chunks(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
