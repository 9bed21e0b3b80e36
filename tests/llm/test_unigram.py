"""Unigram encoding tests: parity with brute-force segmentation and the SentencePiece library, and exact round trips."""

from __future__ import annotations

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderloom.llm import queries
from orderloom.llm.double_array import DoubleArrayTrie
from orderloom.llm.piece_model import NORMAL, UNKNOWN, SentencePieceModel
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.unigram import ViterbiEncoder, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_fuzz_texts,
    table,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))


def build_small_model(scores):
    return SentencePieceModel(
        ("<unk>", *scores),
        (0.0, *scores.values()),
        (UNKNOWN, *[NORMAL] * len(scores)),
        False,
    )


def serialize_unigram_model(model):
    """Serialize a unigram model to protobuf with byte fallback and identity normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )
        for piece, score, kind in zip(model.pieces, model.scores, model.kinds)
    )
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    )


def test_trie_matches_brute_force_substring_search():
    rng = random.Random(1)
    alphabet = [0, 1, 97, 128, 255]
    keys = {
        bytes(rng.choices(alphabet, k=rng.randint(1, 5))): value for value in range(600)
    }
    data = bytes(rng.choices([*alphabet, 7], k=400))

    matches = DoubleArrayTrie(keys).find_all(
        np.frombuffer(data, np.uint8), np.arange(390), np.full(390, 390)
    )

    expected_spans = [
        (start, end)
        for start in range(390)
        for end in range(start + 1, 391)
        if data[start:end] in keys
    ]
    assert sorted(zip(*matches)) == [
        (start, end, keys[data[start:end]]) for start, end in expected_spans
    ]


def test_viterbi_finds_most_probable_segmentation():
    rng = random.Random(2)
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in [*"abé", *filter(None, generate_fuzz_texts("abé", 40, 5))]
    }
    texts = generate_fuzz_texts("abé", 200, 11)
    small_model = build_small_model(scores)

    def score_segmentations(text):
        prefixes = filter(text.startswith, scores)
        return [
            scores[piece] + suffix_score
            for piece in prefixes
            for suffix_score in score_segmentations(text[len(piece) :])
        ] or [0]

    for text, encoded in zip(
        texts, ViterbiEncoder(small_model)(pa.array(texts)).to_pylist()
    ):
        ids = np.frombuffer(encoded, "<u4")
        assert "".join(small_model.pieces[piece_id] for piece_id in ids) == text
        assert sum(small_model.scores[piece_id] for piece_id in ids) == pytest.approx(
            max(score_segmentations(text))
        )


def test_unigram_ids_match_sentencepiece(spark, model, tmp_path, data_dirs):
    # Multiples of 1/64 sum exactly in SentencePiece's float32 arithmetic, so both implementations see the same ties.
    rounded_model = SentencePieceModel(
        model.pieces,
        tuple(round(score * 64) / 64 for score in model.scores),
        model.kinds,
    )
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(rounded_model))
    texts = [
        doc["text"]
        for doc in collect_sorted_by_id(
            queries.read_documents(spark, data_dirs["sf0.001"])
        )
    ]
    texts += generate_fuzz_texts(
        [*"     \n\t.,1é語\U0001f600\U00013000", "the", "ing", "<s>", "<0x41>"], 1000
    )

    rows = collect_sorted_by_id(
        encode_pieces(
            create_documents_df(spark, texts),
            SentencePieceModel.load(tmp_path / "unigram.model"),
        )
    )

    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    assert [row["ids"] for row in rows] == processor.encode(texts, num_threads=1)


def test_documents_round_trip_and_decode_with_sentencepiece(spark, data_dirs):
    docs = collect_sorted_by_id(queries.read_documents(spark, data_dirs["sf0.01"]))

    rows = collect_sorted_by_id(
        queries.piece_encoded_documents(spark, data_dirs["sf0.01"])
    )

    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    )
    assert [processor.decode(row["ids"]) for row in rows] == [
        doc["text"] for doc in docs
    ]
    assert all(row["round_trip"] for row in rows)
    assert sum(row["n_tokens"] for row in rows) <= sum(
        len(processor.encode(doc["text"])) for doc in docs
    )


def test_edge_case_long_and_duplicate_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS * 2, " ", "  lead", "▁", "a" * 30_000, "word " * 600_000]

    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(create_documents_df(spark, texts, ids=texts), model),
            model,
            into="again",
        )
    )

    assert [row["again"] for row in rows] == [text or "" for text in texts]
    assert [row["ids"] for row in rows[:2]] == [[], []]


def test_handles_ties_cross_word_pieces_and_missing_byte_fallback(spark):
    small_model = build_small_model({"a": -1.0, "aa": -2.0, "▁": -1.0, "a▁a": -1.5})

    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(
                create_documents_df(spark, ["aaa", "a a", " é"]), small_model
            ),
            small_model,
        )
    )

    assert [(row["ids"], row["text"]) for row in rows] == [
        ([1, 2], "aaa"),
        ([4], "a a"),
        ([3, 0], " \ufffd"),
    ]


def test_decodes_null_special_and_invalid_ids_without_error(spark, model):
    the_id = model.pieces.index("▁the")
    lead_byte_id = model.pieces.index("<0xC3>")
    id_lists = [None, [], [1, the_id, the_id, 2], [-1, None, 10**6, 0], [lead_byte_id]]

    rows = collect_sorted_by_id(
        decode_pieces(table(spark, doc_id=list(range(5)), ids=id_lists), model)
    )

    assert [row["text"] for row in rows] == ["", "", "the the", "\ufffd" * 4, "\ufffd"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
