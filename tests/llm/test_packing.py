"""Tests for tokenization and sequence packing, checked against the tokenizer and a naive best-two-fit reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries, tokens
from orderloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from orderloom.llm.tokens import build_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_fuzz_texts,
    table,
)


def reference_token_ids(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_pieces(token_ids, capacity):
    """Return the start offset and serialized token IDs of each chunk, after appending the EOS token."""
    boundaries = [0, *range(len(token_ids) + 1, 0, -capacity)[::-1]]
    return [
        (start, np.array([*token_ids, 2][start:end], "<u4").tobytes())
        for start, end in pairwise(boundaries)
    ]


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths), []
    while remaining:
        current_bin = []
        while candidates := [
            length for length in remaining if sum(current_bin) + length <= capacity
        ]:
            current_bin.append(max(candidates))
            remaining.remove(current_bin[-1])
        while len(current_bin) > 1:
            available_space = capacity - sum(current_bin) + min(current_bin)
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if min(current_bin) < sum(pair) <= available_space
            ]
            if not pairs:
                break
            remaining.append(current_bin.pop(current_bin.index(min(current_bin))))
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(remaining.pop(remaining.index(length)))
        bins.append(sorted(current_bin))
    return sorted(bins)


def pack_lengths(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return sorted(
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    )


def collect_sequence_lengths(rows, capacity):
    """Return sorted chunk lengths per sequence, asserting chunks are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sum(sequences[row["sequence_id"]])
            <= capacity - row["length"]
        )
        sequences[row["sequence_id"]].append(row["length"])
    return sorted(map(sorted, sequences.values()))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 200_000)
    fragments = [
        *"    ..,,'\n\t\r\x1c\u0085\u00a0\u2003\u3000×÷1é語\U0001f600",
        *"the s ll Ωά яß <|endoftext|>".split(),
    ]
    codepoint_texts = [
        f"a {chr(codepoint)}b{chr(codepoint)}." for codepoint in range(1, 0x500)
    ]
    word_boundary_texts = generate_fuzz_texts("aS \n\n\r.!?:;'1\u0085", 3000)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *generate_fuzz_texts(fragments, 3000),
        *word_boundary_texts,
        *codepoint_texts,
    ]
    encode = build_encoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"))

    encoded = [
        ids
        for start in range(0, len(texts), 300)
        for ids in encode(pa.array(texts)[start : start + 300]).to_pylist()
    ]

    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(texts, name)


def test_best_two_fit_replaces_smallest_chunk_with_pair():
    assert pack_lengths([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(40))
def test_histogram_packing_matches_per_chunk_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, rng.choice([25, 51])), rng.randint(1, 12)), k=60
    )

    assert pack_lengths(lengths, 50) == reference_best_two_fit(lengths, 50)


def test_all_documents_are_chunked_and_packed_efficiently(spark, data_dirs):
    docs = collect_sorted_by_id(queries.read_documents(spark, data_dirs["sf0.01"]))
    expected = [
        (doc["doc_id"], chunk_index, start, len(data) // 4, zlib.crc32(data))
        for doc, token_ids in zip(
            docs, reference_token_ids(doc["text"] for doc in docs)
        )
        for chunk_index, (start, data) in enumerate(reference_pieces(token_ids, 1024))
    ]

    rows = collect_sorted_by_id(queries.packed_documents(spark, data_dirs["sf0.01"]))

    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert (
        len(collect_sequence_lengths(rows, 1024))
        < 1.02 * sum(row["length"] for row in rows) / 1024
    )


def test_packing_round_trips_edge_case_texts_duplicates_and_null_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        "long " * 20_000,
        "twin",
        "twin",
        "nameless",
    ]
    doc_ids = [*range(len(texts) - 3), 77, 77, None]
    docs_df = create_documents_df(
        spark, texts, doc_id=doc_ids, length=[0] * len(texts), piece=["x"] * len(texts)
    )
    chunks_df = tokenize_and_chunk(
        docs_df,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        capacity=16,
        end_id=2,
    )

    packed_df = pack_chunks(chunks_df, capacity=16)

    rows = collect_sorted_by_id(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_sorted_by_id(assemble_sequences(packed_df), "length")
    }
    actual = Counter(
        (
            row["doc_id"],
            row["start"],
            sequences[row["sequence_id"]]["ids"][4 * row["offset"] :][
                : 4 * row["length"]
            ],
        )
        for row in rows
    )
    assert actual == Counter(
        (doc_id, *chunk)
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
        for chunk in reference_pieces(token_ids, 16)
    )
    assert sorted(row["length"] for row in sequences.values()) == sorted(
        map(sum, collect_sequence_lengths(rows, 16))
    )


def test_packs_many_duplicates_with_column_collisions_without_broadcasts(
    spark, no_broadcasts
):
    lengths = [3] * 900 + list(range(1, 11))
    zeros = [0] * len(lengths)
    chunks_df = table(
        spark,
        doc_id=zeros,
        piece=zeros,
        length=lengths,
        offset=zeros,
        salt=zeros,
        row=zeros,
        rank=zeros,
    )

    rows = collect_sorted_by_id(pack_chunks(chunks_df, capacity=10))

    assert collect_sequence_lengths(rows, 10) == pack_lengths(lengths, 10)
    assert {(row["salt"], row["row"], row["rank"]) for row in rows} == {(0, 0, 0)}


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert (
        collect_sorted_by_id(queries.build_packing_plan(create_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            table(spark, doc_id=[1, 2, 3], piece=[0] * 3, length=[11, None, 10]),
            capacity=10,
        )
