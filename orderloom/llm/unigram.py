"""SentencePiece encoding and decoding with the unigram model, which finds a text's most probable segmentation."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from orderloom.functions.sql import quote
from orderloom.llm.batches import (
    SLICE_BYTES,
    TextBatchFunction,
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
    map_text_batches,
    slice_by_size,
    to_struct_array,
    text_or_empty,
    expand_struct,
)
from orderloom.llm.double_array import NONE, DoubleArrayTrie
from orderloom.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)
from orderloom.llm.tokens import TOKEN_ID_DTYPE, CachedWordEncoder, flatten_token_ids
from orderloom.session import register_package_by_value

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
# Bytes of text per lattice. Kept small because a lattice uses about 200 times the memory of its text.
LATTICE_BYTES = 64 << 10


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    *,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text's most probable segmentation.

    Out-of-vocabulary characters fall back to byte ids, or to the unknown id if the model has no byte pieces. Literal
    space markers in the text use the same fallback so that they survive decoding. Ties between segmentations are broken
    by the longer last piece. Null or empty text yields no ids. All rows are preserved, including duplicates and rows
    with nulls. Output columns replace existing columns of the same name.

    With ``verify``, the same task also decodes the ids and adds ``decoded_sha256`` (the digest of the decoded text) and
    ``round_trip`` (whether it equals the original).
    """
    viterbi = ViterbiEncoder(model)
    decoder = Decoder(model)
    prefix = " " * model.adds_leading_space

    def build_batch_encoder() -> TextBatchFunction:
        encode = CachedWordEncoder(viterbi) if viterbi.stops_at_words else viterbi

        def encode_batch(texts: pa.Array) -> pa.Array:
            prefixed_texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
            )
            ids, offsets = flatten_token_ids(encode(prefixed_texts))
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
            if not verify:
                return to_struct_array(ids=id_lists)
            decoded = decoder(id_lists)
            digests = pa.array(
                [sha256(value.as_buffer()).hexdigest() for value in decoded]
            )
            return to_struct_array(
                ids=id_lists,
                decoded_sha256=digests,
                round_trip=pc.equal(decoded, texts),
            )

        return encode_batch

    fields = "ids array<int>" + (
        ", decoded_sha256 string, round_trip boolean" if verify else ""
    )
    return expand_struct(
        docs,
        map_text_batches(text_or_empty(text), build_batch_encoder, f"struct<{fields}>"),
    )


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, *, ids: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode each list of piece ids to text, adding or replacing the column named by ``into``.

    Space markers become spaces, the leading space added by encoding is removed, and byte pieces are joined into
    characters. Control ids are skipped. Unknown, null or out-of-range ids and invalid UTF-8 decode to U+FFFD. A null or
    empty list decodes to an empty string.
    """
    decoder = Decoder(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                decoder,
                slice_by_size(
                    batch, batch.value_lengths(), SLICE_BYTES // TOKEN_ID_DTYPE.itemsize
                ),
            )

    register_package_by_value()
    return df.withColumn(
        into, arrow_udf(decode, "string")(col(quote(ids)).cast("array<int>"))
    )


class Decoder:
    """Decodes lists of piece ids into strings."""

    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(
            [*model.surfaces(), "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
        )
        self._lead = " " * model.adds_leading_space

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        replacement_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(replacement_id).to_numpy().view(np.uint32)
        data, offsets = get_bytes_and_offsets(
            self._surfaces.take(np.minimum(ids, replacement_id))
        )
        bounds = pairwise(
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ]
        )
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace").removeprefix(self._lead)
                for start, end in bounds
            ],
            pa.string(),
        )


class ViterbiEncoder:
    """Finds the most probable segmentations of a batch of texts by Viterbi search over a lattice of matching pieces."""

    def __init__(self, model: SentencePieceModel):
        ids_by_kind = {kind: {} for kind in (*model.kinds, NORMAL, USER_DEFINED, BYTE)}
        for piece_id, (surface, kind) in enumerate(zip(model.surfaces(), model.kinds)):
            ids_by_kind[kind][surface] = piece_id
        pieces = ids_by_kind[NORMAL] | ids_by_kind[USER_DEFINED]
        self.stops_at_words = not any(b" " in piece.lstrip(b" ") for piece in pieces)
        self._trie = DoubleArrayTrie(pieces)
        # The last score is for out-of-vocabulary characters, whose edges have the id NONE.
        self._scores = np.array([*model.scores, min(model.scores) - UNKNOWN_PENALTY])
        self._fallback = np.where(
            _is_utf8_start_byte(np.arange(256)), model.kinds.index(UNKNOWN), NONE
        )
        for (byte,), piece_id in ids_by_kind[BYTE].items():
            self._fallback[byte] = piece_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                map(
                    self._encode,
                    slice_by_size(texts, pc.binary_length(texts), LATTICE_BYTES),
                )
            )
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        starts, ends, piece_ids = self._lattice(data, offsets)
        path = _find_best_path(starts, ends, self._scores[piece_ids], len(data))
        piece_id_per_byte = np.repeat(piece_ids[path], ends[path] - starts[path])
        ids = np.where(piece_id_per_byte == NONE, self._fallback[data], NONE)
        matched_edges = path[piece_ids[path] != NONE]
        ids[starts[matched_edges]] = piece_ids[matched_edges]
        return to_binary_array(
            ids[ids != NONE].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(ids != NONE)[offsets],
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build an edge for every matching piece, plus a fallback edge for each character that is not itself a piece."""
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        text_ends = np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        starts, ends, piece_ids = self._trie.find_all(data, char_starts, text_ends)
        char_ends[starts[ends == char_ends[starts]]] = 0
        unmatched_starts = np.flatnonzero(char_ends)
        return (
            np.append(starts, unmatched_starts),
            np.append(ends, char_ends[unmatched_starts]),
            np.append(piece_ids, np.full(len(unmatched_starts), NONE)),
        )


def _find_best_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``size``.

    Every path passes through the positions that no edge spans, which split the lattice into independent segments. The
    search is vectorized across segments, one byte per step, so the step count is bounded by the longest segment.
    """
    spanning_counts = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    is_boundary = spanning_counts == 0
    depths = starts - np.maximum.accumulate(np.arange(size + 1) * is_boundary)[starts]
    edges_by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for depth, (lo, hi) in enumerate(pairwise(lengths_to_offsets(np.bincount(depths)))):
        edges = edges_by_depth[lo:hi]
        path_scores = scores[edges] + (best_scores[starts[edges]] if depth else 0)
        is_better = path_scores > best_scores[ends[edges]]
        improved_ends = ends[edges[is_better]]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores[is_better],
            edges[is_better],
        )
    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
