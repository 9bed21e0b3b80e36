"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARKER = "▁"
# Constants from the SentencePiece protobuf schema: piece types, the unigram model type, and field numbers.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM = 1
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE_FIELD = 3
ADD_DUMMY_PREFIX_FIELD = 3


@dataclass(frozen=True)
class SentencePieceModel:
    """The text, log probability and piece type of each token id, and whether encoding prepends a space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_leading_space: bool = True

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model file. Its normalisation rules are ignored, so text is encoded as is.

        Scores are log probabilities only in unigram models. BPE scores just rank pieces by frequency, so their
        probabilities are estimated with Zipf's law: each is inversely proportional to the piece's rank.
        """
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        scores = np.array(
            [
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ]
        )
        if trainer.get(MODEL_TYPE_FIELD, UNIGRAM) != UNIGRAM:
            weights = 1 / np.arange(1, len(entries) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            pieces=tuple(entry[PIECE_TEXT].decode() for entry in entries),
            scores=tuple(scores.tolist()),
            kinds=tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries),
            adds_leading_space=bool(normalizer.get(ADD_DUMMY_PREFIX_FIELD, True)),
        )

    def surfaces(self) -> list[bytes]:
        """Return each token's surface form as bytes: empty for control pieces and U+FFFD for the unknown piece."""
        special_surfaces = {CONTROL: "", UNKNOWN: "\N{REPLACEMENT CHARACTER}"}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece)
                .replace(SPACE_MARKER, " ")
                .encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
