"""Tokenize full texts, using a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from orderloom.llm.batches import (
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MEMORY_BYTES = 32 << 20
BYTES_PER_ENTRY = 130
WORDS_PER_CALL = 1024

SPACE = 0x20
_BYTES = np.arange(256)
# Bytes that can start a UTF-8 whitespace character, plus the control characters.
MAY_START_SPACE = np.isin(_BYTES, [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
IS_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
IS_VISIBLE_ASCII = (_BYTES > SPACE) & (_BYTES < 0x7F)
# Common trailing punctuation. Splitting it off lets the word hit the cache.
PUNCTUATION = ".,!?:;\n"
IS_PUNCTUATION = np.isin(_BYTES, list(PUNCTUATION.encode()))
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_IS_NON_PRINTABLE = np.isin(_BYTES, [*range(SPACE + 1), *range(0x7F, 0xA1), 0xAD])
BYTE_TO_UNICODE = np.where(
    _IS_NON_PRINTABLE, 255 + np.cumsum(_IS_NON_PRINTABLE), _BYTES
).astype("<u2")
# An optional space followed by Latin, Greek or Cyrillic characters that are letters in every Unicode version.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-Ωά-ώА-я]+$"

Encoder = Callable[[pa.Array], pa.Array]
"""Encodes each text as a binary value containing its token ids in ``TOKEN_ID_DTYPE``."""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def flatten_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert encoder output to a flat array of token ids and the offset of each text within it."""
    data, offsets = get_bytes_and_offsets(encoded)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that are neither preceded by a space nor followed by whitespace."""
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    return spaces[(data[spaces - 1] != SPACE) & ~MAY_START_SPACE[data[spaces + 1]]]


class CachedWordEncoder:
    """A word-level cache for an encoder whose tokens never cross the byte offsets returned by ``find_boundaries``.

    Texts are split at those offsets, and only cache misses are encoded. The cache stops accepting words once it reaches
    ``MEMORY_BYTES`` and never evicts, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode: Encoder,
        find_boundaries: Callable[[np.ndarray], np.ndarray] = word_starts,
    ):
        self._encode = encode
        self._boundaries = find_boundaries
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._boundaries(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, cache_keys)), pa.large_binary())
        if not cached.null_count:
            return cached
        is_cache_miss = cached.is_null()
        uncached_words = words.filter(is_cache_miss)
        encoded = self._encode(uncached_words)
        if self._known_bytes < MEMORY_BYTES:
            self._known.update(
                zip(
                    cache_keys[np.asarray(is_cache_miss)],
                    encoded.to_numpy(zero_copy_only=False),
                )
            )
            self._known_bytes += (
                uncached_words.nbytes + encoded.nbytes + BYTES_PER_ENTRY * len(encoded)
            )
        return pc.replace_with_mask(cached, is_cache_miss, encoded)


def build_encoder(definition: str) -> Encoder:
    """Build an encoder from a ``tokenizers`` JSON definition, without added special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if hasattr(tokenizer.model, "_resize_cache"):
        # The library never frees a model's internal word cache, so worker memory would grow with every task.
        tokenizer.model._resize_cache(0)
    if not _is_plain_byte_level(tokenizer):
        return lambda texts: _encode_strings(tokenizer, _as_strings(texts), per_call=1)
    return CachedWordEncoder(
        partial(_encode_words, tokenizer, _build_plain_word_encoder(tokenizer.model)),
        _find_byte_level_boundaries,
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is a byte-level BPE that encodes all bytes unchanged and splits at word boundaries."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            set(token.content).isdisjoint(f" {PUNCTUATION}") for token in added_tokens
        )
    )


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of words that follow a space or a single newline, and of punctuation that follows a letter."""
    punctuation_offsets = np.flatnonzero(IS_PUNCTUATION[data[1:]]) + 1
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    single_newlines = newlines[
        IS_VISIBLE_ASCII[data[newlines - 1]] & IS_ASCII_LETTER[data[newlines + 1]]
    ]
    return np.concatenate(
        [
            word_starts(data),
            single_newlines + 1,
            punctuation_offsets[IS_ASCII_LETTER[data[punctuation_offsets - 1]]],
        ]
    )


def _build_plain_word_encoder(model: BPE) -> Encoder:
    """Build an encoder that batches words into one string per call and recovers word boundaries from token lengths."""
    word_tokenizer = Tokenizer(model)
    word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
    vocabulary = word_tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        joined_words = (
            np.insert(BYTE_TO_UNICODE[data], offsets[1:], SPACE)
            .tobytes()
            .decode("utf-16-le")
        )
        starts = offsets[:-1] + np.arange(len(words))
        token_ids = []
        for start, end in pairwise([*starts[::WORDS_PER_CALL], len(joined_words)]):
            token_ids += word_tokenizer.encode_batch_fast(
                [joined_words[start:end]], add_special_tokens=False
            )[0].ids
        id_array = np.array(token_ids, TOKEN_ID_DTYPE)
        return to_binary_array(
            id_array,
            np.searchsorted(lengths_to_offsets(token_lengths[id_array]), offsets),
        )

    return encode


def _encode_words(
    tokenizer: Tokenizer, encode_plain: Encoder, words: pa.Array
) -> pa.Array:
    """Encode words, passing plain ones directly to the model to skip pre-tokenization, which takes half the time."""
    is_plain = pc.match_substring_regex(
        words.cast(pa.large_string()), PLAIN_WORD_PATTERN
    )
    plain_ids = encode_plain(words.filter(is_plain))
    other_ids = _encode_strings(
        tokenizer, _as_strings(words.filter(pc.invert(is_plain)))
    )
    return pa.concat_arrays([other_ids, plain_ids]).take(
        np.argsort(np.argsort(np.asarray(is_plain), kind="stable"))
    )


def _encode_strings(
    tokenizer: Tokenizer, strings: list[str], per_call: int = WORDS_PER_CALL
) -> pa.Array:
    ids, string_indices = [], [np.empty(0, np.int64)]
    for start in range(0, len(strings), per_call):
        encoding = tokenizer.encode(
            strings[start : start + per_call],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids += encoding.ids
        string_indices.append(np.array(encoding.word_ids, np.int64) + start)
    return to_binary_array(
        np.array(ids, TOKEN_ID_DTYPE),
        lengths_to_offsets(
            np.bincount(np.concatenate(string_indices), minlength=len(strings))
        ),
    )


def _as_strings(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
