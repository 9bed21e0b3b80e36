"""Tokenize a batch of texts on ASCII whitespace and hash the words and their n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.batches import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text to process at a time. Words and n-grams use about 50 times the memory of their source text.
WORDS_SLICE_BYTES = 512 << 10


class HashedWords:
    """The flattened words of a batch: ``hashes`` holds each word's 64-bit hash and ``rows`` its source row index."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        codes = encoded.indices.to_numpy()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
        is_word = lengths > 0
        self.lengths = lengths[is_word]
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            codes[is_word]
        ]
        self.rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and a mask of the n-grams that fit within their text."""
        remaining_words = self.offsets[1:][self.rows] - np.arange(len(self.rows))
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        hashes = self.hashes
        for step in range(1, size):
            hashes = combine_hashes(
                hashes, padded[step : step + len(hashes)] * (remaining_words > step)
            )
        return hashes, remaining_words >= size


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    mixed = hashes * HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * HASH_MULTIPLIER + next_values
