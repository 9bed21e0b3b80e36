"""Text shingling, circulant MinHash signatures and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from orderloom.llm.batches import (
    TextBatchFunction,
    lengths_to_offsets,
    map_text_batches,
    release_memory,
    slice_by_size,
    to_struct_array,
)
from orderloom.llm.words import WORDS_SLICE_BYTES, HashedWords, combine_hashes
from orderloom.session import register_package_by_value

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
POSITION_BITS = 20
SHINGLE_BATCH_SIZE = 512
MAX_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle set holds a text's distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter text
    has one shingle, and a text without words has none. Each shingle is represented by a 64-bit hash.

    Signatures are split into LSH bands of ``band_rows`` values. The number of bands is chosen so that two texts exactly
    at the threshold match in no band with probability ``miss_rate``. This false negative rate drops sharply as
    similarity increases.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.band_rows < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} has a value out of range.")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = HashedWords(pc.ascii_lower(texts))
        shingle_hashes, _ = words.windows(self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _sorted_unique(shingle_hashes[start : start + count])
            for start, count in zip(words.offsets, counts)
        ]


class CirculantMinHash:
    """MinHash signatures of any length from two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation maps shingles to positions. Element k of the signature is the minimum, over those positions,
    of the second permutation circularly shifted by k. A shingle's values for all elements are therefore contiguous in
    memory and need no further hashing.
    """

    def __init__(self, n_hashes: int, seed: int):
        rng = np.random.RandomState(seed)
        self._scatter, ranks = (
            rng.permutation(1 << POSITION_BITS).astype(np.int32) for _ in range(2)
        )
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            np.append(ranks, ranks[: n_hashes - 1]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._scatter[shingles >> np.uint64(64 - POSITION_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 1 << POSITION_BITS, np.int32)
        for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def compute_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute a text's shingle count, a 128-bit ``fingerprint`` of its shingle set, and one LSH bucket per band."""

    def make_sketcher() -> TextBatchFunction:
        minhash = CirculantMinHash(
            similarity.bands * similarity.band_rows, similarity.seed
        )

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = similarity.shingle_sets(texts)
            signatures = np.array(
                [minhash.signature(shingles) for shingles in shingle_sets], np.uint64
            )
            buckets = np.arange(1, similarity.bands + 1, dtype=np.uint64)
            for band_row in np.split(signatures, similarity.band_rows, axis=1):
                buckets = combine_hashes(buckets, band_row)
            return to_struct_array(
                n_shingles=np.array(
                    [len(shingles) for shingles in shingle_sets], np.int64
                ),
                fingerprint=pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
                ),
                buckets=_to_list_array(list(buckets)),
            )

        return sketch_batch

    return map_text_batches(text, make_sketcher, SKETCH_SCHEMA, WORDS_SLICE_BYTES)


def hash_shingles(text: Column, similarity: SimilarityConfig) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return _to_list_array(similarity.shingle_sets(texts))

    return map_text_batches(text, lambda: hash_batch, "array<long>", WORDS_SLICE_BYTES)


def verify_candidates(blocks_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Check exact Jaccard similarity within each block's ``members``, a bounded list of ``doc_id`` and ``text``.

    Returns an edge from each non-root member (``high``) to the minimum id in its connected component within the block
    (``low``). There are therefore fewer edges than members, no matter how many pairs are similar.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["members"], batch["size_bytes"], WORDS_SLICE_BYTES
            ):
                members = chunk.flatten()
                ids, shingle_sets = members.field(
                    "doc_id"
                ).to_numpy(), similarity.shingle_sets(members.field("text"))
                bounds = pairwise(lengths_to_offsets(chunk.value_lengths().to_numpy()))
                root_ids = np.concatenate(
                    [
                        ids[start:end][
                            _label_components(
                                shingle_sets[start:end], similarity.percent
                            )
                        ]
                        for start, end in bounds
                    ]
                )
                yield pa.record_batch(
                    {"high": ids[ids > root_ids], "low": root_ids[ids > root_ids]}
                )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from build_edges(batches)
        release_memory()

    register_package_by_value()
    return blocks_df.selectExpr(
        "sort_array(members) AS members",
        "aggregate(members, 0L, (total, member) -> total + octet_length(member.text)) AS size_bytes",
    ).mapInArrow(verify_partition, "high long, low long")


def _label_components(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets, sizes)
    adjacency = (intersections > 0) & (
        100 * intersections
        >= threshold_percent * (sizes[:, None] + sizes - intersections)
    )
    labels = np.arange(len(shingle_sets))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels[min_labels])
    return labels


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shingles that occur in more than one set are counted.
    """
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_columns = is_shared.sum()
    block_width = MAX_MATRIX_CELLS // len(shingle_sets)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(shingle_sets), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _to_list_array(hashes: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(values) for values in hashes])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))
