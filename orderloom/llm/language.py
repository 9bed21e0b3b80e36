"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the character n-grams, of all lengths up to ``longest_gram``, that two texts share, normalized so
that self-similarity is 1. The regression is restricted to a small set of landmark texts (the Nystrom method) and has
one output per language, trained on one-hot targets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    lit,
    row_number,
    struct,
    xxhash64,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import (
    TextBatchFunction,
    map_text_batches,
    to_struct_array,
    text_or_empty,
    expand_struct,
)
from orderloom.operators.joins import size_aware_join
from orderloom.session import register_package_by_value
from orderloom.sources.scratch import ScratchDir

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"
LETTER_PATTERN = r"\p{L}"
# Inverse softmax temperature, chosen so that a margin of 1 gives a probability close to 1.
SHARPNESS = 8.0
MATMUL_BATCH_SIZE = 16
FITTING_TASKS = 8
# Block size, in texts and n-grams, for accumulating the kernel matrix.
BLOCK_TEXTS, BLOCK_GRAMS = 1024, 2048
POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class NgramConfig:
    """N-gram features used by the kernel. They are hashed into ``2 ** bits`` columns to bound the model size."""

    longest_gram: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array, is_letter: np.ndarray) -> Iterator[np.ndarray]:
        """Yield binary n-gram presence matrices in batches, with one row per text.

        Text is lowercased and each run of non-letters is collapsed to one space. Text without letters has no n-grams.
        """
        for start in range(0, len(texts), MATMUL_BATCH_SIZE):
            chunk = texts[start : start + MATMUL_BATCH_SIZE].to_pylist()
            matrix = np.zeros((len(chunk), 1 << self.bits), np.float32)
            for row, text in zip(matrix, chunk):
                code_points = np.frombuffer(
                    f" {text.lower()} ".encode("utf-32-le"), np.uint32
                )
                letter_mask = is_letter.take(code_points)
                if letter_mask.any():
                    self._mark_grams(
                        row,
                        np.where(letter_mask, code_points, 32)[
                            np.append(True, letter_mask[1:] | letter_mask[:-1])
                        ],
                    )
            yield matrix

    def _mark_grams(self, row: np.ndarray, code_points: np.ndarray) -> None:
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(self.longest_gram):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            row[(hashes >> (32 - self.bits)).astype(np.intp)] = 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` is the landmarks' presence matrix times their coefficients, with one row per n-gram and one column per
    language. Multiplying a text's presence vector by it is equivalent to evaluating the kernel against every landmark
    first, but much cheaper.
    """

    spectrum: NgramConfig
    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 1000,
    landmarks: int = 384,
    ridge: float = 0.01,
    spectrum: NgramConfig = NgramConfig(),
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct, untruncated texts per label, sampled by text hash.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages. Landmarks are
    split evenly across languages; allow a few dozen per language.
    """
    examples_df = labelled_df.select(
        text_or_empty(text).alias("text"),
        col(quote(label)).cast("string").alias("label"),
    )
    examples_df = examples_df.filter(
        col("label").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    with ScratchDir(labelled_df.sparkSession) as scratch:
        sample_df, metrics = scratch.save_observed(
            _encode_ngram_bitsets(
                _sample_per_label(examples_df, texts_per_language, scratch), spectrum
            ),
            collect_set("label").alias("labels"),
        )
        languages = tuple(sorted(metrics["labels"]))
        weights = np.zeros((1 << spectrum.bits, len(languages)), np.float32)
        if languages:
            landmark_bitsets = _stack_bitsets(
                [
                    row.bits
                    for row in sample_df.orderBy("place", "label")
                    .limit(landmarks)
                    .collect()
                ]
            )
            gram_matrix, moments = _compute_normal_equations(
                sample_df, landmark_bitsets, languages
            )
            penalty = ridge * (
                _kernel_matrix(landmark_bitsets, landmark_bitsets)
                + 1e-4 * np.eye(len(landmark_bitsets))
            )
            coefficients = np.linalg.solve(gram_matrix + penalty, moments).astype(
                np.float32
            )
            weights = np.vstack(
                [
                    block.T @ coefficients
                    for block in _iter_normalized_blocks(landmark_bitsets)
                ]
            )
    return LanguageModel(spectrum, languages, weights)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, overwriting existing columns with these names.

    Predictions use the full text and no other column. Text that is null or has no letters gets ``und`` with score 0,
    as does all text if the model has no languages. Ties are broken alphabetically. Duplicate rows are preserved.
    """
    return expand_struct(docs_df, _predict_language(docs_df, model, text))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose text is in one of the model's languages. If it has none, drop only rows with no letters."""
    if not model.languages:
        return docs_df.filter(text_or_empty(text).rlike(LETTER_PATTERN))
    prediction = _predict_language(docs_df, model, text)
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs_df: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    spectrum = model.spectrum
    labels = [*model.languages, UNDETERMINED]
    # Append a column of ones so that the same matrix product also counts each text's n-grams.
    broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(
        np.pad(model.weights, [(0, 0), (0, 1)], constant_values=1)
    )

    def make_predictor() -> TextBatchFunction:
        is_letter = _build_letter_table()
        weights = broadcast_weights.value

        def predict(texts: pa.Array) -> pa.Array:
            products = np.vstack(
                [matrix @ weights for matrix in spectrum.presence(texts, is_letter)]
            ).astype(float)
            ngram_counts = products[:, -1]
            logits = products[:, :-1] / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
            # Add a zero logit for "unknown language" so that text in an unseen script gets a low score.
            shifted_logits = np.pad(logits, [(0, 0), (0, 1)]) - logits.max(
                axis=1, keepdims=True
            )
            return to_struct_array(
                lang_pred=pa.array(labels).take(
                    np.where(ngram_counts > 0, logits.argmax(axis=1), len(labels) - 1)
                ),
                score=np.where(
                    ngram_counts > 0,
                    1 / np.exp(SHARPNESS * shifted_logits).sum(axis=1),
                    0.0,
                ),
            )

        return predict

    return map_text_batches(text_or_empty(text), make_predictor, PREDICTION_SCHEMA)


def _sample_per_label(
    examples_df: DataFrame, sample_size: int, scratch: ScratchDir
) -> DataFrame:
    """Take the first ``sample_size`` distinct texts per label by hash. A pre-filter avoids shuffling most others."""
    hashed_df = examples_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    fractions_df = hashed_df.groupBy("label").agg(
        ((1.25 * sample_size + 20) / approx_count_distinct("draw")).alias("share")
    )
    candidates_df = size_aware_join(
        hashed_df, scratch.save_measured(fractions_df), ["label"], "inner"
    ).filter("draw <= share")
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return (
        candidates_df.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= sample_size)
    )


def _encode_ngram_bitsets(sample_df: DataFrame, spectrum: NgramConfig) -> DataFrame:
    def make_encoder() -> TextBatchFunction:
        is_letter = _build_letter_table()
        return lambda texts: pa.array(
            [
                np.packbits(row > 0).tobytes()
                for matrix in spectrum.presence(texts, is_letter)
                for row in matrix
            ]
        )

    return sample_df.select(
        "label",
        "place",
        map_text_batches(col("text"), make_encoder, "binary").alias("bits"),
    )


def _compute_normal_equations(
    sample_df: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y from per-partition sums, for the sample-by-landmark kernel K and the one-hot labels Y."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    n_landmarks = len(landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_TEXTS):
                block = batch.slice(start, BLOCK_TEXTS).to_pydict()
                kernels = _kernel_matrix(
                    _stack_bitsets(block["bits"]), broadcast_landmarks.value
                )
                targets = np.eye(len(languages))[
                    [languages.index(label) for label in block["label"]]
                ]
                total += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": [total.tobytes()]})

    register_package_by_value()
    partial_sums = (
        sample_df.coalesce(FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    broadcast_landmarks.destroy()
    total = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        n_landmarks, -1
    )
    return total[:, :n_landmarks], total[:, n_landmarks:]


def _stack_bitsets(bitsets: list[bytes]) -> np.ndarray:
    """Stack bitsets into a bit-packed presence matrix, with eight columns per byte."""
    return np.frombuffer(b"".join(bitsets), np.uint8).reshape(len(bitsets), -1)


def _kernel_matrix(texts: np.ndarray, other_texts: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel between the rows of two ``_stack_bitsets`` matrices."""
    return sum(
        (left @ right.T).astype(float)
        for left, right in zip(
            _iter_normalized_blocks(texts), _iter_normalized_blocks(other_texts)
        )
    )


def _iter_normalized_blocks(bitsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield unpacked column blocks of a ``_stack_bitsets`` matrix, divided by the L2 norm of each full row."""
    norms = np.sqrt(
        np.maximum(POPCOUNT_TABLE[bitsets].sum(axis=1, keepdims=True), 1),
        dtype=np.float32,
    )
    for start in range(0, bitsets.shape[1], BLOCK_GRAMS // 8):
        yield np.unpackbits(
            bitsets[:, start : start + BLOCK_GRAMS // 8], axis=1
        ) / norms


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
