"""Host-level quality filtering: reject all documents from a host if most of them fail a quality rule.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior estimated from the corpus (empirical
Bayes). A small host is therefore not rejected for two bad pages, while a large host's score stays close to its
observed rate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    var_samp,
    when,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import (
    get_bytes_and_offsets,
    map_text_batches,
    to_struct_array,
    text_or_empty,
    expand_struct,
)
from orderloom.llm.words import WORDS_SLICE_BYTES, HashedWords, combine_hashes
from orderloom.operators.joins import size_aware_join
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame

SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5

# A document that fails a base rule is rejected regardless of its host. Host rules only affect the host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 5 * n_words",
}
# Minimum and maximum weight of the prior, as a pseudo-count of documents.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """The expected failure rate of an unseen host, and its weight as a pseudo-count of documents."""

    mean: float
    weight: float


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without a leading ``www.``, or null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def apply_quality_rules(
    docs_df: DataFrame,
    *,
    text: str = "text",
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Add quality signals computed over the full text, the names of the ``failed_rules``, and ``base_failed``.

    The signals are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once). Null text is
    treated as empty: all signals are 0 and it fails ``too_short``. Existing columns with these names are overwritten.
    """
    signals_df = expand_struct(
        docs_df,
        map_text_batches(
            text_or_empty(text),
            lambda: _compute_signals,
            SIGNALS_SCHEMA,
            WORDS_SLICE_BYTES,
        ),
    )
    failed_rules = [
        when(expr(rule), name) for name, rule in {**BASE_RULES, **host_rules}.items()
    ]
    return signals_df.withColumns(
        {
            "failed_rules": array_compact(array(*failed_rules)),
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
        }
    )


def score_hosts(
    checked_df: DataFrame, *, host: str = "source", max_failure_rate: float = 0.5
) -> SizedFrame:
    """Return one row per ``host`` with ``documents``, ``failures``, the smoothed ``host_rate`` and ``host_kept``.

    Expects the output of ``apply_quality_rules``. A host exactly at ``max_failure_rate`` is kept. Duplicate rows are
    counted individually, and rows with a null host are ignored.
    """
    by_host = (
        checked_df.select(col(quote(host)).alias("host"), "failed_rules")
        .filter("host IS NOT NULL")
        .groupBy("host")
    )
    counts = ScratchDir(checked_df.sparkSession).save_measured(
        by_host.agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = estimate_prior(counts.frame)
    smoothed_rate = (col("failures") + prior.mean * prior.weight) / (
        col("documents") + prior.weight
    )
    return counts.narrowed(
        counts.frame.withColumns(
            {"host_rate": smoothed_rate, "host_kept": smoothed_rate <= max_failure_rate}
        ),
        32,
    )


def apply_host_scores(
    checked_df: DataFrame, host_scores: SizedFrame, *, host: str = "source"
) -> DataFrame:
    """Add ``host_rate`` and ``kept``, which is true unless the document fails a base rule or its host is rejected.

    Rows with a null or unscored host get a null rate and are subject only to the base rules. Existing columns with
    these names are overwritten. Empty input produces empty output.
    """
    keyed_df = checked_df.drop("host_rate", "kept").select(
        col(quote(host)).alias("host"), struct("*").alias("row")
    )
    scored_df = size_aware_join(
        keyed_df,
        host_scores.select("host", "host_rate", "host_kept"),
        ["host"],
        nulls_match=False,
    )
    return scored_df.selectExpr(
        "row.*",
        "host_rate",
        "NOT row.base_failed AND coalesce(host_kept, true) AS kept",
    )


def estimate_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``failures`` and ``documents`` counts using the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. Sampling variance is subtracted from
    the variance of the observed rates; the less variance remains, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_count = host_counts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_count == 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return BetaPrior(
        mean, max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = HashedWords(texts)
    data, offsets = get_bytes_and_offsets(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.sums(words.lengths),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[data]), offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.sums(_repeated_ngram_mask(words)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    codes = encoded.indices.to_numpy()
    keys = np.sort(
        (pc.list_parent_indices(lines).to_numpy() << 32 | codes)[has_word[codes]]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _repeated_ngram_mask(words: HashedWords) -> np.ndarray:
    ngram_hashes, is_complete = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    codes = (
        pa.array(combine_hashes(ngram_hashes, words.rows.astype(np.uint64))[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    mask = np.zeros(len(ngram_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
