"""Credentials in text: known shapes by pattern, and all others by how random they look.

All of it is one expression of built-in functions, so a scan needs neither Python nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, transform

from orderloom.functions.sql import quote
from orderloom.llm.batches import text_or_empty
from orderloom.llm.randomness import randomness_p_value, benjamini_hochberg_threshold
from orderloom.llm.spans import (
    concat_and_sort_spans,
    let,
    mask_spans,
    find_matches,
    span,
)

# For each known shape: its pattern, and what a match must hold besides. An assignment's span starts at its name.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        r"""^[^:=]++[:=] *+["']?+.{6}""",
    ),
    "access": ("AKIA[A-Z0-9]{16,}+", ""),
    "hex": ("[0-9a-f]{24,}+", ""),
}
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
# What is no part of a key's random body: an issuer's prefix such as ``sk_live_``, and padding.
TOKEN_AFFIX_PATTERN = "^(?:[a-z]{2,10}[0-9]{0,2}[_-]){1,3}(?=[^=]{20})|=+$"
# The least that a character of an ordinary token adds to the battery's sum of squares.
DEPARTURE = 0.6


def find_secret_spans(text: Column, false_discovery_rate: float = 0.05) -> Column:
    """The spans of secrets, by start and then by kind: ``assign``, ``access``, ``hex``, ``random``.

    The first three are known shapes and score 1. Every other long token is tested for randomness, and the rate of
    false discoveries is held per text, so that no text's result depends on another. Spans of kinds may overlap.
    """
    return let(
        text,
        lambda whole: concat_and_sort_spans(
            [
                *(_find_pattern_spans(whole, kind) for kind in SECRET_PATTERNS),
                _find_random_token_spans(whole, false_discovery_rate),
            ]
        ),
    )


def detect_secrets(
    docs: DataFrame, *, text: str = "text", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add the ``secret_spans`` of each whole text as ``spans``, in place of a column of that name.

    A null or empty text has none. Equal tokens in a text get equal verdicts. Every row stays, whether repeated or
    with nulls in other columns.
    """
    return docs.withColumn(
        "spans", find_secret_spans(text_or_empty(text), false_discovery_rate)
    )


def mask_secrets(
    docs: DataFrame, *, text: str = "text", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Put ``[ASSIGN]``, ``[RANDOM]`` and so on in place of secrets. All else stays as it is, a null text too."""
    return docs.withColumn(
        text,
        mask_spans(
            col(quote(text)),
            find_secret_spans(text_or_empty(text), false_discovery_rate),
        ),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, condition = SECRET_PATTERNS[kind]
    found = F.filter(
        find_matches(text, pattern), lambda match: match["value"].rlike(condition)
    )
    return transform(found, lambda match: span(match, kind, lit(1)))


def _find_random_token_spans(text: Column, rate: float) -> Column:
    def tested(match: Column) -> Column:
        chance = let(
            regexp_replace(match["value"], TOKEN_AFFIX_PATTERN, ""),
            lambda body: randomness_p_value(body, DEPARTURE),
        )
        return match.withField("chance", chance)

    def discoveries(candidates: Column) -> Column:
        return let(
            benjamini_hochberg_threshold(candidates["chance"], rate),
            lambda limit: F.filter(
                candidates,
                lambda one: (one["chance"] <= limit) & ~one["value"].rlike(known),
            ),
        )

    known = f"^(?:{SECRET_PATTERNS['access'][0]}|{SECRET_PATTERNS['hex'][0]})$"
    found = let(transform(find_matches(text, CANDIDATE_PATTERN), tested), discoveries)
    return transform(found, lambda one: span(one, "random", 1 - one["chance"]))
