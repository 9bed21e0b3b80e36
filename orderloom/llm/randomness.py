"""A battery of tests, in built-in functions, of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    lit,
    octet_length,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from orderloom.llm.spans import let

# The alphabets of the usual encodings, from the smallest. None is of one letter case alone: so is any long word.
ENCODING_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "_-",
}
RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
# Coefficients of Abramowitz and Stegun's formula 26.2.17 for the tail of the normal distribution.
NORMAL_TAIL_SCALE = 0.2316419
NORMAL_TAIL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def run_randomness_tests(token: Column) -> Column:
    """The token's ``encoding``, and the statistics ``uniformity``, ``runs`` and ``serial``.

    The encoding is the first whose alphabet has all its characters; without one, the result is null. For a random
    token each statistic is about standard normal. The token must have at least three characters.
    """
    inferred = coalesce(
        *(
            when(token.rlike(f"^[{letters}]++$"), _build_encoding_struct(name, letters))
            for name, letters in ENCODING_ALPHABETS.items()
        )
    )

    def tests(encoding: Column) -> Column:
        statistics = struct(
            encoding["name"].alias("encoding"),
            _uniformity_statistic(token, encoding["alphabet"]).alias("uniformity"),
            _runs_statistic(
                token, encoding["pair_alike"], encoding["triple_alike"]
            ).alias("runs"),
            _serial_correlation(token, encoding["alphabet"]).alias("serial"),
        )
        return when(encoding.isNotNull(), statistics)

    return let(inferred, tests)


def randomness_p_value(token: Column, departure: float) -> Column:
    """The probability that an ordinary token of this length looks at least as random: small for a secret.

    The squares of the three statistics add up to about 3 for a random token of any length. For a word, a name or a
    path they grow with every character, by ``departure`` at the least. This is the lower tail of that noncentral
    chi-squared distribution, so passing the battery proves little of a short token and much of a long one.
    """

    def lower_tail(observed: Column, expected: Column) -> Column:
        inside = _normal_cdf(observed - expected) - _normal_cdf(-observed - expected)
        return greatest(
            inside
            - (_normal_pdf(observed - expected) - _normal_pdf(observed + expected))
            / expected,
            lit(0),
        )

    def chance(tests: Column) -> Column:
        distance = sqrt(
            tests["uniformity"] ** 2 + tests["runs"] ** 2 + tests["serial"] ** 2
        )
        both = array(distance, sqrt(departure * F.length(token)))
        return when(tests.isNull(), 1.0).otherwise(
            let(both, lambda pair: lower_tail(pair[0], pair[1]))
        )

    return let(run_randomness_tests(token), chance)


def benjamini_hochberg_threshold(chances: Column, rate: float) -> Column:
    """The largest chance that Benjamini and Hochberg's procedure accepts at this false discovery rate; null if none."""
    return let(
        sort_array(chances),
        lambda ordered: array_max(
            F.filter(
                ordered, lambda chance, at: chance <= rate * (at + 1) / F.size(ordered)
            )
        ),
    )


def _build_encoding_struct(name: str, alphabet: str) -> Column:
    """An encoding, with the chances that two and three random characters are of one class."""
    classes = Counter(
        (letter.isdigit(), letter.isupper(), letter.islower()) for letter in alphabet
    )
    pair, triple = (
        sum((size / len(alphabet)) ** power for size in classes.values())
        for power in (2, 3)
    )
    values = {
        "name": name,
        "alphabet": alphabet,
        "pair_alike": pair,
        "triple_alike": triple,
    }
    return struct(*(lit(value).alias(field) for field, value in values.items()))


def _uniformity_statistic(token: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared of the character counts, made normal by Wilson and Hilferty's cube root."""
    length = octet_length(token).cast("double")
    size = octet_length(alphabet)
    squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda total, letter: total
        + (length - octet_length(replace(token, letter))) ** 2,
    )
    variance = 2 / (9 * (size - 1))
    return (
        cbrt((size * squares / length - length) / (size - 1)) - 1 + variance
    ) / sqrt(variance)


def _runs_statistic(token: Column, pair_alike: Column, triple_alike: Column) -> Column:
    """How far the number of runs of digits, capitals, small letters and signs is from that of random characters."""
    gaps = octet_length(token) - 1
    variance = gaps * pair_alike * (1 - pair_alike) + 2 * (gaps - 1) * (
        triple_alike - pair_alike**2
    )
    return (regexp_count(token, lit(RUN_PATTERN)) - 1 - gaps * (1 - pair_alike)) / sqrt(
        variance
    )


def _serial_correlation(token: Column, alphabet: Column) -> Column:
    """The correlation of each character's place in the alphabet with that of the next, times the root of the pairs."""
    size = octet_length(alphabet)
    centred = transform(
        split(token, ""), lambda letter: instr(alphabet, letter) - (size + 1) / 2
    )
    products = let(
        centred,
        lambda places: transform(places, lambda own, at: own * get(places, at + 1)),
    )
    total = aggregate(array_compact(products), lit(0.0), lambda a, b: a + b)
    return total / ((size * size - 1) / 12 * sqrt(octet_length(token) - 1))


def _normal_pdf(value: Column) -> Column:
    return exp(-value * value / 2) / math.sqrt(2 * math.pi)


def _normal_cdf(value: Column) -> Column:
    step = 1 / (1 + NORMAL_TAIL_SCALE * F.abs(value))
    series = aggregate(
        lit(list(NORMAL_TAIL_COEFFICIENTS[::-1])),
        lit(0.0),
        lambda total, term: (total + term) * step,
    )
    return let(
        _normal_pdf(value) * series,
        lambda tail: when(value < 0, tail).otherwise(1 - tail),
    )
