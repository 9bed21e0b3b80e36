"""Personal data in text: patterns propose spans, checksums and ranges confirm them, and nearby words move the score.

All of it is one expression of built-in functions, so a scan needs neither Python nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    conv,
    forall,
    least,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    substring,
    transform,
    when,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import text_or_empty
from orderloom.llm.spans import (
    concat_and_sort_spans,
    let,
    mask_spans,
    find_matches,
    span,
)

# Points out of 100 that a word near a span adds or takes away.
SUPPORT, DOUBT = 30, 20
# The countries whose international bank account numbers have each length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# The check letter of a Spanish identity number, by the number's remainder of 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that ``confirm`` accepts starts with ``points`` out of 100. Any of the space-separated
    ``support`` words near it adds to them, and any ``doubt`` word takes from them. ``needs`` is a cheap pattern that
    every match contains; it spares most texts the search.
    """

    kind: str
    pattern: str
    points: int
    confirm: Callable[[Column], Column] | None = None
    support: str = ""
    doubt: str = ""
    needs: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Whether the digits sum to a multiple of 10 when every second one from the right is doubled and cross-summed."""

    def term(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (1 + at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), term), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def modulo_97(code: Column) -> Column:
    """The remainder of a number of any length, in which the letters A to Z stand for 10 to 35."""

    def step(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character <= "9", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    return aggregate(split(code, ""), lit(0), step)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    return (
        modulo_97(regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")) == 1
    )


def _is_nir(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: 97 - modulo_97(digits.substr(1, 13))
        == digits.substr(14, 2).cast("int"),
    )


def _is_dni(value: Column) -> Column:
    return substring(
        lit(DNI_LETTERS), value.substr(1, 8).cast("int") % 23 + 1, 1
    ) == right(value, lit(1))


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _with_word_boundaries(pattern: str) -> str:
    """A pattern that is no part of a longer word or number."""
    return f"(?<![A-Za-z0-9+])(?<![0-9][.-])(?:{pattern})(?![A-Za-z0-9]|[.-][0-9])"


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_CONTEXT_WORDS = "phone tel telephone mobile cell call fax telefon handy téléphone portable teléfono móvil"

# Look-behinds and possessive repeats keep the search linear and off the stack. They change no match.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        points=80,
        support="email e-mail mail contact write kontakt courriel correo",
        doubt="git ssh npm",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        points=70,
        confirm=_is_ipv4_address,
        support="ip address host client login adresse dirección",
        doubt="version release build section chapter versión",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){13,}+",
        points=70,
        confirm=_is_card,
        support="card credit debit visa mastercard amex expires cvv karte kreditkarte carte tarjeta",
        doubt="order invoice tracking serial isbn imei",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        points=70,
        confirm=_is_phone,
        support=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        f"(?=[A-Z]{{2}}[0-9]){_with_word_boundaries(_IBAN_PATTERN)}",
        points=80,
        confirm=_is_iban,
        support="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "nir",
        "(?=[12])"
        + _with_word_boundaries("[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}"),
        points=40,
        confirm=_is_nir,
        support="nir insee sécurité sécu assuré vitale",
    ),
    Recognizer(
        "dni",
        "(?=[0-9])" + _with_word_boundaries("[0-9]{8}-?[A-Z]"),
        points=50,
        confirm=_is_dni,
        support="dni nif documento identidad",
        doubt="order invoice serial pedido factura",
    ),
    Recognizer(
        "ssn",
        "(?=[0-9])" + _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        points=50,
        confirm=_is_ssn,
        support="ssn social security taxpayer",
        doubt="order invoice part serial item",
    ),
    Recognizer(
        "tel",
        "(?=[(0-9])(?<![(]|[0-9)] )"
        + _with_word_boundaries(r"\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}"),
        points=30,
        confirm=lambda value: F.length(_extract_digits(value)).between(9, 12),
        support=_PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The confirmed spans with at least this score, by start and then in the order of the recognizers.

    Each kind is searched on its own, so spans of different kinds may overlap. A match that is not confirmed is not
    searched for shorter ones. At the default score, no doubt removes an e-mail or IP address, a card or a phone number.
    """
    needs = sorted({recognizer.needs for recognizer in recognizers})

    def search(whole: Column) -> Column:
        worth_searching = array(
            *(when(whole.rlike(need), whole).otherwise("") for need in needs)
        )
        return let(
            worth_searching,
            lambda texts: concat_and_sort_spans(
                [
                    _apply_recognizer(texts[needs.index(one.needs)], one)
                    for one in recognizers
                ]
            ),
        )

    return F.filter(let(text, search), lambda found: found["score"] >= min_score)


def detect_pii(
    docs: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add the ``personal_spans`` of each whole text as ``spans``, in place of a column of that name.

    A null or empty text has none. Every row stays, whether repeated or with nulls in other columns.
    """
    return docs.withColumn(
        "spans", find_pii_spans(text_or_empty(text), min_score=min_score)
    )


def mask_pii(
    docs: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Put ``[EMAIL]``, ``[CARD]`` and so on in place of personal data. All else stays as it is, a null text too."""
    return docs.withColumn(
        text,
        mask_spans(
            col(quote(text)), find_pii_spans(text_or_empty(text), min_score=min_score)
        ),
    )


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def scored(match: Column) -> Column:
        nearby = concat_ws(" ", match["before"], match["after"])
        context = _score_context(nearby, recognizer.support, SUPPORT) - _score_context(
            nearby, recognizer.doubt, DOUBT
        )
        return span(
            match, recognizer.kind, least(recognizer.points + context, lit(100)) / 100
        )

    proposed = find_matches(text, recognizer.pattern)
    if confirm := recognizer.confirm:
        proposed = F.filter(proposed, lambda match: confirm(match["value"]))
    return transform(proposed, scored)


def _score_context(nearby: Column, words: str, points: int) -> Column:
    if not words:
        return lit(0)
    return when(
        nearby.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"),
        points,
    ).otherwise(0)
