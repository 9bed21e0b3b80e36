"""Parsing and type inference for CSV cells: null, integer, double, boolean, date or string.

Spark's built-in casts trim whitespace and accept forms such as ``1d`` or ``2024-1``, so a regex guards each cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, NumericType

from orderloom.functions.sql import is_in, literal
from orderloom.functions.values import finite_or_null

# Cell values treated as null. Matching is exact; note that the country code NA also matches.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Candidate column types, most specific first.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
VALUE_TYPES = tuple(_TYPE_PATTERNS)
_TYPE_BITS = {name: 1 << position for position, name in enumerate(_TYPE_PATTERNS)}


def parse(text: str, type_name: str) -> str:
    """Parse a string as the given type, returning null if it is not valid for that type."""
    if type_name == "string":
        return text
    value = f"try_cast({text} AS {type_name})"
    value = finite_or_null(value) if type_name == "double" else value
    return f"if({text} RLIKE {literal(_TYPE_PATTERNS[type_name])}, {value}, NULL)"


def as_number(value: str, data_type: DataType) -> str:
    """Cast a number or numeric string to double, returning null for anything else."""
    return (
        f"double({value})"
        if isinstance(data_type, NumericType)
        else parse(f"string({value})", "double")
    )


def compatible_type_mask(text: str) -> str:
    """Return a bitmask of the types a string parses as, or null for null. Use ``bit_and`` to get a column's mask."""
    parses_as = {name: f"{parse(text, name)} IS NOT NULL" for name in _TYPE_PATTERNS}
    # Signs and digits sort before the colon, so words can skip the numeric and date patterns.
    return f"""CASE WHEN {text} IS NULL THEN NULL
        WHEN {text} >= ':' THEN if(octet_length({text}) <= 5 AND {parses_as["boolean"]}, {_TYPE_BITS["boolean"]}, 0)
        WHEN {parses_as["bigint"]} THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
        WHEN {parses_as["double"]} THEN {_TYPE_BITS["double"]}
        WHEN {parses_as["date"]} THEN {_TYPE_BITS["date"]}
        ELSE 0 END"""


def narrowest_type(type_mask: str) -> str:
    """Return the most specific type name in a ``compatible_type_mask``, or ``double`` for a column with no values."""
    when_clauses = " ".join(
        f"WHEN ({type_mask} & {bit}) != 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return (
        f"CASE WHEN {type_mask} IS NULL THEN 'double' {when_clauses} ELSE 'string' END"
    )


def nullify_markers(text: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Replace null markers with null, leaving other strings unchanged."""
    return f"if({is_in(text, null_markers)}, NULL, {text})"


def header_index(header: str, name: str) -> str:
    """Return the zero-based index of the first header cell that exactly matches ``name``, or -1 if none does."""
    return f"(int(array_position({header}, {name})) - 1)"
