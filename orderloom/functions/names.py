"""Naming helpers for tables, folders, columns and charts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence


def is_csv(object_name: str) -> str:
    return f"endswith({object_name}, '.csv')"


def parent_prefix(object_name: str) -> str:
    """Return the prefix up to and including the last slash, or an empty string if there is no slash."""
    return rf"regexp_extract({object_name}, r'(?s)\A(.*/)', 1)"


def table_name_from_path(object_name: str) -> str:
    """The table that a CSV file is loaded into: ``in/2024-sales.v1.csv`` gives ``_2024_sales_v1``.

    A name with only dots before the ending, such as ``.csv``, has no stem and is used whole.
    """
    basename = f"substring_index({object_name}, '/', -1)"
    stem = rf"if({basename} RLIKE r'\A\.+csv\z', {basename}, regexp_replace({basename}, r'\.csv\z', ''))"
    return rf"regexp_replace(regexp_replace({stem}, '[^A-Za-z0-9_]', '_'), r'\A(?=[0-9])', '_')"


def catalog_name(table: str) -> str:
    """Encode a table name for a case-insensitive catalog: ``Orders`` becomes ``1_orders``, ``EU`` becomes ``11_eu``.

    Names with uppercase letters are prefixed with a case mask: one digit per character up to the last uppercase letter,
    1 for uppercase and 0 otherwise. Table names derived from files never start with a digit, so results cannot collide.
    """
    case_mask = "".join(str(int(character.isupper())) for character in table).rstrip(
        "0"
    )
    return f"{case_mask}_{table.lower()}" if case_mask else table


def catalog_name_expr(table: str) -> str:
    """Build the SQL expression equivalent to ``catalog_name``."""
    case_mask = f"trim(TRAILING '0' FROM regexp_replace(regexp_replace({table}, '[^A-Z]', '0'), '[A-Z]', '1'))"
    return f"concat_ws('_', nullif({case_mask}, ''), lower({table}))"


def chart_name(series: str, model: str) -> str:
    """Build a filename-safe chart name, replacing everything but Unicode letters and numbers with underscores."""
    return rf"regexp_replace({series}, r'[^\pL\pN]', '_') || '_' || {model}"


def disambiguate_column_names(
    names: Sequence[str], existing_names: Iterable[str] = ()
) -> list[str]:
    """Make column names unique under Spark's case-insensitive name resolution.

    On a collision, the lowercase name (or else the first) is kept and the others are suffixed ``_2``, ``_3`` and so on.
    The dollar sign is stripped from ``${`` to prevent Spark SQL variable substitution.
    """
    sanitized = [re.sub(r"\$+\{", "{", name) or "unnamed" for name in names]
    used = {name.lower() for name in existing_names}
    reserved = {name.lower() for name in sanitized}
    result = list(sanitized)
    for index in sorted(
        range(len(sanitized)), key=lambda i: sanitized[i] != sanitized[i].lower()
    ):
        name, suffix = sanitized[index], 1
        while name.lower() in used or (suffix > 1 and name.lower() in reserved):
            suffix += 1
            name = f"{sanitized[index]}_{suffix}"
        used.add(name.lower())
        result[index] = name
    return result
