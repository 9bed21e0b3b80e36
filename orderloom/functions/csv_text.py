"""SQL expressions for parsing CSV.

Spark's CSV reader applies one header to all files, silently truncates records with extra cells and cannot split files
with multiline cells. All three limitations affect landed files, so they are parsed with regexes instead. Every repeated
group is possessive, so matching takes linear time and constant stack space regardless of cell or file size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from orderloom.functions.sql import literal, string_array_literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_AT_CELL_START = r"(?<![^,\n])"
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
_RECORD = rf'(?:[^"\r\n]+|{_AT_CELL_START}"{_QUOTED_TEXT}(?:"|\z)|"|\r(?!\n))++'

_NEXT_RECORD = literal(rf"\G{_BLANK_LINES}({_RECORD})")
_FIRST_RECORD = literal(rf"\A{_RECORD}\r?\n")
_BALANCED_QUOTES = literal(
    rf'\A(?:[^"]+|{_AT_CELL_START}"{_QUOTED_TEXT}"|(?<=[^,\n])")*+\z'
)
_CELL = literal(rf',(?:"({_QUOTED_TEXT})")?+([^,]*)')
_MINIMALLY_QUOTED = literal(
    rf'\A(?:(?:"[^",]*+(?:,|""){_QUOTED_TEXT}"|[^",]*+)(?:,|\z))*+\z'
)


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def split_records(text: str) -> str:
    """Split text into records, dropping line endings and blank lines. An unclosed quote consumes the remaining text."""
    return f"regexp_extract_all({text}, {_NEXT_RECORD}, 1)"


def first_record_with_line_end(text: str) -> str:
    """Return the first record including its line ending, or an empty string if it is unterminated."""
    return f"regexp_extract({text}, {_FIRST_RECORD}, 0)"


def has_unclosed_quote(records: str) -> str:
    """Check the output of ``split_records`` for an unclosed quote, which can only occur in the last record."""
    return (
        f"coalesce(try_element_at({records}, -1) NOT RLIKE {_BALANCED_QUOTES}, false)"
    )


def split_cells(record: str) -> str:
    """Split a record into unquoted, untrimmed cells. Text after a closing quote is part of the cell."""
    quoted, plain = (
        f"regexp_extract_all(',' || {record}, {_CELL}, {group})" for group in (1, 2)
    )
    unquoted = f"""zip_with({quoted}, {plain}, (quoted, plain) -> replace(quoted, '""', '"') || plain)"""
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def cell_count(record: str) -> str:
    """Count the cells in a record at a fraction of the cost of ``split_cells``."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"""if(contains({record}, '"'), regexp_count(',' || {record}, {_CELL}), {comma_count} + 1)"""


def contains_any_cell(record: str, texts: Sequence[str]) -> str:
    """Check whether any cell in the record is in ``texts``. A regex prefilter avoids splitting most records."""
    if not texts:
        return "false"
    search_terms = [text.replace('"', "") + "," for text in texts]
    first_chars = re.escape("".join(sorted({term[0] for term in search_terms})))
    pattern = literal(
        f",(?=[{first_chars}])(?:{'|'.join(map(re.escape, search_terms))})"
    )
    prefilter = f"""concat(',', replace({record}, '"'), ',') RLIKE {pattern}"""
    return f"if({prefilter}, arrays_overlap({split_cells(record)}, {string_array_literal(texts)}), false)"


def normalize_quoting(record: str) -> str:
    """Quote only the cells that contain a comma or a quote, so records with equal cells serialize identically."""
    cell_expr = """if(contains(cell, ',') OR contains(cell, '"'), '"' || replace(cell, '"', '""') || '"', cell)"""
    normalized = (
        f"array_join(transform({split_cells(record)}, cell -> {cell_expr}), ',')"
    )
    return f"""if(contains({record}, '"') AND {record} NOT RLIKE {_MINIMALLY_QUOTED}, {normalized}, {record})"""
