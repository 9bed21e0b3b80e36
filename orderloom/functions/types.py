"""Type coercion for merging tables with conflicting column types."""

from __future__ import annotations

from collections.abc import Iterable

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FLOAT_TYPES = {"float", "double"}
_TEMPORAL_TYPES = {"date", "timestamp", "timestamp_ntz"}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def resolve_common_type(type_names: Iterable[str]) -> str:
    """Return the shared type if all types match, a widened type if all are numeric or all temporal, or else string.

    Spark's built-in coercion casts strings to numbers or dates instead, and fails on the first value it cannot parse.
    """
    types = set(type_names)
    if len(types) == 1:
        return types.pop()
    if types <= _INTEGER_TYPES:
        return "bigint"
    if all(
        name in _INTEGER_TYPES | _FLOAT_TYPES or name.startswith("decimal")
        for name in types
    ):
        return "double"
    return "timestamp" if types <= _TEMPORAL_TYPES else "string"


def cast_to_common_type(value: str, source_type: str, target_type: str) -> str:
    """Cast a value to the type from ``resolve_common_type``. Naive times are UTC regardless of session time zone."""
    utc_casts = {
        ("date", "timestamp"): f"timestamp_seconds(unix_date({value}) * 86400L)",
        (
            "timestamp_ntz",
            "timestamp",
        ): f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, {value}))",
        (
            "timestamp",
            "string",
        ): f"string(timestampadd(MICROSECOND, unix_micros({value}), {_EPOCH})) || 'Z'",
    }
    return utc_casts.get((source_type, target_type), f"CAST({value} AS {target_type})")
