"""Telling values that a table cannot hold from a cluster that is in trouble."""

from __future__ import annotations

#: Error conditions that Spark reports for a value, among them those that this library raises itself.
VALUE_CONDITIONS = ("USER_RAISED_EXCEPTION", "CAST_INVALID_INPUT", "CAST_OVERFLOW", "CANNOT_PARSE_TIMESTAMP",
                    "EXCEED_LIMIT_LENGTH")


def is_value_error(exc: Exception) -> bool:
    """True if ``exc`` stems from the data; anything else should stop the job."""
    return isinstance(exc, ValueError) or any(f"[{c}" in str(exc) for c in VALUE_CONDITIONS)
