"""Strict parsing of raw strings into their schema types.

Spark's casts are lenient: they trim whitespace, accept exponents and partial dates, and drop extra
decimal places. A ledger must reject such input, so each cast is guarded by a full-match regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.json_text import is_json
from ledgerlens.schema import MONEY, TIME, Field

_DAY = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    MONEY: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "decimal(5,2)": r"-?[0-9]{1,3}(\.[0-9]{1,2})?",
    "boolean": "[01]",
    "date": _DAY,
    TIME: f"{_DAY} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_enum_value(text: Column, field: Field) -> Column:
    """Check whether `text` is an allowed enum value, ignoring case for ASCII letters only."""
    return text.isin(*field.choices) | _matches_fully(
        text, f"(?i){'|'.join(field.choices)}"
    )


def parse_field(text: Column, field: Field) -> Column:
    """Parse `text` according to `field`, returning null if it is null or invalid."""
    if field.choices:
        return F.when(is_enum_value(text, field), F.lower(text))
    if field.is_json:
        return F.when(is_json(text), text)
    if field.max_length:
        return F.when(F.length(text) <= field.max_length, text)
    if field.type == "string":
        return text
    return F.when(
        _matches_fully(text, _PATTERNS[field.type]), text.try_cast(field.type)
    )


def is_invalid(text: Column, field: Field) -> Column:
    """Check whether `text` is non-null and invalid for `field`. The result is never null."""
    return text.isNotNull() & parse_field(text, field).isNull()
