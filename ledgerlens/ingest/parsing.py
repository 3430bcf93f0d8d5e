"""Parsing and row-level validation of CSV lines and feed messages.

All parsers keep their input columns and add two: `row`, a struct of the target table's columns,
and `verdict`, the first validation error or null. Cross-row and cross-table checks run afterwards
in `constraints`.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text_forms import is_invalid, parse_field
from ledgerlens.schema import LOAD_TIME, MESSAGE_FIELDS, TXNS, Field, TableSpec

# Alternative CSV header names accepted for a column.
HEADER_ALIASES = {"card_number_hash": ("card_hash",)}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split the header into `names` and the line into `texts`; `is_ragged` flags unequal sizes."""
    split_df = lines.withColumns(
        {"names": F.split("header", ","), "texts": F.split("line", ",")}
    )
    return split_df.withColumn("is_ragged", F.size("texts") != F.size("names"))


def field_text(field: Field) -> Column:
    """Return a split line's raw value for the first header matching `field`, or null if absent."""
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0))
        for name in (field.name, *HEADER_ALIASES.get(field.name, ()))
    ]
    return F.try_element_at("texts", reduce(F.least, positions).cast("int"))


def _default_value(field: Field) -> Column:
    value = F.col("received_at") if field.default is LOAD_TIME else F.lit(field.default)
    return value.cast(field.type)


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and validate the CSV lines that target `spec`.

    Lines are split on every comma and mapped to columns by header name. A column absent from the
    header takes its default, while an empty field is null. The verdicts are 'ragged' (field count
    differs from the header), 'bad_value' (a value is invalid for its column) and 'missing' (a
    required value is absent).
    """
    split_df = split_lines(lines.filter(F.col("target_table") == spec.name))
    raw_df = split_df.withColumns(
        {f"text_{field.name}": field_text(field) for field in spec.fields}
    )
    raw_cols = {field: F.col(f"text_{field.name}") for field in spec.fields}
    typed_df = raw_df.withColumns(
        {
            field.name: F.when(raw_cols[field].isNull(), _default_value(field)).when(
                raw_cols[field] != "", parse_field(raw_cols[field], field)
            )
            for field in spec.fields
        }
    )
    input_fields = spec.fields[1:] if spec.auto_key else spec.fields
    required_fields = [field for field in input_fields if field.required]
    verdict = (
        F.when(F.col("is_ragged"), "ragged")
        .when(
            _any((raw_cols[f] != "") & F.col(f.name).isNull() for f in spec.fields),
            "bad_value",
        )
        .when(_any(F.col(field.name).isNull() for field in required_fields), "missing")
    )
    row = F.struct(*spec.columns)
    return typed_df.select(*lines.columns, row.alias("row"), verdict.alias("verdict"))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse batch or streaming feed messages as transactions, using `received_at` as `created_at`.

    The verdicts are 'missing' (a required value is null), 'bad_type' (unparseable or too long),
    'bad_enum' and 'bad_json'. Values are not trimmed, and an empty string is not treated as null.
    """

    def parse_value(field: Field) -> Column:
        if field.default is LOAD_TIME:
            return F.col("received_at")
        return (
            F.col(field.name)
            if field.type == "bigint"
            else parse_field(F.col(field.name), field)
        )

    def has_parse_error(field: Field) -> Column:
        return F.col(field.name).isNotNull() & F.col("row")[field.name].isNull()

    verdict = (
        F.when(
            _any(F.col(f.name).isNull() for f in MESSAGE_FIELDS if f.required),
            "missing",
        )
        .when(
            _any(has_parse_error(f) for f in MESSAGE_FIELDS if f.is_typed_text),
            "bad_type",
        )
        .when(_any(has_parse_error(f) for f in MESSAGE_FIELDS if f.choices), "bad_enum")
        .when(_any(has_parse_error(f) for f in MESSAGE_FIELDS if f.is_json), "bad_json")
    )
    row = F.struct(*(parse_value(field).alias(field.name) for field in TXNS.fields))
    return feed.withColumn("row", row).withColumn("verdict", verdict)


def validate_typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate rows that already have the column types of `spec`.

    The verdicts are 'missing' (a required value is null) and 'bad_value' (an invalid string).
    """
    string_fields = [field for field in spec.fields if field.type == "string"]
    is_missing = _any(
        F.col(field.name).isNull() for field in spec.fields if field.required
    )
    has_bad_value = _any(
        is_invalid(F.col(field.name), field) for field in string_fields
    )
    verdict = F.when(is_missing, "missing").when(has_bad_value, "bad_value")
    return df.withColumns({"row": F.struct(*spec.columns), "verdict": verdict})
