"""DuckDB reference queries for testing CSV line and feed message parsing."""

from __future__ import annotations

from ledgerlens.functions.sql import is_json
from ledgerlens.schema import LOAD_TIME, MESSAGE_FIELDS, TIME, Field, TableSpec

LINES = """
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, target_table, received_at,
    string_split(header, ',') AS names, string_split(line, ',') AS texts
FROM (
    SELECT *, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT DISTINCT file_id, target_table, received_at, string_split(content, chr(10)) AS lines
        FROM import_files)
) WHERE line_no > 1 AND line <> ''
"""


def _sql_type(field: Field) -> str:
    return {"string": "VARCHAR", TIME: "TIMESTAMP"}.get(field.type, field.type.upper())


def is_valid(expr: str, field: Field) -> str:
    """Build a predicate that checks whether the non-null string `expr` is valid for `field`."""
    if field.is_json:
        return is_json(expr)
    if field.choices:
        return f"(strlen({expr}) = length({expr}) AND lower({expr}) IN {field.choices})"
    if field.type == "string":
        return f"length({expr}) <= {field.max_length}" if field.max_length else "true"
    if field.type == "boolean":
        return f"{expr} IN ('0', '1')"
    if field.type == "bigint":
        return rf"regexp_full_match({expr}, '-?\d{{1,18}}')"
    if field.type.startswith("decimal"):
        integer_digits = int(field.type.removeprefix("decimal(").partition(",")[0]) - 2
        return rf"regexp_full_match({expr}, '-?\d{{1,{integer_digits}}}(\.\d\d?)?')"
    fmt = "%Y-%m-%d" if field.type == "date" else "%Y-%m-%d %H:%M:%S"
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"coalesce(strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) >= 1000, false)"


def is_invalid(expr: str, field: Field) -> str:
    return f"({expr} IS NOT NULL AND NOT ({is_valid(expr, field)}))"


def _cast_value(expr: str, field: Field) -> str:
    return (
        f"lower({expr})" if field.choices else f"TRY_CAST({expr} AS {_sql_type(field)})"
    )


def _header_position(field: Field) -> str:
    names = (
        "list_transform(names, lambda n: if(n = 'card_hash', 'card_number_hash', n))"
    )
    return f"list_position({names}, '{field.name}')"


def field_text(field: Field) -> str:
    return f"nullif(texts[{_header_position(field)}], '')"


def typed_lines(spec: TableSpec) -> str:
    """Build a query that parses lines into the columns of `spec`, setting `fault` if malformed."""

    def build_column_sql(field: Field) -> str:
        default = {LOAD_TIME: "received_at", None: "NULL"}.get(
            field.default, f"'{field.default}'"
        )
        return f"""
        if({_header_position(field)} IS NULL, CAST({default} AS {_sql_type(field)}),
            {_cast_value(field_text(field), field)}) AS {field.name}"""

    required = [
        f
        for f in spec.fields
        if f.required and not (spec.auto_key and f.name == spec.key)
    ]
    return f"""
    SELECT file_id, line_no, received_at, names, {", ".join(map(build_column_sql, spec.fields))},
        CASE WHEN len(names) <> len(texts) THEN 'ragged'
            WHEN {" OR ".join(is_invalid(field_text(f), f) for f in spec.fields)} THEN 'bad_value'
            WHEN {" OR ".join(field_text(f) + " IS NULL" for f in required) or "false"} THEN 'missing'
        END AS fault
    FROM ({LINES}) WHERE target_table = '{spec.name}'
    """


def _any_invalid(*names: str) -> str:
    return " OR ".join(
        is_invalid(f"f.{f.name}", f) for f in MESSAGE_FIELDS if f.name in names
    )


TYPED_TEXT_COLUMNS = (
    "amount txn_timestamp currency order_id merchant_city merchant_country".split()
)

TYPED_MESSAGES = f"""
SELECT feed_id, received_at AS created_at,
    {", ".join(_cast_value("f." + f.name, f) + " AS " + f.name for f in MESSAGE_FIELDS)},
    CASE WHEN f.transaction_id IS NULL OR f.account_id IS NULL OR f.transaction_type IS NULL
            OR f.amount IS NULL OR f.txn_timestamp IS NULL THEN 'missing'
        WHEN {_any_invalid(*TYPED_TEXT_COLUMNS)} THEN 'bad_type'
        WHEN {_any_invalid("transaction_type", "status", "channel")} THEN 'bad_enum'
        WHEN {_any_invalid("txn_raw_json")} THEN 'bad_json'
    END AS fault
FROM (SELECT DISTINCT * FROM txn_feed) f
"""
