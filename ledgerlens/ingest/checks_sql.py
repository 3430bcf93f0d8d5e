"""DuckDB reference queries used to test the integrity checks."""

from collections.abc import Iterable

from ledgerlens.ingest.parsing_sql import (
    LINES,
    TYPED_TEXT_COLUMNS,
    field_text,
    is_valid,
    is_invalid,
)
from ledgerlens.schema import FEEDS, MESSAGE_FIELDS, STORED_TABLES, Field, TableSpec

_FEED_FIELDS = [("txn_feed", field) for field in MESSAGE_FIELDS]
_STORED_FIELDS = [(spec.name, field) for spec in STORED_TABLES for field in spec.fields]


def _violations_sql(checks: Iterable[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
            CAST({column} AS VARCHAR) AS bad_value, count(*) AS row_count
        FROM {table} WHERE {condition} GROUP BY {column}
        """ for table, column, condition in checks)


CHECK_PRIMARY_KEYS = """
SELECT 'txns' AS table_name, 'transaction_id' AS column_name,
    CAST(transaction_id AS VARCHAR) AS bad_value, count(*) AS row_count
FROM (SELECT transaction_id FROM txns UNION ALL SELECT transaction_id FROM txn_feed)
GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
"""

CHECK_UNIQUE_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, bad_value, count(*) AS row_count
    FROM (
        SELECT {field.name} AS bad_value FROM {table}
        UNION ALL
        SELECT {field_text(field)} FROM ({LINES})
        WHERE target_table = '{table}' AND target_table <> 'branches' AND len(names) = len(texts)
    ) WHERE bad_value IS NOT NULL GROUP BY bad_value HAVING count(*) > 1
    """ for table, field in _STORED_FIELDS if field.unique)

CHECK_REQUIRED_VALUES = _violations_sql(
    (table, f.name, f"{f.name} IS NULL") for table, f in _FEED_FIELDS if f.required
)

CHECK_ENUM_VALUES = _violations_sql(
    (table, f.name, is_invalid(f.name, f))
    for table, f in _STORED_FIELDS + _FEED_FIELDS
    if f.choices
)

CHECK_FOREIGN_KEYS = _violations_sql(
    (
        table,
        f.name,
        f"{f.name} IS NOT NULL AND {f.name} NOT IN (SELECT {f.name} FROM {f.parent})",
    )
    for table, f in _STORED_FIELDS + _FEED_FIELDS
    if f.parent
)

CHECK_TEXT_TYPES = _violations_sql(
    (table, f.name, is_invalid(f.name, f))
    for table, f in _FEED_FIELDS
    if f.name in TYPED_TEXT_COLUMNS
)

CHECK_JSON_PAYLOADS = _violations_sql(
    (table, f.name, is_invalid(f.name, f))
    for table, f in _STORED_FIELDS + _FEED_FIELDS
    if f.is_json
)


def _column_summary_sql(spec: TableSpec, field: Field) -> str:
    text = field_text(field)
    is_key = field.name == spec.key
    key_expr = (
        f"if({is_valid(text, field)}, TRY_CAST({text} AS BIGINT), NULL)"
        if is_key
        else "NULL"
    )
    select_prefix = f"SELECT {field.name if is_key else 'NULL'} AS id, {field.name} IS NULL AS is_null FROM"
    feed = FEEDS.get(spec.name)
    is_duplicate = "copies > 1 AND id IS NOT NULL"
    return f"""
    SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (is_null AND NOT {is_key and spec.auto_key}) AS null_count,
        if({is_key}, count(DISTINCT id) FILTER ({is_duplicate}), NULL) AS repeated_keys,
        if({is_key}, count(*) FILTER ({is_duplicate}), NULL) AS repeated_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS copies
        FROM (
            {select_prefix} {spec.name}
            {f"UNION ALL {select_prefix} (SELECT DISTINCT * FROM {feed.name})" if feed else ""}
            UNION ALL SELECT {key_expr}, {text} IS NULL FROM ({LINES})
            WHERE target_table = '{spec.name}' AND len(names) = len(texts)))
    """


CHECK_ALL_TABLES = " UNION ALL ".join(
    _column_summary_sql(spec, field)
    for spec in STORED_TABLES
    for field in spec.fields
    if field.required
)
