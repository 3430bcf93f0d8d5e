"""DuckDB reference queries for testing table storage and profiling."""

from ledgerlens.functions.sql import total
from ledgerlens.schema import STORED_TABLES

_MONEY_COLUMNS = {"txns": "amount", "transfers": "amount", "accounts": "balance"}

STORE_TABLES = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, CAST({spec.event_time or "NULL"} AS DATE) AS event_date,
        count(*) AS row_count, min({spec.key}) AS min_key, max({spec.key}) AS max_key,
        {total(_MONEY_COLUMNS.get(spec.name, "NULL"))} AS total
    FROM {spec.name} {"GROUP BY 2" if spec.event_time else ""}
    """ for spec in STORED_TABLES)

PROFILE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {position} AS position,
        '{field.type}' AS data_type, {not field.required} AS nullable,
        count(*) AS row_count, count(*) FILTER ({field.name} IS NULL) AS null_count
    FROM {spec.name}
    """ for spec in STORED_TABLES for position, field in enumerate(spec.fields, start=1)
)
