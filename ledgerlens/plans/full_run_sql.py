"""DuckDB reference queries used to test the manifests and control totals of multi-report runs."""

import re

from ledgerlens.ingest.feed_sql import VALIDATED_MESSAGES
from ledgerlens.ingest.files_sql import VALIDATED_LINES
from ledgerlens.plans.kpis_sql import KPIS, PUBLISH_KPIS
from ledgerlens.plans.rules_sql import RULES
from ledgerlens.plans.sweep_sql import SWEEP_FRAUD_RULES
from ledgerlens.plans.views_sql import VIEWS
from ledgerlens.schema import MASTER_TABLES, STORED_TABLES, TXNS, TableSpec

# Generated IDs do not affect row counts unless they collide with a primary or foreign key.
_SYNTHETIC_ID = "CAST(1e30 AS HUGEINT) + row_number() OVER ()"


def _loaded_table_cte(spec: TableSpec) -> str:
    query = f"SELECT * FROM {spec.name}"
    if spec in (TXNS, *MASTER_TABLES):
        query += f"""
        UNION ALL
        SELECT coalesce({spec.key}, {_SYNTHETIC_ID}), {", ".join(spec.columns[1:])}
        FROM judged_{spec.name} WHERE verdict = 'loaded'"""
    return f"loaded_{spec.name} AS MATERIALIZED ({query})"


_STAGES = {
    "load": {spec.name: f"SELECT * FROM {spec.name}" for spec in STORED_TABLES},
    "views": VIEWS,
    "kpis": KPIS,
    "rules": RULES,
}
_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
    for stage, outputs in _STAGES.items()
    for name, sql in outputs.items()
)
_LOADED_TABLE_CTES = ", ".join(map(_loaded_table_cte, STORED_TABLES))
_TABLE_OVERRIDE_CTES = ", ".join(
    f"{spec.name} AS (FROM loaded_{spec.name})" for spec in STORED_TABLES
)

RUN_ALL_REPORTS = f"""
WITH {VALIDATED_LINES}, judged_txns AS ({VALIDATED_MESSAGES}), {_LOADED_TABLE_CTES}
SELECT * FROM (WITH {_TABLE_OVERRIDE_CTES} {_ROW_COUNTS})
"""


def _queries_referencing(table_pattern: str) -> dict[str, str]:
    """Return the KPI and rule queries that reference any of the `|`-separated table names."""
    return {
        name: sql
        for name, sql in (KPIS | RULES).items()
        if re.search(rf"\b({table_pattern})\b", sql)
    }


_EVENT_TIME_COLUMNS = {
    spec.name: spec.event_time for spec in STORED_TABLES if spec.event_time
}

EVENT_MONTHS = " UNION ".join(
    f"SELECT CAST(date_trunc('month', {time_col}) AS DATE), last_day({time_col}) FROM {table}"
    for table, time_col in _EVENT_TIME_COLUMNS.items()
)

_PERIOD_FILTER_CTES = ", ".join(
    f"{table} AS MATERIALIZED (FROM {table} WHERE CAST({time_col} AS DATE) BETWEEN $1 AND $2)"
    for table, time_col in _EVENT_TIME_COLUMNS.items()
)

# Parameters $1 and $2 are the period's start and end dates, inclusive.
REPORTS_OF_PERIOD = f"""
WITH {_PERIOD_FILTER_CTES}, totals AS (
    {PUBLISH_KPIS}
    UNION ALL SELECT rule_name, count(*), sum(measure) FROM ({SWEEP_FRAUD_RULES}) GROUP BY 1
)
SELECT $1, $2, report, coalesce(row_count, 0), measure_total
FROM unnest({list(_queries_referencing("|".join(_EVENT_TIME_COLUMNS)))}) wanted(report) LEFT JOIN totals USING (report)
"""

_CHECKED_COLUMNS = "'^(login_id|transfer_id|total_|failed_|different_)|_count$'"
_ACTIVITY_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, count(*) AS row_count,
        CAST(sum(COLUMNS({_CHECKED_COLUMNS})) AS DECIMAL(38, 2)) AS check_total
    FROM ({sql})
    """
    for name, sql in {
        "logins": "FROM logins",
        "transfers": "FROM transfers",
        "branches": "SELECT branch_id AS total_key FROM branches",
        **_queries_referencing("logins|transfers|branches"),
    }.items()
)

REFRESH_ACTIVITY_TABLES = f"""
WITH logins AS MATERIALIZED (
    FROM logins
    UNION
    SELECT * EXCLUDE (received_at)
    FROM login_feed ANTI JOIN logins USING (login_id) SEMI JOIN customers USING (customer_id)
    WHERE login_time IS NOT NULL
        AND greatest(length(device_info) - 512, length(ip_address) - 45, length(location) - 255, 0)
            = 0
)
{_ACTIVITY_TOTALS}
"""
