"""DuckDB reference queries for testing the CSV loads."""

from ledgerlens.ingest.parsing_sql import typed_lines
from ledgerlens.schema import (
    ACCOUNTS,
    CARDS,
    CUSTOMERS,
    MASTER_TABLES,
    Field,
    TableSpec,
)


def _is_orphan(key: Field) -> str:
    parent_keys = f"SELECT {key.name} FROM {key.parent}"
    if key.parent in ("customers", "accounts"):
        parent_keys += f" UNION SELECT {key.name} FROM judged_{key.parent} WHERE verdict = 'loaded'"
    return f"""l.{key.name} IS NOT NULL
        AND NOT EXISTS (FROM ({parent_keys}) parent WHERE parent.{key.name} = l.{key.name})"""


def _validation_cte(spec: TableSpec) -> str:
    is_duplicate = " OR ".join(
        f"""{name} IS NOT NULL AND ({name} IN (SELECT {name} FROM {spec.name})
            OR row_number() OVER (PARTITION BY {name}, fault ORDER BY file_id, line_no) > 1)"""
        for name in (spec.key, *(field.name for field in spec.fields if field.unique))
    )
    is_orphan = " OR ".join(map(_is_orphan, spec.foreign_keys)) or "false"
    return f"""
    judged_{spec.name} AS MATERIALIZED (
        SELECT *, coalesce(fault, if({is_duplicate}, 'duplicate', 'loaded')) AS verdict FROM (
            SELECT * REPLACE (coalesce(fault, if({is_orphan}, 'orphan', NULL)) AS fault)
            FROM ({typed_lines(spec)}) l)
    )"""


VALIDATED_LINES = ", ".join(map(_validation_cte, MASTER_TABLES))

LOAD_MASTER_FILES = f"WITH {VALIDATED_LINES} " + " UNION ALL ".join(
    f"SELECT file_id, line_no, '{spec.name}' AS target_table, verdict FROM judged_{spec.name}"
    for spec in MASTER_TABLES
)

LOAD_ACCOUNT_FILES = f"""
SELECT * EXCLUDE (received_at, names, fault) FROM ({typed_lines(ACCOUNTS)}) WHERE fault IS NULL
"""

ASSIGN_CARD_KEYS = f"""
WITH lines AS (SELECT * FROM ({typed_lines(CARDS)}) WHERE fault IS NULL)
SELECT file_id, line_no,
    coalesce(l.card_id,
        greatest((SELECT max(card_id) FROM cards), (SELECT max(card_id) FROM lines), 0)
        + row_number() OVER (PARTITION BY l.card_id ORDER BY file_id, line_no)) AS card_id,
    account_id, card_number_hash, l.card_id IS NULL AS assigned
FROM lines l
"""

_UPDATABLE_COLUMNS = ("first_name", "last_name", "email", "phone", "date_of_birth")
_NEW_VALUES = [
    f"if(list_contains(names, '{name}'), n.{name}, o.{name})"
    for name in _UPDATABLE_COLUMNS
]
_HAS_CHANGES = " OR ".join(
    f"{new} IS DISTINCT FROM o.{old}"
    for new, old in zip(_NEW_VALUES, _UPDATABLE_COLUMNS)
)

UPSERT_CUSTOMERS = f"""
WITH last_lines AS (
    SELECT * FROM ({typed_lines(CUSTOMERS)}) WHERE fault IS NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT customer_id, {", ".join(map(" AS ".join, zip(_NEW_VALUES, _UPDATABLE_COLUMNS)))},
    if(o.customer_id IS NULL, received_at, o.created_at) AS created_at,
    if(o.customer_id IS NULL OR {_HAS_CHANGES}, received_at, o.updated_at) AS updated_at,
    if(o.customer_id IS NULL, 'inserted', if({_HAS_CHANGES}, 'updated', 'unchanged')) AS action
FROM customers o FULL JOIN last_lines n USING (customer_id)
"""
