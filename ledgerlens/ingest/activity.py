"""Incremental loads for the append-only tables: logins, transfers and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ingest.constraints import filter_valid, reject_orphans, refused
from ledgerlens.ingest.journal import get_quarantine_table
from ledgerlens.ingest.parsing import validate_typed_rows
from ledgerlens.operators.joins import find_unmatched_rows
from ledgerlens.schema import ACTIVITY_TABLES, LOGIN_FEED, LOGINS, TableSpec
from ledgerlens.session import run_concurrently, materialize
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import (
    Source,
    StoredTable,
    has_table,
    read_table,
    snapshot,
)


def _append_new_rows(table: OutputTable, df: DataFrame, key: str) -> None:
    """Append rows whose key is not yet in the table, skipping the append if there are none."""
    if not table.exists():
        table.replace(df)
    elif not (
        new_rows := materialize(find_unmatched_rows(table.read(), df, key))
    ).isEmpty():
        table.append(new_rows).compact()


def _load_login_feed(logins: StoredTable, source: Source, output: str) -> None:
    spark, key = logins.spark, LOGINS.key
    messages = find_unmatched_rows(
        logins.rows(), read_table(spark, source, LOGIN_FEED.name), key
    )
    schema_checked = materialize(
        validate_typed_rows(messages.dropDuplicates([key]), LOGINS)
    )
    parents = snapshot(spark, source, (field.parent for field in LOGINS.foreign_keys))
    validated = materialize(reject_orphans(schema_checked, LOGINS, [key], parents))
    _append_new_rows(
        get_quarantine_table(spark, output, LOGIN_FEED.name), refused(validated), key
    )
    _append_new_rows(logins, filter_valid(validated).select("row.*"), key)


def load_activity(spark: SparkSession, source: Source, output: str) -> None:
    """Append rows with new keys from `source` to the three activity tables in `output`.

    Existing rows are never updated, and date partitions without new rows are untouched. If
    `login_feed` exists, its messages are also loaded as logins. Those with a missing required
    value, an overlong value or an unknown customer are written once to
    `<output>/quarantine/login_feed`. Every write adds only missing keys, so the load is idempotent
    and safe to interrupt.
    """

    def load_table(spec: TableSpec) -> None:
        table = StoredTable(spark, output, spec)
        _append_new_rows(table, read_table(spark, source, spec.name), spec.key)
        if spec is LOGINS and has_table(spark, source, LOGIN_FEED.name):
            _load_login_feed(table, source, output)

    run_concurrently(spark, load_table, ACTIVITY_TABLES)
