"""CSV ingestion for customers, accounts, cards, merchants, alerts and labels.

Each job reads from `csv_folder` if provided, otherwise from the `import_files` table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.ingest.constraints import (
    assign_reserved_keys,
    get_max_id,
    filter_valid,
    reject_duplicates,
    reject_orphans,
    refused,
    reserve_keys,
)
from ledgerlens.ingest.journal import Journal, UpsertJournal, get_quarantine_table
from ledgerlens.ingest.parsing import parse_lines
from ledgerlens.operators.frames import union_all
from ledgerlens.schema import (
    ACCOUNTS,
    CARDS,
    CUSTOMERS,
    MASTER_TABLES,
    STORED_TABLES,
    TABLES,
    TableSpec,
)
from ledgerlens.session import run_concurrently, materialize, new_temp_path
from ledgerlens.sources.csv_lines import POSITION_COLUMNS, read_lines
from ledgerlens.sources.tables import (
    Source,
    StoredTable,
    has_table,
    read_table,
    snapshot,
)

UPDATABLE_CUSTOMER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "date_of_birth",
)


def _group_by_dependency_level(targets: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Group tables in topological order, so each level depends only on earlier levels."""
    levels, remaining = [], list(targets)
    while remaining:
        names = {spec.name for spec in remaining}
        levels.append(
            [
                s
                for s in remaining
                if all(fk.parent not in names for fk in s.foreign_keys)
            ]
        )
        remaining = [spec for spec in remaining if spec not in levels[-1]]
    return levels


class _TableLoad:
    """The load of a single table within `load_master_files`.

    The constructor parses new lines and reserves their keys. Only `decide` needs the parent tables.
    """

    def __init__(
        self,
        spec: TableSpec,
        lines: DataFrame,
        snapshots: Mapping[str, DataFrame],
        output: str,
    ):
        self.spec = spec
        self.table = StoredTable(lines.sparkSession, output, spec).start_from(snapshots)
        self.journal = Journal(self.table, output, spec.name, POSITION_COLUMNS)
        new_lines = self.journal.unseen(
            lines.filter(F.col("target_table") == spec.name)
        )
        self.parsed = (
            None if new_lines is None else materialize(parse_lines(new_lines, spec))
        )
        needs_keys = spec.auto_key and self.parsed is not None
        self.new_keys = self._reserve_keys(snapshots) if needs_keys else None

    def _reserve_keys(self, snapshots: Mapping[str, DataFrame]) -> DataFrame:
        children = [
            df for name, df in snapshots.items() if TABLES[name].refers_to(self.spec)
        ]
        id_sources = [
            self.journal.accepted(),
            filter_valid(self.parsed).select("row.*"),
            *children,
        ]
        max_id = get_max_id(id_sources, self.spec.key)
        return reserve_keys(self.parsed, self.spec.key, POSITION_COLUMNS, max_id)

    def decide(self, parents: Mapping[str, DataFrame]) -> DataFrame:
        """Validate and journal new lines, and return the keys that child tables may reference."""
        if self.parsed is not None:
            checked = reject_orphans(self.parsed, self.spec, POSITION_COLUMNS, parents)
            checked = reject_duplicates(
                checked, self.spec, POSITION_COLUMNS, self.journal.accepted()
            )
            if self.spec.auto_key:
                checked = assign_reserved_keys(
                    checked, self.spec.key, POSITION_COLUMNS, self.new_keys
                )
            self.journal.record(checked)
        loaded = self.journal.verdicts().filter(F.col("verdict") == "loaded")
        with_explicit_keys = (
            loaded.filter("not assigned") if self.spec.auto_key else loaded
        )
        stored_keys = self.table.read().select(self.spec.key)
        return stored_keys.union(with_explicit_keys.select(f"row.{self.spec.key}"))


def load_master_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    csv_folder: str | None = None,
    targets: Sequence[TableSpec] = MASTER_TABLES,
) -> DataFrame:
    """Load CSV files into copies of their tables in `output`, enforcing every constraint.

    Returns each data line's verdict, the first that applies of 'ragged', 'bad_value', 'missing',
    'orphan', 'duplicate' and 'loaded'. Rejected lines go to `<output>/quarantine/<table>`. A
    foreign key may reference a stored row or a loaded line with an explicit key. A loaded line
    without a key is assigned one greater than every existing or referenced id. Files already
    processed into the same `output` are skipped, as are files for tables outside `targets`.
    """
    output = output or new_temp_path(spark, "master-files")
    table_names = [
        spec.name for spec in STORED_TABLES if has_table(spark, source, spec.name)
    ]
    snapshots = snapshot(spark, source, table_names)
    lines = read_lines(spark, source, csv_folder, output)
    loads = run_concurrently(
        spark, lambda spec: _TableLoad(spec, lines, snapshots, output), targets
    )

    parents = dict(snapshots)
    for level in _group_by_dependency_level(targets):
        ready_loads = [load for load in loads if load.spec in level]
        keys = run_concurrently(spark, lambda load: load.decide(parents), ready_loads)
        parents.update(zip((spec.name for spec in level), keys))
    # Journal every load before modifying any table, so a restart produces the same verdicts.
    run_concurrently(spark, lambda load: load.journal.carry_out(), loads)
    columns = [*POSITION_COLUMNS, "target_table", "verdict"]
    return union_all(load.journal.verdicts().select(columns) for load in loads)


def load_account_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Return well-formed account lines as complete typed rows, with defaults applied.

    Uniqueness and foreign keys are not checked. Malformed lines go to
    `<output>/quarantine/account_lines`.
    """
    output = output or new_temp_path(spark, "account-files")
    parsed = materialize(parse_lines(read_lines(spark, source, csv_folder), ACCOUNTS))
    get_quarantine_table(spark, output, "account_lines").replace(refused(parsed))
    return filter_valid(parsed).select(*POSITION_COLUMNS, "row.*")


def assign_card_keys(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Return well-formed card lines, generating missing ids and flagging them as `assigned`.

    New ids continue from the largest stored or incoming id, in file and line order. They are
    consecutive and deterministic.
    """
    parsed = filter_valid(
        materialize(parse_lines(read_lines(spark, source, csv_folder), CARDS))
    )
    id_sources = [read_table(spark, source, "cards"), parsed.select("row.*")]
    keys = reserve_keys(
        parsed, "card_id", POSITION_COLUMNS, get_max_id(id_sources, "card_id")
    )
    return assign_reserved_keys(parsed, "card_id", POSITION_COLUMNS, keys).select(
        *POSITION_COLUMNS,
        "row.card_id",
        "row.account_id",
        "row.card_number_hash",
        "assigned",
    )


def _apply_customer_changes() -> Column:
    """Build a struct that merges a parsed line into the `stored` customer, or creates a new one."""
    stored = F.col("stored")
    row = F.col("row")
    received_at = F.col("received_at")

    def merge_column(name: str) -> Column:
        in_header = F.array_contains(F.split("header", ","), name)
        return F.when(in_header, row[name]).otherwise(stored[name]).alias(name)

    new_values = [merge_column(name) for name in UPDATABLE_CUSTOMER_COLUMNS]
    old_values = [stored[name].alias(name) for name in UPDATABLE_CUSTOMER_COLUMNS]
    is_new = stored.isNull()
    is_changed = F.struct(*new_values) != F.struct(*old_values)
    return F.struct(
        row["customer_id"].alias("customer_id"),
        *new_values,
        F.when(is_new, received_at).otherwise(stored["created_at"]).alias("created_at"),
        F.when(is_new | is_changed, received_at)
        .otherwise(stored["updated_at"])
        .alias("updated_at"),
    )


def upsert_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert the customer files into `<output>/customers`, which is initialized from `source`.

    Only the latest valid line per customer is applied, unless a previous run applied a later one.
    It sets only the columns in its header, and `updated_at` changes only if a value changes.
    Returns the merged table with this run's `action` for each row: 'inserted', 'updated' or
    'unchanged'. Lines that are invalid or lack a customer id are appended to
    `<output>/quarantine/customer_changes`.
    """
    output = output or new_temp_path(spark, "customers")
    table = StoredTable(spark, output, CUSTOMERS).start_from(source)
    return UpsertJournal(table, output, "customer_changes", POSITION_COLUMNS).merge(
        read_lines(spark, source, csv_folder, output).filter(
            F.col("target_table") == "customers"
        ),
        lambda lines: materialize(
            parse_lines(lines, replace(CUSTOMERS, auto_key=False))
        ),
        _apply_customer_changes(),
    )
