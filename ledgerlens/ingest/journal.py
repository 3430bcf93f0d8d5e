"""Write-ahead journals for exactly-once loads that write to multiple tables.

A load records its validation results in a single journal write before applying them. On restart
it replays pending entries and processes only the files or messages not yet in the journal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.ingest.constraints import filter_valid, refused
from ledgerlens.operators.frames import union_all
from ledgerlens.operators.joins import (
    filter_to_batch_keys,
    split_by_candidate_keys,
    find_unmatched_rows,
)
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import StoredTable


def get_quarantine_table(spark: SparkSession, output: str, name: str) -> OutputTable:
    """Return the table that holds rejected input for correction and resubmission."""
    return OutputTable(spark, f"{output}/quarantine/{name}")


class Journal:
    """A write-ahead log of parsed rows and their final verdicts for the load `name` into `table`.

    `position_columns` orders incoming rows, and its first column identifies a file or message.
    """

    def __init__(
        self,
        table: StoredTable,
        output: str,
        name: str,
        position_columns: Sequence[str],
    ):
        self.table = table
        self.name = name
        self.position = list(position_columns)
        self.entries = OutputTable(table.spark, f"{output}/journal/{name}")
        self.rejects = get_quarantine_table(table.spark, output, name)

    def unseen(self, incoming: DataFrame) -> DataFrame | None:
        """Return rows from files or messages not yet journaled, or None if there are none."""
        if not self.entries.exists():
            return incoming
        new_rows = find_unmatched_rows(self.entries.read(), incoming, self.position[0])
        return None if new_rows.isEmpty() else new_rows

    def accepted(self) -> DataFrame:
        """Return stored rows plus any that an interrupted run accepted but may not have written."""
        pending = (
            filter_valid(batch).select("row.*") for batch in self._unfinished().values()
        )
        return union_all([self.table.rows().select(self.table.spec.columns), *pending])

    def record(self, batch: DataFrame) -> None:
        self.entries.append(batch)

    def carry_out(self) -> list[DataFrame]:
        """Apply and return pending batches, storing valid rows and quarantining the rest."""
        pending = self._unfinished()
        for label, batch in pending.items():
            self._store(filter_valid(batch), label)
            self.rejects.append(refused(batch), label)
        return list(pending.values())

    def verdicts(self) -> DataFrame:
        """Return all journal entries. Accepted rows have the verdict 'loaded'."""
        return self.entries.read().withColumn(
            "verdict", F.coalesce("verdict", F.lit("loaded"))
        )

    def _store(self, accepted: DataFrame, label: str) -> None:
        self.table.append(accepted.select("row.*"), label).compact()

    def _unfinished(self) -> dict[str, DataFrame]:
        """Return pending batches by label, oldest first.

        Batches are applied in order, so the pending ones are always the most recent.
        """
        folders = {
            f"{self.name}.{write.number}": write.folder
            for write in self.entries.writes()
        }
        labels = list(takewhile(lambda label: not self.rejects.has(label), folders))
        return {
            label: self.entries.read([folders[label]]) for label in reversed(labels)
        }


class UpsertJournal(Journal):
    """A journal of upserts. Per key, only the version with the highest position ever seen applies.

    Each entry also holds the previously `stored` row and the `action` taken, as an audit trail.
    """

    def merge(
        self,
        incoming: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        merge_expr: Column,
    ) -> DataFrame:
        """Upsert unprocessed rows from `incoming`, and return the table with this run's `action`.

        `parse` parses and validates incoming rows. `merge_expr` builds the row to store from the
        incoming columns, the parsed `row`, and the `stored` row (null for a new key).
        """
        applied = self.carry_out()
        if (new_rows := self.unseen(incoming)) is not None:
            self.record(self._decide(parse(new_rows), merge_expr))
            applied += self.carry_out()
        key = self.table.spec.key
        merged = self.table.rows()
        if not applied:
            return merged.withColumn("action", F.lit("unchanged"))
        changes = union_all(applied).filter(F.col("action").isNotNull())
        actions = changes.groupBy(f"row.{key}").agg(F.min("action").alias("action"))
        candidates, others = split_by_candidate_keys(merged, actions, [key])
        result = candidates.join(actions, key, "left").unionByName(
            others, allowMissingColumns=True
        )
        return result.fillna({"action": "unchanged"})

    def _decide(self, parsed: DataFrame, merge_expr: Column) -> DataFrame:
        spec, stored = self.table.spec, F.col("stored")

        def get_versions(df: DataFrame) -> DataFrame:
            return filter_valid(df).select(f"row.{spec.key}", *self.position)

        versions = incoming = get_versions(parsed)
        if self.entries.exists():
            versions = versions.union(
                filter_to_batch_keys(
                    get_versions(self.entries.read()), incoming, spec.key
                )
            )
        candidates, _ = split_by_candidate_keys(self.table.rows(), incoming, [spec.key])
        existing = filter_to_batch_keys(candidates, incoming, spec.key)
        latest_versions = (
            versions.groupBy(spec.key)
            .agg(F.max(F.struct(*self.position)).alias("newest"))
            .join(
                existing.select(spec.key, F.struct(*spec.columns).alias("stored")),
                spec.key,
                "left",
            )
            .select("newest.*", "stored", F.lit(True).alias("is_newest"))
        )
        is_new = F.col("is_newest") & stored.isNull()
        is_changed = F.col("row") != stored
        return (
            parsed.join(latest_versions, self.position, "left")
            .withColumn(
                "row", F.when(F.col("is_newest"), merge_expr).otherwise(F.col("row"))
            )
            .withColumn(
                "action", F.when(is_new, "inserted").when(is_changed, "updated")
            )
            .drop("is_newest")
        )

    def _store(self, accepted: DataFrame, label: str) -> None:
        outdated = accepted.filter(F.col("action") == "updated").select("stored.*")
        self.table.revise(
            outdated, accepted.dropna(subset="action").select("row.*"), label
        )
