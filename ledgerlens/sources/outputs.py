"""Parquet output tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new, and append mode duplicates rows
when a job is rerun. Instead, each write goes to a new numbered folder and is committed only once
Spark has written its `_SUCCESS` marker:

    txns/00000001-full/           full snapshot of the table
    txns/00000002-part-<label>/   appended rows
    txns/00000003-swap-<label>/   appended rows, replacing the partitions listed in `_replaces`
    txns/00000004-tidy/           compaction: like swap, but the same rows in fewer files

Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Container, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.functions.clock import day_number, truncate_to_day
from ledgerlens.operators.frames import empty
from ledgerlens.operators.joins import split_by_candidate_keys
from ledgerlens.sources import folders

EVENT_DATE = "event_date"
MAX_FOLDERS_PER_PARTITION = 32

_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(full|part|swap|tidy)(?:-([\w.-]+))?")
_REPLACES = "_replaces"


@dataclass(frozen=True)
class Commit:
    folder: str
    number: int
    kind: str
    label: str | None


class OutputTable:
    """A table at `path`. Reads use `schema`, which each write updates, or infer it if unset."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        # Completed commits are immutable, so their status and listings can be cached.
        self._finished: set[str] = set()
        self._listings: dict[str, list[str]] = {}

    def replace(self, df: DataFrame, label: str | None = None) -> OutputTable:
        """Overwrite the table with `df`. Readers see the old rows until the write commits.

        No-op if the latest commit already has `label`.
        """
        return (
            self if label and self.label() == label else self._write(df, "full", label)
        )

    def append(
        self, df: DataFrame, label: str | None = None, replacing: Collection[str] = ()
    ) -> OutputTable:
        """Atomically clear the partitions in `replacing` and append `df`.

        No-op if any completed commit already has `label`.
        """
        if label and self.has(label):
            return self
        return self._write(df, "swap" if replacing else "part", label, replacing)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact the partitions that are fragmented across more than `max_folders` folders."""
        if self.partition_by and len(self.live_folders()) > max_folders:
            fragmented = {
                k: v for k, v in self.partitions().items() if len(v) > max_folders
            }
            if fragmented:
                df = self.read(
                    [folder for paths in fragmented.values() for folder in paths]
                )
                self._write(df, "tidy", None, fragmented)

    def writes(self) -> Iterator[Commit]:
        """Return the completed commits, newest first."""
        return filter(self._is_finished, self._attempts())

    def exists(self) -> bool:
        return any(self.writes())

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return any(c.label == label and self._is_finished(c) for c in self._attempts())

    def label(self) -> str | None:
        """Return the label of the latest completed commit."""
        return next((commit.label for commit in self.writes()), None)

    def live_folders(self, as_of: int | None = None) -> list[str]:
        """Return the live Parquet folders, oldest first, optionally as of commit `as_of`."""
        live_paths, replaced = [], set()
        for commit in self.writes():
            if as_of is not None and commit.number > as_of:
                continue
            if replaced and not replaced.isdisjoint(
                partitions := self._partitions_in(commit.folder)
            ):
                live_paths += [
                    folder
                    for value, folder in partitions.items()
                    if value not in replaced
                ]
            else:
                live_paths.append(commit.folder)
            if commit.kind == "full":
                break
            if commit.kind != "part":
                replaced.update(self._entries(f"{commit.folder}/{_REPLACES}"))
        return live_paths[::-1]

    def partitions(self) -> dict[str, list[str]]:
        """Map each `partition_by` value to its live folders."""
        paths_by_partition = defaultdict(list)
        for live_path in self.live_folders():
            for value, folder in self._partitions_in(live_path).items():
                paths_by_partition[value].append(folder)
        return dict(paths_by_partition)

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current table, or only the folders in `paths`, in a single scan.

        The result is a snapshot that later writes do not affect.
        """
        scan_paths = self.live_folders() if paths is None else paths
        if paths is None and not scan_paths:
            raise FileNotFoundError(f"No finished table at {self.path}")
        if not scan_paths:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).parquet(*scan_paths)

    def _attempts(self) -> list[Commit]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch,
            reversed(folders.entries(self.spark, self.path)),
        )
        return [
            Commit(f"{self.path}/{m[0]}", int(m[1]), m[2], m[3]) for m in matches if m
        ]

    def _is_finished(self, commit: Commit) -> bool:
        if commit.folder in self._finished or folders.exists(
            self.spark, f"{commit.folder}/_SUCCESS"
        ):
            self._finished.add(commit.folder)
        return commit.folder in self._finished

    def _entries(self, folder: str) -> list[str]:
        if folder not in self._listings:
            self._listings[folder] = folders.entries(self.spark, folder)
        return self._listings[folder]

    def _partitions_in(self, folder: str) -> dict[str, str]:
        """Map partition values to paths for a commit folder or a single partition folder."""
        parent, _, name = folder.rpartition("/")
        parent, names = (
            (parent, [name]) if "=" in name else (folder, self._entries(folder))
        )
        return {
            name.partition("=")[2]: f"{parent}/{name}" for name in names if "=" in name
        }

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to partition and sort `df` before it is written."""
        return df

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        replacing: Collection[str] = (),
    ) -> OutputTable:
        commit_number = 1 + max(
            (commit.number for commit in self._attempts()), default=0
        )
        commit_name = f"{commit_number:08d}-{kind}" + (f"-{label}" if label else "")
        if not _COMMIT_NAME_PATTERN.fullmatch(commit_name):
            raise ValueError(
                f"A label takes letters, digits, '_', '.' and '-' only: {label!r}"
            )
        for value in replacing:
            folders.create(self.spark, f"{self.path}/{commit_name}/{_REPLACES}/{value}")
        df = self._arrange(df)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(
            f"{self.path}/{commit_name}",
            "append" if replacing else "error",
            self.partition_by,
        )
        self.schema = df.schema
        return self


class KeyedTable(OutputTable):
    """A table with schema `ddl` and a unique `key`, partitioned by the date of `time` if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        time: str | None,
    ):
        partitioned_ddl = f"{ddl}, {EVENT_DATE} date"
        super().__init__(
            spark, path, partitioned_ddl if time else ddl, EVENT_DATE if time else None
        )
        self.key, self.time = list(key), time

    def rows(self, days: Container[int] | None = None) -> DataFrame:
        """Read all rows, or only the partitions whose `day_number` is in `days`.

        Pruned partition folders are never listed. The result is empty before the first commit.
        """
        if days is None:
            return self.read(self.live_folders()).drop(EVENT_DATE)
        partitions = self.partitions().items()
        selected = (
            paths
            for day, paths in partitions
            if day_number(date.fromisoformat(day)) in days
        )
        return self.read([folder for paths in selected for folder in paths]).drop(
            EVENT_DATE
        )

    def revise(self, removed: DataFrame, added: DataFrame, label: str) -> None:
        """Delete `removed` by key and insert `added` in one commit, idempotent per `label`.

        Only date partitions with deletes are rewritten. Deleting from an unpartitioned table
        rewrites it in full.
        """
        if self.has(label):
            return

        def apply_changes(existing: DataFrame) -> DataFrame:
            removed_keys = removed.select(self.key)
            candidates, unaffected = split_by_candidate_keys(
                existing, removed_keys, self.key
            )
            retained = candidates.join(removed_keys, self.key, "left_anti")
            return added.unionByName(retained).unionByName(unaffected)

        if self.time:
            dates = [
                day
                for (day,) in removed.select(truncate_to_day(self.time))
                .distinct()
                .collect()
            ]
            df = (
                apply_changes(self.rows(set(map(day_number, dates))))
                if dates
                else added
            )
            self.append(df, label, replacing=list(map(str, dates)))
        elif removed.isEmpty():
            self.append(added, label)
        else:
            self.replace(apply_changes(self.rows()), label)
        self.compact()

    def _arrange(self, df: DataFrame) -> DataFrame:
        if not self.time:
            return df
        return df.withColumn(EVENT_DATE, truncate_to_day(self.time)).hint(
            "rebalance", EVENT_DATE
        )
