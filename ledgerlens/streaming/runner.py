"""Read tables as streams and run checkpointed streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.schema import TABLES
from ledgerlens.session import default_settings, get_shuffle_parallelism
from ledgerlens.sources import folders
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table, find_stored_table

# By default, Spark skips files more than a week older than the newest file it has seen.
_ANY_FILE_AGE = "100000d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size of a job. Neither setting affects its result.

    By default the job processes all available input in one batch and returns; rerun it with the
    same output folder to resume. With `every_seconds` it keeps running, triggering at that interval.
    """

    every_seconds: int | None = None
    files_per_batch: int | None = None


CATCH_UP = Pace()


def _get_stream_input_folders(table: OutputTable, offset_path: str) -> list[str]:
    """Return the folders of the stream's initial snapshot and of all appends committed since.

    The write number of the initial snapshot is recorded under `offset_path`. A stream cannot
    retract processed rows, so this raises ValueError if existing rows have changed since then.
    """
    writes = list(table.writes())
    if not folders.entries(table.spark, offset_path):
        folders.create(table.spark, f"{offset_path}/{writes[0].number}")
    start = int(folders.entries(table.spark, offset_path)[0])
    new_writes = [write for write in writes if write.number > start]
    if overwrites := [
        write.folder for write in new_writes if write.kind in ("full", "swap")
    ]:
        raise ValueError(
            f"{overwrites[-1]} changed rows that were streamed; use a new output folder"
        )
    return table.live_folders(start) + [
        write.folder for write in new_writes if write.kind == "part"
    ]


def _streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for large state. A query keeps the settings it starts with."""
    prefix = "spark.sql.streaming.stateStore"
    return {
        "spark.sql.shuffle.partitions": str(get_shuffle_parallelism(spark)),
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query over `source` that resumes from `<output>/checkpoints/<name>`."""

    spark: SparkSession
    source: Source
    output: str
    name: str
    pace: Pace

    def run(self, build_writer: Callable[..., DataStreamWriter], *tables: str) -> None:
        """Read `tables` as streams, pass them to `build_writer` and run the resulting query.

        Each stream reads the files landing in `<table>.parquet`, the committed writes of a stored
        table, or the streaming DataFrame of that name. Committed writes are listed only at query
        start, so a query that reads a stored table is restarted at each interval.
        """
        interval = self.pace.every_seconds
        if interval and not any(
            find_stored_table(self.spark, self.source, name) for name in tables
        ):
            self._run_once(build_writer, tables, processingTime=f"{interval} seconds")
            return
        self._run_once(build_writer, tables, availableNow=True)
        while interval:
            time.sleep(interval)
            self._run_once(build_writer, tables, availableNow=True)

    def _run_once(
        self,
        build_writer: Callable[..., DataStreamWriter],
        tables: tuple[str, ...],
        **trigger: object,
    ) -> None:
        writer = build_writer(*map(self._read, tables)).trigger(**trigger)
        with default_settings(self.spark, _streaming_defaults(self.spark)):
            query = writer.start(
                checkpointLocation=f"{self.output}/checkpoints/{self.name}"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self, table: str) -> DataFrame:
        if isinstance(self.source, Mapping):
            return read_table(self.spark, self.source, table)
        reader = self.spark.readStream.schema(TABLES[table].ddl).option(
            "maxFileAge", _ANY_FILE_AGE
        )
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        path = f"{self.source}/{table}.parquet"
        if stored := find_stored_table(self.spark, self.source, table):
            input_folders = _get_stream_input_folders(
                stored, f"{self.output}/checkpoints/{self.name}.{table}"
            )
            names = ",".join(
                folder.removeprefix(f"{stored.path}/") for folder in input_folders
            )
            return reader.parquet(
                f"{stored.path}/{{{names}}}", recursiveFileLookup=True
            )
        if folders.is_file(self.spark, path):
            # The file source accepts a folder or a glob pattern, but not the path of a single file.
            path = f"{self.source}/{{{table}.parquet}}"
        return reader.parquet(path)
