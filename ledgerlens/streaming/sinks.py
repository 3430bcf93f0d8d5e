"""Idempotent streaming sinks.

Spark replays the last micro-batch after a restart. Writes here are either tagged with their
batch label or overwrite the whole table, so a replay has no effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.session import cached
from ledgerlens.sources.outputs import KeyedTable, OutputTable


def read_or_empty(table: OutputTable) -> DataFrame:
    """Read the table, returning an empty DataFrame if no batch has been written yet."""
    return table.read(table.live_folders())


def to_files(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append each row exactly once using Spark's built-in file sink."""
    return stream.writeStream.format("parquet").option("path", path)


def to_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch, cached to avoid rereads, and its write label."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, f"batch{batch_id}")

    return stream.writeStream.foreachBatch(process_cached_batch)


def to_snapshots(aggregate_df: DataFrame, table: OutputTable) -> DataStreamWriter:
    """Overwrite `table` with the complete aggregate after every micro-batch."""

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        # No label: a replayed batch must be recomputed, or Spark cannot commit its state.
        table.replace(batch_df)

    return aggregate_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)


def apply_diff(
    table: KeyedTable, before: DataFrame, after: DataFrame, label: str
) -> None:
    """Replace the stored rows `before` with `after`, skipping unchanged rows."""
    table.revise(before.subtract(after), after.subtract(before), label)
