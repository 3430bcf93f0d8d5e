"""Event-time operators: sliding-window counts, as-of joins, time-range sums and sessionization.

None of these joins events to one another, which would be quadratic for a hot key. Each merges its
inputs into one sequence per key and computes a running aggregate over it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import seconds, time_bucket_start
from ledgerlens.operators.ordered import with_running_aggregates

_ORDER = ("_at", "_turn", "_id")


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a `time` column and a unique `id` column, both non-null."""

    rows: DataFrame
    time: str
    id: str

    def place(self, tiebreaker: Column, offset: Column | None = None) -> list[Column]:
        """Return the sort columns for the merged sequence. `tiebreaker` orders equal timestamps."""
        timestamp = F.col(self.time) if offset is None else F.col(self.time) + offset
        return [
            value.alias(name)
            for value, name in zip((timestamp, tiebreaker, F.col(self.id)), _ORDER)
        ]


def peak_counts(events: Timeline, key: str, window_seconds: int) -> DataFrame:
    """Return each key's `peak_count`: its maximum event count in any `(t - window_seconds, t]`.

    Each event emits +1 at its timestamp and -1 after `window_seconds`. Decrements sort before
    increments at the same timestamp, which makes the window start exclusive.
    """
    delta = F.col("_turn")
    deltas = events.rows.withColumn("_turn", F.explode(F.lit([1, -1]))).select(
        key,
        *events.place(
            delta, F.when(delta == 1, seconds(0)).otherwise(seconds(window_seconds))
        ),
    )
    counts = with_running_aggregates(
        deltas, key, _ORDER, F.sum, {"level": delta}, size=2 * events.rows.count()
    )
    return counts.groupBy(key).agg(F.max("level").alias("peak_count"))


def as_of_join(probes: Timeline, events: Timeline, key: str) -> DataFrame:
    """Left-join each probe row to the latest event with the same key at or before its timestamp.

    Timestamp ties resolve to the highest event id. The two sides must share no column but `key`.
    """
    payload_cols = [
        name
        for name in events.rows.columns
        if name not in (key, events.time, events.id)
    ]
    event = F.struct(events.time, events.id, *payload_cols).alias("_event")
    merged = (
        probes.rows.select("*", *probes.place(F.lit(1)))
        .unionByName(events.rows.select(key, event, *events.place(F.lit(0))), True)
        .filter(F.col(key).isNotNull())
    )
    matched = (
        with_running_aggregates(merged, key, _ORDER, F.max, {"_event": F.col("_event")})
        .filter(F.col("_turn") == 1)
        .select(*probes.rows.columns, "_event.*")
    )
    return matched.unionByName(
        probes.rows.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def with_time_range_sums(
    probes: Timeline,
    events: Timeline,
    key: str,
    window_seconds: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add sums of `values` over same-key events in a window relative to each probe's time t; 0 if none.

    A positive `window_seconds` covers `[t, t + window_seconds)` and a negative one covers
    `(t + window_seconds, t]`. Each sum is the difference between the running totals at the bounds.
    """
    direction = 1 if window_seconds > 0 else -1
    side = F.col("_side")
    offset = F.when(side == direction, seconds(window_seconds)).otherwise(seconds(0))
    # On timestamp ties, lookahead bounds sort before the events and lookback bounds after them.
    bounds = probes.rows.withColumn("_side", F.explode(F.lit([-1, 1]))).select(
        key, *probes.place(F.lit(-direction), offset), side
    )
    value_cols = (value.alias(name) for name, value in values.items())
    merged = events.rows.select(key, *events.place(F.lit(0)), *value_cols).unionByName(
        bounds, True
    )

    def range_sum(name: str) -> Column:
        running_total = F.coalesce(name, F.lit(0))
        return F.sum(F.when(side == 1, running_total).otherwise(-running_total)).alias(
            name
        )

    totals = (
        with_running_aggregates(
            merged, key, _ORDER, F.sum, {name: F.col(name) for name in values}
        )
        .filter(side.isNotNull())
        .groupBy(F.col("_id").alias(probes.id))
        .agg(*map(range_sum, values))
    )
    return probes.rows.join(totals, probes.id)


def aggregate_time_buckets(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Compute `run_start`, `run_end` and `aggs` per key and time bucket (`slot`) of `gap_seconds`.

    No gap within a bucket can end a session, and even the hottest key has just one row per bucket.
    """
    bounds = F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end")
    return events.groupBy(
        key, time_bucket_start(time_col, gap_seconds).alias("slot")
    ).agg(*bounds, *aggs)


def assign_session_ids(intervals: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add a per-key session id, `run`, to each interval. A gap over `gap_seconds` starts a session."""
    window = Window.partitionBy(key).orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", F.col("run_start") > max_previous_end + seconds(gap_seconds)
    )
    return flagged.withColumn("run", F.count_if("_opens").over(window)).drop("_opens")
