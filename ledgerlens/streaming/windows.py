"""Streaming fraud rules over time windows.

A transaction's arrival time is `created_at`, or its event time if that is null. Rows delayed by more
than `lateness_seconds` are late: they go to `<output>/late` and are excluded from all rules. Every
other row counts regardless of file order, so windows cannot be closed by a watermark. Instead each
micro-batch appends its rule's state to a date-partitioned table under `<output>/evidence`, and
re-evaluates only the affected accounts or cards and days.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day, truncate_to_minute, seconds
from ledgerlens.functions.literals import literal_array
from ledgerlens.functions.money import total
from ledgerlens.functions.signals import is_type
from ledgerlens.operators.frames import empty
from ledgerlens.operators.joins import filter_to_batch_keys
from ledgerlens.plans.rules import burst_measures
from ledgerlens.plans.timed_rules import HOP_COLUMNS, card_uses, city_hops
from ledgerlens.schema import TIME, TXNS
from ledgerlens.session import cached, run_concurrently, new_temp_path
from ledgerlens.sources.outputs import KeyedTable, OutputTable
from ledgerlens.sources.tables import Source
from ledgerlens.streaming.runner import CATCH_UP, StreamingJob, Pace
from ledgerlens.streaming.sinks import apply_diff, to_batches
from ledgerlens.thresholds import DEFAULTS, Thresholds

_DAY = 86_400
_BURSTS = f"account_id bigint, txn_count bigint, window_start {TIME}, window_end {TIME}"
_OUTFLOWS = "account_id bigint, txn_date date, total_out decimal(28,2)"
_HOPS = (
    "card_id bigint, transaction_id bigint, prev_city string, merchant_city string, "
    f"gap_seconds bigint, txn_timestamp {TIME}"
)


@dataclass(frozen=True)
class _StreamingRule:
    """An incremental rule: `condense` reduces transactions to state, and `judge` derives `findings`.

    Both outputs have the `subject` key as their first column and include the time column of
    `findings`. A finding depends on state from its own day and at most `lookback` seconds before it.
    """

    subject: str
    condense: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    findings: KeyedTable
    lookback: int = 0

    def follow(self, job: StreamingJob, limits: Thresholds) -> DataFrame:
        spark, time_col = job.spark, self.findings.time
        ddl = self.condense(empty(spark, TXNS.ddl)).schema.toDDL()
        state_table = KeyedTable(
            spark, f"{job.output}/evidence/{job.name}", ddl, [], time_col
        )
        late_table = OutputTable(spark, f"{job.output}/late")
        deadline = F.col("txn_timestamp") + seconds(limits.lateness_seconds)
        is_late = F.coalesce("created_at", "txn_timestamp") > deadline

        def process_batch(batch_df: DataFrame, label: str) -> None:
            with cached(self.condense(batch_df.filter(~is_late))) as new_state:
                before, after = self._judge_again(new_state, state_table, label)
                with cached(after):
                    writes = (
                        lambda: state_table.append(new_state, label).compact(),
                        lambda: apply_diff(self.findings, before, after, label),
                        lambda: late_table.append(batch_df.filter(is_late), label),
                    )
                    run_concurrently(spark, lambda write: write(), writes)

        job.run(lambda txns: to_batches(txns, process_batch), "txns")
        return self.findings.rows()

    def _judge_again(
        self, new_state: DataFrame, state_table: KeyedTable, label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed versions of the findings that `new_state` can affect."""
        event_time = F.col(self.findings.time).cast(TIME)
        day, end_day = (
            F.unix_date(t.cast("date"))
            for t in (event_time, event_time + seconds(self.lookback))
        )
        days = {
            n
            for (n,) in new_state.select(F.explode(F.sequence(day, end_day)))
            .distinct()
            .collect()
        }
        day_offsets = range(math.ceil(self.lookback / _DAY) + 1)
        history = state_table.rows(
            {epoch_day - offset for epoch_day in days for offset in day_offsets}
        )

        before = filter_to_batch_keys(self.findings.rows(days), new_state, self.subject)
        stored_state = filter_to_batch_keys(history, new_state, self.subject)
        # A batch replayed after a restart may have already written its state.
        after = self.judge(
            stored_state
            if state_table.has(label)
            else new_state.unionByName(stored_state)
        )
        is_affected = F.array_contains(literal_array(days, "int"), day)
        return before, after.filter(is_affected).select(before.columns)


def stream_minute_velocity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Flag accounts with over `velocity` transactions per calendar minute in `<output>/bursts`."""
    output = output or new_temp_path(spark, "minute-velocity")

    def pre_aggregate(txns: DataFrame) -> DataFrame:
        by_minute = txns.groupBy(
            "account_id", truncate_to_minute("txn_timestamp").alias("minute")
        )
        return by_minute.agg(*burst_measures())

    def evaluate(minute_counts: DataFrame) -> DataFrame:
        return (
            minute_counts.groupBy("account_id", "minute")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.min("window_start").alias("window_start"),
                F.max("window_end").alias("window_end"),
            )
            .filter(F.col("txn_count") > limits.velocity)
        )

    key = ["account_id", "window_start"]
    bursts = KeyedTable(spark, f"{output}/bursts", _BURSTS, key, "window_start")
    job = StreamingJob(spark, source, output, "bursts", pace)
    return _StreamingRule("account_id", pre_aggregate, evaluate, bursts).follow(
        job, limits
    )


def stream_daily_outflow(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Flag accounts whose daily debit total exceeds `outflow` in `<output>/outflows`.

    A finding is retracted if a negative debit brings the day's total back within the threshold.
    """
    output = output or new_temp_path(spark, "daily-outflow")
    key = ["account_id", "txn_date"]

    def pre_aggregate(txns: DataFrame) -> DataFrame:
        debits = txns.filter(is_type("debit")).withColumn(
            "txn_date", truncate_to_day("txn_timestamp")
        )
        return debits.groupBy(key).agg(total("amount").alias("total_out"))

    def evaluate(subtotals: DataFrame) -> DataFrame:
        daily_totals = subtotals.groupBy(key).agg(total("total_out").alias("total_out"))
        return daily_totals.filter(F.col("total_out") > limits.outflow)

    outflows = KeyedTable(spark, f"{output}/outflows", _OUTFLOWS, key, "txn_date")
    job = StreamingJob(spark, source, output, "outflows", pace)
    return _StreamingRule("account_id", pre_aggregate, evaluate, outflows).follow(
        job, limits
    )


def stream_card_city_hop(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Flag rapid consecutive uses of a card in different cities in `<output>/hops`.

    An out-of-order transaction can fall between two others, creating or retracting a finding.
    """
    output = output or new_temp_path(spark, "card-city-hop")
    hops = KeyedTable(
        spark, f"{output}/hops", _HOPS, ["transaction_id"], "txn_timestamp"
    )
    evaluate = partial(city_hops, limits=limits)
    rule = _StreamingRule(
        "card_id", card_uses, evaluate, hops, limits.card_span_seconds
    )
    return rule.follow(
        StreamingJob(spark, source, output, "hops", pace), limits
    ).select(*HOP_COLUMNS)
