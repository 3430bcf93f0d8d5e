"""Streaming jobs that maintain the transaction table and daily KPIs from out-of-order data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.functions.money import total
from ledgerlens.functions.signals import has_status, is_type
from ledgerlens.ingest.constraints import filter_valid, refused
from ledgerlens.ingest.journal import get_quarantine_table
from ledgerlens.ingest.parsing import parse_messages
from ledgerlens.operators.frames import empty
from ledgerlens.operators.joins import filter_to_batch_keys
from ledgerlens.schema import TXNS, Field
from ledgerlens.session import cached, new_temp_path
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, StoredTable
from ledgerlens.streaming.runner import CATCH_UP, StreamingJob, Pace
from ledgerlens.streaming.sinks import read_or_empty, to_batches, to_snapshots

# The `feed_id` of the source message serves as each row's version.
_VERSIONED_TXNS = replace(TXNS, fields=(*TXNS.fields, Field("feed_id", "bigint")))


def stream_feed_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the latest valid version of each transaction into `<output>/txns` as a full row.

    An older, redelivered or invalid message never replaces a newer one; invalid ones go to
    `<output>/quarantine/txn_feed`. Foreign keys are not checked, since a card or merchant may be
    loaded after its first transaction. New transactions are appended, and only date partitions
    with an outdated version are rewritten, so `output` is always a valid source with one row per
    transaction. Returns the table's main columns.
    """
    output = output or new_temp_path(spark, "feed-upsert")
    table = StoredTable(spark, output, _VERSIONED_TXNS)
    key = TXNS.key
    quarantine = get_quarantine_table(spark, output, "txn_feed")

    def upsert_batch(messages: DataFrame, label: str) -> None:
        quarantine.append(refused(messages), label)
        versions = filter_valid(messages).select("row.*", "feed_id")
        latest = versions.groupBy(key).agg(
            F.max_by(F.struct("*"), "feed_id").alias("new")
        )
        existing = filter_to_batch_keys(table.rows(), versions, key).select(
            key, "feed_id", TXNS.event_time
        )
        is_newer = F.col("feed_id").isNull() | (F.col("new.feed_id") > F.col("feed_id"))
        with cached(latest.join(existing, key, "left").filter(is_newer)) as changes:
            table.revise(
                changes.dropna(subset="feed_id"), changes.select("new.*"), label
            )

    job = StreamingJob(spark, source, output, "txns", pace)
    job.run(lambda feed: to_batches(parse_messages(feed), upsert_batch), "txn_feed")
    return table.rows().select(
        "transaction_id",
        "feed_id",
        "account_id",
        "transaction_type",
        "amount",
        "status",
        "txn_timestamp",
    )


def stream_daily_kpis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the daily count, failure count, debit total and mean amount in `<output>/daily_kpis`.

    State is only one row per day, so no watermark is used and late rows always update their day.
    """
    output = output or new_temp_path(spark, "daily-kpis")

    def aggregate_by_day(txns: DataFrame) -> DataFrame:
        return txns.groupBy(truncate_to_day("txn_timestamp").alias("txn_date")).agg(
            F.count("*").alias("total_transactions"),
            F.count_if(has_status("failed")).alias("failed_count"),
            total(F.when(is_type("debit"), F.col("amount"))).alias("total_debit"),
            F.avg("amount").alias("avg_txn_amount"),
        )

    table = OutputTable(
        spark, f"{output}/daily_kpis", aggregate_by_day(empty(spark, TXNS.ddl)).schema
    )
    job = StreamingJob(spark, source, output, "daily_kpis", pace)
    job.run(lambda txns: to_snapshots(aggregate_by_day(txns), table), "txns")
    return read_or_empty(table)
