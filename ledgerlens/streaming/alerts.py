"""Streaming fraud rules that handle out-of-order input and never drop late data."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import seconds, time_bucket_start
from ledgerlens.operators.frames import empty
from ledgerlens.operators.joins import lookup, filter_to_batch_keys, plan_saltings
from ledgerlens.operators.timeline import assign_session_ids, aggregate_time_buckets
from ledgerlens.plans.rules import rule_risky_merchants
from ledgerlens.schema import LOGINS, MONEY, TIME, TXN_ORDER, TXNS
from ledgerlens.session import cached, new_temp_path
from ledgerlens.sources.outputs import KeyedTable, OutputTable
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.streaming.runner import CATCH_UP, StreamingJob, Pace
from ledgerlens.streaming.sinks import apply_diff, read_or_empty, to_batches, to_files
from ledgerlens.thresholds import DEFAULTS, Thresholds

# Number of salt values per account and time bucket in the stream-stream join. The salt is part of
# the join state, so this value must not change once a stream has started.
PAIR_SALTS = 8

_RUNS = f"customer_id bigint, run_start {TIME}, run_end {TIME}, failed_attempts bigint"
_ALERT_COLUMNS = {
    "transaction_id": "bigint",
    "rule_name": "string",
    "account_id": "bigint",
    "customer_id": "bigint",
    "amount": MONEY,
    "txn_timestamp": TIME,
}


def stream_txn_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Append an alert to `<output>/alerts` for each rule that an incoming transaction matches.

    The rules cover large amounts, late-night activity, risky locations and risky merchants. Alerts
    include the account owner, if known. The account and merchant dimensions are read once at
    startup and filtered to each micro-batch's keys before joining.
    """
    output = output or new_temp_path(spark, "txn-alerts")
    table = OutputTable(
        spark, f"{output}/alerts", ", ".join(map(" ".join, _ALERT_COLUMNS.items()))
    )
    account_owners = read_table(spark, source, "accounts").select(
        "account_id", "customer_id"
    )
    risky_merchants = rule_risky_merchants(spark, source, limits)[
        "merchant_id", "merchant_category_code"
    ]
    rules = {
        "large_amount": signals.is_large(limits),
        "late_night": signals.is_late_night(limits),
        "risky_locations": signals.in_risky_city(limits),
        "risky_merchants": signals.in_risky_category(limits),
    }

    def append_alerts(batch: DataFrame, label: str) -> None:
        salting_plans = plan_saltings(batch, ["merchant_id", "account_id"])

        def join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
            filtered_dim = filter_to_batch_keys(dimension, batch, key)
            return lookup(
                df, filtered_dim, key, ["transaction_id"], salting=salting_plans[key]
            )

        matches = signals.explode_matches(
            join_dimension(batch, risky_merchants, "merchant_id"), rules, "rule_name"
        )
        table.append(
            join_dimension(matches, account_owners, "account_id").select(
                *_ALERT_COLUMNS
            ),
            label,
        )

    input_cols = [*TXN_ORDER, "account_id", "merchant_id", "amount", "merchant_city"]
    job = StreamingJob(spark, source, output, "alerts", pace)
    with cached(account_owners), cached(risky_merchants):
        job.run(lambda txns: to_batches(txns.select(input_cols), append_alerts), "txns")
    return read_or_empty(table)


def stream_login_failure_runs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Maintain runs of more than `failed_logins` failed logins in `<output>/failure_runs`.

    Failures are sessionized per customer: a gap longer than `failure_gap_seconds` ends a run. Late
    events can extend or merge runs, so all runs, including those below the threshold, are stored
    under `<output>/evidence`, partitioned by end date. Each micro-batch reads only the runs it
    could affect for its own customers, and rewrites only partitions in which a run changes.
    """
    output = output or new_temp_path(spark, "failure-runs")
    gap = limits.failure_gap_seconds
    exceeds_threshold = F.col("failed_attempts") > limits.failed_logins
    flagged_runs, all_runs = (
        KeyedTable(
            spark,
            f"{folder}/failure_runs",
            _RUNS,
            ["customer_id", "run_start"],
            "run_end",
        )
        for folder in (output, f"{output}/evidence")
    )

    def update_runs(failures: DataFrame, label: str) -> None:
        lookback_start = F.unix_date((F.min("login_time") - seconds(gap)).cast("date"))
        first_day = failures.agg(lookback_start).first()[0]
        if first_day is None or all_runs.has(label):
            return
        attempt_count = F.count("*").alias("failed_attempts")
        new_runs = aggregate_time_buckets(
            failures, "customer_id", "login_time", gap, attempt_count
        ).drop("slot")
        existing = filter_to_batch_keys(
            all_runs.rows(range(first_day, sys.maxsize)), failures, "customer_id"
        )
        merged = (
            assign_session_ids(new_runs.unionByName(existing), "customer_id", gap)
            .groupBy("customer_id", "run")
            .agg(F.min("run_start"), F.max("run_end"), F.sum("failed_attempts"))
            .drop("run")
            .toDF(*existing.columns)
        )
        with cached(existing), cached(merged):
            apply_diff(
                flagged_runs,
                existing.filter(exceeds_threshold),
                merged.filter(exceeds_threshold),
                label,
            )
            apply_diff(all_runs, existing, merged, label)

    def filter_failed_logins(logins: DataFrame) -> DataFrame:
        return logins.filter(signals.is_failed_login()).select(
            "customer_id", "login_time"
        )

    job = StreamingJob(spark, source, output, "failure_runs", pace)
    job.run(
        lambda logins: to_batches(filter_failed_logins(logins), update_runs), "logins"
    )
    return flagged_runs.rows()


def spend_after_failure(
    txns: DataFrame, logins: DataFrame, limits: Thresholds
) -> DataFrame:
    """Join each large transaction to the failed logins on its account shortly before it.

    The join key includes a time bucket, so only rows close in time are compared. Live traffic all
    lands in one bucket, so the key is also salted to spread a hot account across tasks.
    """
    window_seconds = limits.spend_after_failure_seconds
    large_txns = (
        txns.filter(signals.is_large(limits))
        .select("transaction_id", "account_id", "amount", "txn_timestamp")
        .withColumn("slot", time_bucket_start("txn_timestamp", window_seconds))
        .withColumn("salt", F.pmod(F.hash("transaction_id"), F.lit(PAIR_SALTS)))
    )
    failures = (
        logins.filter(signals.is_failed_login() & F.col("account_id").isNotNull())
        .select("login_id", "account_id", "login_time", "ip_address")
        .withColumn("slot", time_bucket_start("login_time", window_seconds))
        .withColumn(
            "slot", F.explode(F.array("slot", F.col("slot") + seconds(window_seconds)))
        )
        .withColumn("salt", F.explode(F.lit(list(range(PAIR_SALTS)))))
    )
    spent_at = F.col("txn_timestamp")
    failed_at = F.col("login_time")
    return (
        large_txns.join(failures, ["account_id", "slot", "salt"])
        .filter(
            (failed_at <= spent_at) & (failed_at > spent_at - seconds(window_seconds))
        )
        .select(
            "transaction_id",
            "login_id",
            "account_id",
            "amount",
            spent_at,
            failed_at,
            "ip_address",
        )
    )


def stream_spend_after_failed_login(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Join large transactions to preceding failed logins and append them to `<output>/pairs`.

    Both events must be on the same account and less than `spend_after_failure_seconds` apart.
    Either may arrive first or arbitrarily late, so the join state retains all large transactions
    and failed logins.
    """
    output = output or new_temp_path(spark, "spend-after-failure")
    path = f"{output}/pairs"
    job = StreamingJob(spark, source, output, "pairs", pace)
    job.run(
        lambda *streams: to_files(spend_after_failure(*streams, limits), path),
        "txns",
        "logins",
    )
    empty_pairs = spend_after_failure(
        empty(spark, TXNS.ddl), empty(spark, LOGINS.ddl), limits
    )
    return spark.read.schema(empty_pairs.schema).parquet(path)
