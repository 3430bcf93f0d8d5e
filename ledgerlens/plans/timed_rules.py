"""Time-windowed fraud rules, which measure the rate of events as well as their count.

A lifetime count eventually flags every long-standing customer. These variants apply the same
thresholds to a sliding window, a calendar day or the account's own recent history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day, seconds_between
from ledgerlens.functions.money import mean, total
from ledgerlens.functions.signals import is_card_txn_with_city, is_type
from ledgerlens.operators.ordered import (
    count_preceding,
    sum_preceding,
    with_trailing_columns,
)
from ledgerlens.operators.timeline import Timeline, peak_counts
from ledgerlens.schema import LOGIN_ORDER, TXN_ORDER
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds

HOP_COLUMNS = ("card_id", "transaction_id", "prev_city", "merchant_city", "gap_seconds")


def rolling_velocity(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `velocity` transactions in any `velocity_seconds` window."""
    txns = read_table(spark, source, "txns")
    peaks = peak_counts(
        Timeline(txns, *TXN_ORDER), "account_id", limits.velocity_seconds
    )
    return peaks.filter(F.col("peak_count") > limits.velocity)


def login_burst(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers with more than `logins` attempts in any `login_burst_seconds` window."""
    logins = read_table(spark, source, "logins")
    peaks = peak_counts(
        Timeline(logins, *LOGIN_ORDER), "customer_id", limits.login_burst_seconds
    )
    return peaks.filter(F.col("peak_count") > limits.logins)


def refund_burst(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `refunds` refunds in any `refund_burst_seconds` window."""
    refunds = read_table(spark, source, "txns").filter(is_type("refund"))
    peaks = peak_counts(
        Timeline(refunds, *TXN_ORDER), "account_id", limits.refund_burst_seconds
    )
    return peaks.filter(F.col("peak_count") > limits.refunds)


def daily_outflow(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag days on which an account's debits total more than `outflow`."""
    return (
        read_table(spark, source, "txns")
        .filter(is_type("debit"))
        .groupBy("account_id", truncate_to_day("txn_timestamp").alias("txn_date"))
        .agg(total("amount").alias("total_out"))
        .filter(F.col("total_out") > limits.outflow)
    )


def daily_countries(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag days on which an account or card is used in more than `countries` countries."""
    return (
        read_table(spark, source, "txns")
        .filter(F.col("merchant_country").isNotNull())
        .unpivot(
            [truncate_to_day("txn_timestamp").alias("txn_date"), "merchant_country"],
            [F.col("account_id").alias("account"), F.col("card_id").alias("card")],
            "subject_type",
            "subject_id",
        )
        .filter(F.col("subject_id").isNotNull())
        .groupBy("subject_type", "subject_id", "txn_date")
        .agg(F.count_distinct("merchant_country").alias("country_count"))
        .filter(F.col("country_count") > limits.countries)
    )


def card_uses(txns: DataFrame, *others: str) -> DataFrame:
    """Select the time and city of card transactions, excluding those with no known city."""
    return txns.filter(is_card_txn_with_city()).select(
        "card_id", *TXN_ORDER, "merchant_city", *others
    )


def city_hops(uses: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Filter `card_uses` to rapid city changes, adding `prev_city` and `gap_seconds`."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        prev_timestamp = F.lag("txn_timestamp").over(window)
        return {
            "prev_city": F.lag("merchant_city").over(window),
            "gap_seconds": seconds_between(prev_timestamp, F.col("txn_timestamp")),
        }

    return (
        with_trailing_columns(uses, "card_id", TXN_ORDER, 1, build_lag_columns)
        .filter(F.col("prev_city") != F.col("merchant_city"))
        .filter(F.col("gap_seconds") < limits.card_span_seconds)
    )


def card_city_hop(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag card uses less than `card_span_seconds` after the previous use in another city."""
    return city_hops(card_uses(read_table(spark, source, "txns")), limits).select(
        *HOP_COLUMNS
    )


def amount_spike(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag transactions above `spike_factor` times the account's trailing mean amount.

    The mean covers up to `spike_lookback` prior transactions and requires `spike_min_history`.
    """

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "seen": count_preceding(window, limits.spike_lookback),
            "spent": sum_preceding("amount", window, limits.spike_lookback),
        }

    txns = read_table(spark, source, "txns").select("account_id", *TXN_ORDER, "amount")
    prior_count = F.col("seen")
    prior_total = F.col("spent")
    return (
        with_trailing_columns(
            txns, "account_id", TXN_ORDER, limits.spike_lookback, build_baseline_columns
        )
        .filter(prior_count >= limits.spike_min_history)
        # Cross-multiply to compare against the exact mean, without rounding from division.
        .filter(F.col("amount") * prior_count > prior_total * limits.spike_factor)
        .select(
            "account_id",
            "transaction_id",
            "amount",
            mean(prior_total, prior_count).alias("baseline_avg"),
        )
    )
