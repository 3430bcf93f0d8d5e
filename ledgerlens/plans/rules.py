"""The twenty-five fraud rules.

Unless stated otherwise, a rule covers the full history and all transaction types and statuses.
Rows with a null card, merchant, IP address or account form their own group, which can be flagged:
many null keys indicate missing data. See `timed_rules` for the time-windowed variants.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import truncate_to_minute, seconds_between
from ledgerlens.functions.money import MEASURE_TYPE, mean, total
from ledgerlens.operators.joins import lookup
from ledgerlens.plans.summaries import (
    BY_ACCOUNT,
    FLAGGED_TXNS,
    LOGIN_COUNTS,
    MERCHANT_VISITS,
    month_key,
    with_month,
)
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def _aggregate_above_limit(
    df: DataFrame, group_col: str, measure: Column, name: str, limit: int | Decimal
) -> DataFrame:
    aggregated = df.groupBy(group_col, *month_key(df)).agg(measure.alias(name))
    return aggregated.filter(F.col(name) > limit)


def _event_count_above_limit(
    summary: DataFrame, group_col: str, name: str, limit: int
) -> DataFrame:
    return _aggregate_above_limit(summary, group_col, F.sum("events"), name, limit)


def _distinct_count_above_limit(
    df: DataFrame, group_col: str, value_col: str, name: str, limit: int
) -> DataFrame:
    """Return groups with more than `limit` distinct non-null values of `value_col`.

    Spark first shuffles a distinct count by both key and value, which mitigates key skew.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    return _aggregate_above_limit(
        non_null, group_col, F.count_distinct(value_col), name, limit
    )


def rule_large_amount(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag individual transactions above `large_amount`."""
    return FLAGGED_TXNS.read(spark, source, limits).filter(signals.is_large(limits))


def rule_late_night(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag transactions made at night, by default from 00:00:00 through 04:59:59."""
    return FLAGGED_TXNS.read(spark, source, limits).filter(
        signals.is_late_night(limits)
    )


def rule_risky_locations(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag transactions whose terminal reported one of `risky_cities`."""
    return FLAGGED_TXNS.read(spark, source, limits).filter(
        signals.in_risky_city(limits)
    )


def rule_refunds(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return all refunds, largest first, for manual review. No threshold applies."""
    refunds = FLAGGED_TXNS.read(spark, source).filter(signals.is_type("refund"))
    return refunds.orderBy(F.desc("amount"), "transaction_id")


def rule_risky_merchants(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag merchants in one of `risky_categories`, whether or not they have transactions."""
    return read_table(spark, source, "merchants").filter(
        signals.in_risky_category(limits)
    )


def burst_measures() -> list[Column]:
    """Return aggregate expressions for the transaction count and first and last timestamps."""
    return [
        F.count("*").alias("txn_count"),
        F.min("txn_timestamp").alias("window_start"),
        F.max("txn_timestamp").alias("window_end"),
    ]


def find_minute_bursts(txns: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return one row per account and calendar minute with more than `velocity` transactions."""
    return (
        txns.groupBy(
            "account_id",
            truncate_to_minute("txn_timestamp").alias("minute"),
            *month_key(txns),
        )
        .agg(*burst_measures())
        .filter(F.col("txn_count") > limits.velocity)
        .drop("minute")
    )


def rule_high_velocity(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag bursts of more than `velocity` transactions on an account within one calendar minute."""
    txns = read_table(spark, source, "txns")
    return find_minute_bursts(with_month(txns, "txn_timestamp", source), limits)


def rule_failed_transactions(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `failed_txns` failed transactions, a sign of card testing."""
    failed = BY_ACCOUNT.read(spark, source).filter(F.col("failed") > 0)
    return _aggregate_above_limit(
        failed, "account_id", F.sum("failed"), "failed_txns", limits.failed_txns
    )


def rule_high_outflow(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts in the `accounts` table whose debits total more than `outflow`."""
    debits = BY_ACCOUNT.read(spark, source).filter(signals.is_type("debit"))
    hits = _aggregate_above_limit(
        debits, "account_id", total("amount"), "total_out", limits.outflow
    )
    return hits.join(read_table(spark, source, "accounts"), "account_id", "left_semi")


def rule_structuring(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `small_txns` transactions below `small_amount`."""
    small = BY_ACCOUNT.read(spark, source, limits).filter(F.col("small") > 0)
    return _aggregate_above_limit(
        small, "account_id", F.sum("small"), "txn_count", limits.small_txns
    )


def rule_many_countries(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts used in more than `countries` countries."""
    txns = BY_ACCOUNT.read(spark, source)
    return _distinct_count_above_limit(
        txns, "account_id", "merchant_country", "country_count", limits.countries
    )


def rule_many_withdrawals(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `withdrawals` cash withdrawals across all channels."""
    withdrawals = BY_ACCOUNT.read(spark, source).filter(
        signals.is_type("cash_withdrawal")
    )
    return _event_count_above_limit(
        withdrawals, "account_id", "cash_withdrawals", limits.withdrawals
    )


def rule_high_average(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts whose mean amount, to six decimal places, exceeds `average_amount`."""
    txns = BY_ACCOUNT.read(spark, source)
    average = mean(F.sum("amount"), F.sum("events"))
    return _aggregate_above_limit(
        txns, "account_id", average, "avg_amount", limits.average_amount
    )


def rule_many_refunds(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `refunds` refunds."""
    refunds = BY_ACCOUNT.read(spark, source).filter(signals.is_type("refund"))
    return _event_count_above_limit(
        refunds, "account_id", "refund_count", limits.refunds
    )


def rule_many_transfers(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts, at this bank or another, that send more than `transfers` transfers."""
    transfers = read_table(spark, source, "transfers")
    transfers = with_month(transfers, "transfer_timestamp", source)
    return _aggregate_above_limit(
        transfers, "from_account", F.count("*"), "transfer_count", limits.transfers
    )


def rule_many_alerts(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag accounts with more than `alerts` fraud alerts, including false positives."""
    alerts = read_table(spark, source, "fraud_alerts")
    return _aggregate_above_limit(
        alerts, "account_id", F.count("*"), "total_alerts", limits.alerts
    )


def rule_short_card_span(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag cards whose full history spans less than `card_span_seconds`, even if used only once."""
    return (
        MERCHANT_VISITS.read(spark, source)
        .groupBy("card_id")
        .agg(F.min("first_txn").alias("first_txn"), F.max("last_txn").alias("last_txn"))
        .filter(
            seconds_between(F.col("first_txn"), F.col("last_txn"))
            < limits.card_span_seconds
        )
    )


def rule_shared_card(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag card tokens linked to more than `token_accounts` accounts."""
    cards = read_table(spark, source, "cards")
    limit = limits.token_accounts
    return _distinct_count_above_limit(
        cards, "card_number_hash", "account_id", "linked_accounts", limit
    )


def rule_card_many_cities(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag cards used at merchants registered in more than `card_cities` cities."""
    txns = MERCHANT_VISITS.read(spark, source)
    cities = read_table(spark, source, "merchants").select("merchant_id", "city")
    with_city = lookup(txns, cities, "merchant_id", ["card_id", "first_txn"], "inner")
    return _distinct_count_above_limit(
        with_city, "card_id", "city", "different_cities", limits.card_cities
    )


def rule_merchant_exposure(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag merchants with more than `merchant_customers` customers, all exposed by one breach."""
    txns = MERCHANT_VISITS.read(spark, source)
    owners = read_table(spark, source, "accounts").select("account_id", "customer_id")
    with_owner = lookup(
        txns, owners, "account_id", ["merchant_id", "first_txn"], "inner"
    )
    limit = limits.merchant_customers
    return _distinct_count_above_limit(
        with_owner, "merchant_id", "customer_id", "unique_customers", limit
    )


def rule_many_logins(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers with more than `logins` login attempts."""
    logins = LOGIN_COUNTS.read(spark, source)
    return _event_count_above_limit(
        logins, "customer_id", "total_logins", limits.logins
    )


def rule_failed_logins(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers with more than `failed_logins` failed login attempts."""
    failures = LOGIN_COUNTS.read(spark, source).filter(signals.is_failed_login())
    return _event_count_above_limit(
        failures, "customer_id", "failed_attempts", limits.failed_logins
    )


def rule_many_ips(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers with login attempts from more than `customer_ips` IP addresses."""
    logins = LOGIN_COUNTS.read(spark, source)
    return _distinct_count_above_limit(
        logins, "customer_id", "ip_address", "ip_count", limits.customer_ips
    )


def rule_many_devices(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers with login attempts from more than `customer_devices` devices."""
    logins = LOGIN_COUNTS.read(spark, source)
    limit = limits.customer_devices
    return _distinct_count_above_limit(
        logins, "customer_id", "device_info", "device_count", limit
    )


def rule_many_accounts(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag customers who try to access more than `login_accounts` accounts, regardless of owner."""
    logins = LOGIN_COUNTS.read(spark, source)
    limit = limits.login_accounts
    return _distinct_count_above_limit(
        logins, "customer_id", "account_id", "total_accounts", limit
    )


def rule_shared_ip(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag IP addresses with login attempts by more than `ip_customers` customers."""
    logins = LOGIN_COUNTS.read(spark, source)
    limit = limits.ip_customers
    return _distinct_count_above_limit(
        logins, "ip_address", "customer_id", "different_customers", limit
    )


SINGLE_TRANSACTION_RULES = (
    rule_large_amount,
    rule_late_night,
    rule_risky_locations,
    rule_refunds,
)
LOGIN_RULES = (
    rule_many_logins,
    rule_failed_logins,
    rule_many_ips,
    rule_many_devices,
    rule_many_accounts,
    rule_shared_ip,
)
RULES = (
    *SINGLE_TRANSACTION_RULES,
    rule_risky_merchants,
    rule_high_velocity,
    rule_failed_transactions,
    rule_high_outflow,
    rule_structuring,
    rule_many_countries,
    rule_many_withdrawals,
    rule_high_average,
    rule_many_refunds,
    rule_many_transfers,
    rule_many_alerts,
    rule_short_card_span,
    rule_shared_card,
    rule_card_many_cities,
    rule_merchant_exposure,
    *LOGIN_RULES,
)


def measure_of(rule: Callable[..., DataFrame], hits: DataFrame) -> Column:
    """Return the `measure` column for a rule's hits, or null for the two rules without a metric."""
    if rule in (rule_risky_merchants, rule_short_card_span):
        return F.lit(None).cast(MEASURE_TYPE).alias("measure")
    name = "amount" if rule in SINGLE_TRANSACTION_RULES else hits.columns[1]
    return F.col(name).cast(MEASURE_TYPE).alias("measure")
