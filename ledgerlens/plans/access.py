"""Account access reports: customer risk profiles and logins correlated with transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day, seconds, seconds_between
from ledgerlens.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerlens.functions.signals import is_failed_login, is_type
from ledgerlens.operators.joins import lookup, find_unmatched_rows
from ledgerlens.operators.timeline import Timeline, as_of_join, with_time_range_sums
from ledgerlens.schema import LOGIN_ORDER, TXN_ORDER
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def _read_account_owners(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "accounts").select("account_id", "customer_id")


def customer_risk_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize accounts, cards, alerts and logins per customer, including inactive customers.

    Each table is aggregated to one row per account or customer before the join to avoid double
    counting. Counts and sums default to 0 when there are no matching rows.
    """

    def aggregate_by_account(
        table_name: str, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        df = read_table(spark, source, table_name)
        return df.groupBy("account_id").agg(
            F.count("*").alias(count_alias), *extra_aggs
        )

    txn_stats = aggregate_by_account(
        "txns",
        "txn_count",
        total(F.when(is_type("debit"), F.col("amount"))).alias("total_debit"),
        F.max("txn_timestamp").alias("last_txn"),
    )
    account_stats = (
        read_table(spark, source, "accounts")
        .join(txn_stats, "account_id", "left")
        .join(aggregate_by_account("cards", "card_count"), "account_id", "left")
        .join(aggregate_by_account("fraud_alerts", "alert_count"), "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            total("balance").alias("total_balance"),
            total("total_debit").alias("total_debit"),
            F.max("last_txn").alias("last_txn"),
            *(
                F.sum(name).alias(name)
                for name in ("card_count", "txn_count", "alert_count")
            ),
        )
    )
    login_stats = (
        read_table(spark, source, "logins")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("login_count"),
            F.count_if(is_failed_login()).alias("failed_logins"),
            F.count_distinct("ip_address").alias("ip_count"),
            F.count_distinct("device_info").alias("device_count"),
        )
    )

    def fill_null_counts(*names: str) -> list[Column]:
        return [F.coalesce(name, F.lit(0)).alias(name) for name in names]

    return (
        read_table(spark, source, "customers")
        .join(account_stats, "customer_id", "left")
        .join(login_stats, "customer_id", "left")
        .select(
            "customer_id",
            *fill_null_counts("account_count"),
            zero_if_null("total_balance").alias("total_balance"),
            *fill_null_counts("card_count", "txn_count"),
            zero_if_null("total_debit").alias("total_debit"),
            "last_txn",
            *fill_null_counts(
                "alert_count",
                "login_count",
                "failed_logins",
                "ip_count",
                "device_count",
            ),
        )
    )


def txn_login_context(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each transaction with the device and IP of its owner's latest successful login.

    The login is at or before the transaction, with no age limit; `age_seconds` reports its age.
    """
    txns = read_table(spark, source, "txns")
    txns_with_owner = lookup(
        txns, _read_account_owners(spark, source), "account_id", ["transaction_id"]
    )
    logins = (
        read_table(spark, source, "logins")
        .filter("success")
        .select("customer_id", *LOGIN_ORDER, "device_info", "ip_address")
    )
    probes = Timeline(
        materialize(txns_with_owner.select("customer_id", *TXN_ORDER)), *TXN_ORDER
    )
    login_age = seconds_between(F.col("login_time"), F.col("txn_timestamp")).alias(
        "age_seconds"
    )
    return as_of_join(probes, Timeline(logins, *LOGIN_ORDER), "customer_id").select(
        "transaction_id",
        "customer_id",
        "login_id",
        "device_info",
        "ip_address",
        login_age,
    )


def _new_devices_after_failures(logins: DataFrame, limits: Thresholds) -> DataFrame:
    failures = logins.filter(is_failed_login())
    # Prefilter: few customers exceed the threshold across all history, and only they need a timeline.
    candidates = (
        failures.groupBy("customer_id")
        .count()
        .filter(F.col("count") > limits.failed_logins)
    )
    first_successes = (
        logins.filter(F.col("success") & F.col("device_info").isNotNull())
        .transform(lookup, candidates, "customer_id", ["login_id"], "left_semi")
        .groupBy("customer_id", "device_info")
        .agg(F.min(F.struct(*LOGIN_ORDER)).alias("first"))
        .select("first.login_id", "customer_id", "first.login_time", "device_info")
    )
    failure_counts = with_time_range_sums(
        Timeline(materialize(first_successes), *LOGIN_ORDER),
        Timeline(failures, *LOGIN_ORDER),
        "customer_id",
        -limits.takeover_seconds,
        {"failed_before": F.lit(1)},
    )
    return failure_counts.filter(F.col("failed_before") > limits.failed_logins)


def takeover_signals(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Detect likely account takeovers and total the outflows that followed.

    A takeover is a customer's first successful login on a device, after more than `failed_logins`
    failures within `takeover_seconds`. The outflow covers debits and transfers on all of the
    customer's accounts in the `takeover_seconds` after that login.
    """
    suspicious_logins = materialize(
        _new_devices_after_failures(read_table(spark, source, "logins"), limits)
    )
    risk_windows = suspicious_logins.groupBy("customer_id").agg(
        F.min("login_time").alias("since"),
        (F.max("login_time") + seconds(limits.takeover_seconds)).alias("until"),
    )
    owners = _read_account_owners(spark, source)
    at_risk_accounts = materialize(
        lookup(owners, risk_windows, "customer_id", ["account_id"], "inner")
    )
    outflows = (
        read_table(spark, source, "txns")
        .filter(is_type("debit", "transfer"))
        .transform(lookup, at_risk_accounts, "account_id", ["transaction_id"], "inner")
        .filter(F.col("txn_timestamp").between(F.col("since"), F.col("until")))
        .select("customer_id", *TXN_ORDER, "amount")
    )
    return with_time_range_sums(
        Timeline(suspicious_logins, *LOGIN_ORDER),
        Timeline(materialize(outflows), *TXN_ORDER),
        "customer_id",
        limits.takeover_seconds,
        {"outflow_count": F.lit(1), "outflow_total": F.col("amount")},
    ).withColumn("outflow_total", F.col("outflow_total").cast(TOTAL_TYPE))


def unowned_account_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers who try to log in to another customer's account or a nonexistent account."""
    logins = read_table(spark, source, "logins").filter(F.col("account_id").isNotNull())
    login_stats = logins.groupBy("customer_id", "account_id").agg(
        F.count("*").alias("attempts"),
        F.count_if("success").alias("successes"),
        F.min("login_time").alias("first_login"),
        F.max("login_time").alias("last_login"),
    )
    owners = _read_account_owners(spark, source).withColumnRenamed(
        "customer_id", "owner_id"
    )
    return (
        lookup(login_stats, owners, "account_id", ["customer_id"], plan_on=logins)
        .filter(~F.col("owner_id").eqNullSafe(F.col("customer_id")))
        .select("customer_id", "account_id", "owner_id", *login_stats.columns[2:])
    )


def password_spraying_ips(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find each IP address and day with failed logins for more than `sprayed_customers` customers.

    One or two guesses per customer would evade every per-customer threshold. Attempts in
    `login_feed` are deduplicated and included unless their id is already in `logins`.
    """
    columns = ["login_id", "customer_id", "login_time", "ip_address", "success"]
    logins, feed = (
        read_table(spark, source, name)[columns] for name in ("logins", "login_feed")
    )
    attempts = logins.unionByName(
        find_unmatched_rows(logins, feed, "login_id").distinct()
    )
    failed_customer_id = F.when(is_failed_login(), F.col("customer_id"))
    return (
        attempts.dropna(subset=["ip_address", "customer_id", "login_time"])
        .groupBy("ip_address", truncate_to_day("login_time").alias("login_date"))
        .agg(
            F.count_distinct(failed_customer_id).alias("failed_customers"),
            F.count_if(is_failed_login()).alias("failed_attempts"),
            F.count("*").alias("total_attempts"),
        )
        .filter(F.col("failed_customers") > limits.sprayed_customers)
    )
