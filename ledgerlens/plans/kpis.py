"""Business reporting: twenty KPIs, a dashboard cube, and the job that publishes the KPIs.

Transactions of all statuses and currencies are included, and amounts are summed without conversion.
Facts are pre-aggregated before joins, so high-volume accounts do not cause join skew.
Those joins drop facts with no matching account, customer, merchant or branch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import format_month, truncate_to_month
from ledgerlens.functions.money import MEASURE_TYPE, mean, total
from ledgerlens.functions.signals import is_type
from ledgerlens.operators.frames import tally
from ledgerlens.plans.summaries import (
    BY_ACCOUNT,
    BY_DAY,
    BY_MERCHANT,
    LOGIN_COUNTS,
    SummarisedTables,
    month_key,
    shared,
    with_month,
)
from ledgerlens.session import run_concurrently, new_temp_path
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table, snapshot

TOP_TRANSACTIONS = 10


def _aggregate_subtotals(df: DataFrame, *keys: Column | str) -> DataFrame:
    agg_exprs = F.sum("events").alias("txn_count"), total("amount").alias("amount")
    return df.groupBy(*keys, *month_key(df)).agg(*agg_exprs)


@shared
def _by_day(spark: SparkSession, source: Source) -> DataFrame:
    return _aggregate_subtotals(BY_DAY.read(spark, source), "txn_date")


@shared
def _by_account(
    spark: SparkSession, source: Source, only_type: str | None = None
) -> DataFrame:
    txns = BY_ACCOUNT.read(spark, source)
    account_owners = read_table(spark, source, "accounts").select(
        "account_id", "customer_id"
    )
    filtered_txns = txns.filter(is_type(only_type)) if only_type else txns
    return _aggregate_subtotals(filtered_txns, "account_id").join(
        account_owners, "account_id"
    )


@shared
def _by_customer(
    spark: SparkSession, source: Source, only_type: str | None = None
) -> DataFrame:
    customers = read_table(spark, source, "customers").select(
        "customer_id", "first_name", "last_name"
    )
    account_totals = _by_account(spark, source, only_type)
    return (
        account_totals.groupBy("customer_id", *month_key(account_totals))
        .agg(F.sum("txn_count").alias("txn_count"), total("amount").alias("amount"))
        .join(customers, "customer_id")
    )


@shared
def _by_merchant(spark: SparkSession, source: Source) -> DataFrame:
    merchants = read_table(spark, source, "merchants").select(
        "merchant_id", "merchant_name", "city"
    )
    return _aggregate_subtotals(BY_MERCHANT.read(spark, source), "merchant_id").join(
        merchants, "merchant_id"
    )


@shared
def _largest(spark: SparkSession, source: Source, count: int) -> DataFrame:
    """Return the top `count` transactions per month, or all transactions if not keyed by month."""
    txns = read_table(spark, source, "txns").select(
        "transaction_id", "amount", "txn_timestamp"
    )
    txns = with_month(txns, "txn_timestamp", source)
    if not (month_cols := month_key(txns)):
        return txns
    row_num = F.row_number().over(
        Window.partitionBy(month_cols).orderBy(_amount_desc_order())
    )
    return (
        txns.withColumn("place", row_num).filter(F.col("place") <= count).drop("place")
    )


def _amount_desc_order() -> list[Column]:
    return [F.desc("amount"), F.asc("transaction_id")]


# Joins that would otherwise be recomputed for each KPI that uses them, and again to plan each sort.
SHARED_STEPS = (
    (_by_account, "debit"),
    (_by_account, "credit"),
    (_by_customer,),
    (_by_merchant,),
)
# Steps worth computing for all months in a single pass.
MONTHLY_STEPS = (*SHARED_STEPS, (_by_day,), (_largest, TOP_TRANSACTIONS))


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("events").alias(name))


def kpi_daily_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per calendar day, oldest first."""
    return (
        _by_day(spark, source)
        .select(
            F.col("txn_date").alias("transaction_date"),
            F.col("txn_count").alias("total_transactions"),
        )
        .orderBy("transaction_date")
    )


def kpi_monthly_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per calendar month, oldest first."""
    return (
        _by_day(spark, source)
        .groupBy(format_month("txn_date").alias("month"))
        .agg(F.sum("txn_count").alias("total"))
        .orderBy("month")
    )


def kpi_daily_avg_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average transaction amount per calendar day."""
    return _by_day(spark, source).select(
        "txn_date", mean(F.col("amount"), F.col("txn_count")).alias("avg_txn_amount")
    )


def kpi_count_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per type."""
    return _count_by(BY_DAY.read(spark, source), "transaction_type", "total_count")


def kpi_count_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per channel, with nulls as a separate group."""
    return _count_by(BY_DAY.read(spark, source), "channel", "total_transactions")


def kpi_count_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per status, with nulls as a separate group."""
    return _count_by(BY_DAY.read(spark, source), "status", "total_count")


def kpi_total_debits(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the total debit amount, which is null if there are no debits."""
    debits = BY_DAY.read(spark, source).filter(is_type("debit"))
    return debits.agg(total("amount").alias("total_revenue"))


def kpi_top_transactions(
    spark: SparkSession, source: Source, count: int = TOP_TRANSACTIONS
) -> DataFrame:
    """Return the top `count` transactions by amount, breaking ties by lowest ID."""
    return _largest(spark, source, count).orderBy(_amount_desc_order()).limit(count)


def kpi_customer_avg_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's average transaction amount across all their accounts."""
    avg_amount = mean(F.col("amount"), F.col("txn_count")).alias("avg_amount")
    return _by_customer(spark, source).select(
        "customer_id", "first_name", "last_name", avg_amount
    )


def kpi_customer_txn_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per customer, omitting customers with none."""
    return _by_customer(spark, source).select(
        "customer_id",
        "first_name",
        "last_name",
        F.col("txn_count").alias("total_transactions"),
    )


def kpi_top_spenders(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top `count` customers by total debit amount, breaking ties by lowest ID."""
    return (
        _by_customer(spark, source, "debit")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            F.col("amount").alias("total_spent"),
        )
        .orderBy(F.desc("total_spent"), "customer_id")
        .limit(count)
    )


def kpi_account_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Sum credit transactions per account, largest total first."""
    return (
        _by_account(spark, source, "credit")
        .select("account_id", F.col("amount").alias("total_credit"))
        .orderBy(F.desc("total_credit"))
    )


def kpi_account_debits(spark: SparkSession, source: Source) -> DataFrame:
    """Sum debit transactions per account, largest total first."""
    return (
        _by_account(spark, source, "debit")
        .select("account_id", F.col("amount").alias("total_debit"))
        .orderBy(F.desc("total_debit"))
    )


def kpi_merchant_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per merchant, largest first. Refunds are added like any other type."""
    return (
        _by_merchant(spark, source)
        .select("merchant_id", "merchant_name", F.col("amount").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def kpi_city_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by the merchant's registered city, largest first."""
    return (
        _by_merchant(spark, source)
        .groupBy("city")
        .agg(total("amount").alias("total_amount"))
        .orderBy(F.desc("total_amount"))
    )


def kpi_top_merchants(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top `count` merchants by transaction count, breaking ties by lowest ID."""
    return (
        _by_merchant(spark, source)
        .select("merchant_id", "merchant_name", "txn_count")
        .orderBy(F.desc("txn_count"), "merchant_id")
        .limit(count)
    )


def kpi_avg_balance_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Average the non-null balances per account type, including closed and frozen accounts."""
    accounts = read_table(spark, source, "accounts")
    return accounts.groupBy("account_type").agg(F.avg("balance").alias("avg_balance"))


def kpi_branch_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Sum account balances per branch, omitting branches with no accounts."""
    return (
        read_table(spark, source, "accounts")
        .groupBy("branch_id")
        .agg(total("balance").alias("total_balance"))
        .join(read_table(spark, source, "branches"), "branch_id")
        .select("branch_id", F.col("name").alias("branch_name"), "total_balance")
    )


def kpi_multi_card_customers(
    spark: SparkSession, source: Source, over: int = 1
) -> DataFrame:
    """Return customers with more than `over` cards of any status across their accounts."""
    return (
        read_table(spark, source, "cards")
        .groupBy("account_id")
        .agg(F.count("*").alias("cards"))
        .join(read_table(spark, source, "accounts"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("cards").alias("total_cards"))
        .filter(F.col("total_cards") > over)
    )


def kpi_customer_login_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count login attempts, successful or not, per known customer with at least one attempt."""
    login_counts = _count_by(
        LOGIN_COUNTS.read(spark, source), "customer_id", "total_logins"
    )
    return login_counts.join(
        read_table(spark, source, "customers"), "customer_id", "left_semi"
    )


KPIS = (
    kpi_daily_count,
    kpi_monthly_count,
    kpi_daily_avg_amount,
    kpi_count_by_type,
    kpi_count_by_channel,
    kpi_count_by_status,
    kpi_total_debits,
    kpi_top_transactions,
    kpi_customer_avg_amount,
    kpi_customer_txn_count,
    kpi_top_spenders,
    kpi_account_credits,
    kpi_account_debits,
    kpi_merchant_revenue,
    kpi_city_revenue,
    kpi_top_merchants,
    kpi_avg_balance_by_type,
    kpi_branch_balance,
    kpi_multi_card_customers,
    kpi_customer_login_count,
)


def txn_summary_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts and totals for every combination of month, type, channel and status.

    `grouped_by` lists each row's grouping dimensions, which distinguishes subtotals from null
    groups. The input is pre-aggregated so the cube's 16x expansion is not applied to raw rows.
    """
    dimensions = ["month", "transaction_type", "channel", "status"]
    txns = BY_DAY.read(spark, source)
    base_totals = _aggregate_subtotals(
        txns, truncate_to_month("txn_date").alias("month"), *dimensions[1:]
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(dim) == 0, dim) for dim in dimensions)
    )
    return (
        base_totals.withColumn("month", format_month("month"))
        .cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("txn_count").alias("txn_count"),
            total("amount").alias("total_amount"),
        )
        .select("grouped_by", *dimensions, "txn_count", "total_amount")
    )


def measure_of(kpi: Callable[..., DataFrame], result: DataFrame) -> Column:
    """Return the KPI's measure column, which is summed for control totals."""
    name = "amount" if kpi is kpi_top_transactions else result.columns[-1]
    return F.col(name).cast(MEASURE_TYPE).alias("measure")


def publish_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each KPI to `<output>/<KPI name>`, overwriting previous results.

    Returns control totals for the written data: each report's row count and measure sum.
    """
    output = output or new_temp_path(spark, "kpis")
    table_names = (
        "customers",
        "branches",
        "accounts",
        "cards",
        "merchants",
        "txns",
        "logins",
    )
    summaries = (BY_DAY, BY_ACCOUNT, BY_MERCHANT)
    tables = SummarisedTables(spark, snapshot(spark, source, table_names), summaries)

    def publish(kpi: Callable[..., DataFrame]) -> DataFrame:
        written = (
            OutputTable(spark, f"{output}/{kpi.__name__}")
            .replace(kpi(spark, tables))
            .read()
        )
        return written.select(measure_of(kpi, written))

    measures = run_concurrently(spark, publish, KPIS)
    reports = {kpi.__name__: measure for kpi, measure in zip(KPIS, measures)}
    return tally(reports, "report", F.sum("measure").alias("measure_total"))
