"""Ledger reconciliation reports for refunds, postings, transfers, balances and raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.functions.json_text import extract_json_members
from ledgerlens.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerlens.functions.signals import has_status, is_type
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def unmatched_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders where an account's successful refunds exceed its successful purchases.

    Refunds with a null order ID form one group per account and never match a purchase.
    """
    is_refund = is_type("refund")
    is_purchase = is_type("debit", "payment") & F.col("order_id").isNotNull()
    return (
        read_table(spark, source, "txns")
        .filter(has_status("success") & (is_refund | is_purchase))
        .groupBy("account_id", "order_id")
        .agg(
            F.count_if(is_refund).alias("refund_count"),
            total(F.when(is_refund, F.col("amount"))).alias("refunded"),
            zero_if_null(F.sum(F.when(~is_refund, F.col("amount")))).alias("purchased"),
        )
        .filter(F.col("refunded") > F.col("purchased"))
    )


def double_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate successful transactions posted under different IDs.

    KPIs and rules do not deduplicate these. `excess_amount` sums all postings except the first.
    """
    txn_keys = ["account_id", "txn_timestamp", "transaction_type", "amount", "currency"]
    reference_keys = ["related_account_id", "card_id", "merchant_id", "order_id"]
    return (
        read_table(spark, source, "txns")
        .filter(has_status("success"))
        .groupBy(*txn_keys, *reference_keys)
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.count("*").alias("postings"),
        )
        .filter(F.col("postings") > 1)
        .select("first_transaction_id", *txn_keys, "postings")
        .withColumn(
            "excess_amount",
            (F.col("amount") * (F.col("postings") - 1)).cast(TOTAL_TYPE),
        )
    )


def reconcile_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return reconciliation breaks between `transfers` and the transfer rows of `txns`.

    The tables share no ID, so rows are matched on both accounts, amount and timestamp. A union and
    a single aggregation avoid the fan-out that duplicate rows would cause in a join.
    """
    match_keys = ["from_account", "to_account", "amount", "transfer_timestamp"]
    transfer_txns = (
        read_table(spark, source, "txns")
        .filter(is_type("transfer"))
        .select("account_id", "related_account_id", "amount", "txn_timestamp", "status")
        .withColumn("in_txns", F.lit(True))
    )
    transfers = read_table(spark, source, "transfers").select(
        *match_keys, "status", F.lit(False).alias("in_txns")
    )
    in_txns = F.col("in_txns")
    succeeded = has_status("success")
    txn_count = F.count_if(in_txns)
    transfer_count = F.count_if(~in_txns)
    break_type = (
        F.when(transfer_count == 0, "only_in_txns")
        .when(txn_count == 0, "only_in_transfers")
        .when(txn_count != transfer_count, "count_differs")
        .when(
            F.count_if(in_txns & succeeded) != F.count_if(~in_txns & succeeded),
            "status_differs",
        )
    )
    return (
        transfers.union(transfer_txns)
        .groupBy(*match_keys)
        .agg(
            txn_count.alias("txn_rows"),
            transfer_count.alias("transfer_rows"),
            break_type.alias("break_type"),
        )
        .filter(F.col("break_type").isNotNull())
    )


def daily_balances(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Derive each known account's closing balance per active day from its current balance.

    Successful credits, deposits and refunds are added; all other successful transactions are
    subtracted. `sharp_drop` flags days with a net outflow above `limits.outflow`.
    """
    amount = F.col("amount")
    signed_amount = F.when(is_type("credit", "deposit", "refund"), amount).otherwise(
        -amount
    )
    # Aggregating first leaves one row per account and day, which limits skew in this window.
    later_days_window = (
        Window.partitionBy("account_id")
        .orderBy(F.desc("txn_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_balance = F.col("balance") - zero_if_null(
        F.sum("net_change").over(later_days_window)
    )
    return (
        read_table(spark, source, "txns")
        .filter(has_status("success"))
        .groupBy("account_id", truncate_to_day("txn_timestamp").alias("txn_date"))
        .agg(total(signed_amount).alias("net_change"))
        .join(read_table(spark, source, "accounts"), "account_id")
        .select(
            "account_id",
            "txn_date",
            "net_change",
            closing_balance.cast(TOTAL_TYPE).alias("closing_balance"),
            (F.col("net_change") < -limits.outflow).alias("sharp_drop"),
        )
    )


def payload_forensics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate transactions by the card entry mode and authorization code in their raw JSON.

    Missing fields and malformed payloads yield null, even if a payload is partially parseable.
    """
    json_paths = {"entry_mode": ("terminal", "entry"), "auth_code": ("auth", "code")}
    # Use a generator so Spark parses each payload once instead of once per struct field.
    payload_fields = F.inline(
        F.array(extract_json_members(F.col("txn_raw_json"), **json_paths))
    )
    return (
        read_table(spark, source, "txns")
        .select("status", "amount", payload_fields)
        .groupBy(*json_paths)
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(has_status("failed")).alias("failed_count"),
            total("amount").alias("total_amount"),
        )
    )
