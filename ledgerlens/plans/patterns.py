"""Detection of known account and card abuse patterns that count-based rules miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.functions.money import total
from ledgerlens.functions.signals import explode_matches, has_status
from ledgerlens.operators.joins import enrich, lookup
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def barred_instrument_use(spark: SparkSession, source: Source) -> DataFrame:
    """Find successful transactions on restricted accounts or invalid cards, one row per `reason`.

    The reasons are 'account_closed', 'account_frozen', 'card_blocked', 'card_past_expiry' and
    'card_of_other_account'. Current statuses are used, so a match may predate the restriction. Card
    expiry is determined by the expiry date, falling back to the card status if the date is null.
    """
    txns = read_table(spark, source, "txns").filter(has_status("success"))
    accounts = read_table(spark, source, "accounts").filter(
        F.col("status").isin("closed", "frozen")
    )
    dimensions = {
        "account_id": accounts.select(
            "account_id", F.col("status").alias("account_status")
        ),
        "card_id": read_table(spark, source, "cards").select(
            "card_id",
            "expiry_date",
            F.col("status").alias("card_status"),
            F.col("account_id").alias("card_account"),
        ),
    }
    is_expired = truncate_to_day("txn_timestamp") > F.col("expiry_date")
    reasons = {
        "account_closed": F.col("account_status") == "closed",
        "account_frozen": F.col("account_status") == "frozen",
        "card_blocked": F.col("card_status") == "blocked",
        "card_past_expiry": F.coalesce(is_expired, F.col("card_status") == "expired"),
        "card_of_other_account": F.col("card_account") != F.col("account_id"),
    }
    return explode_matches(
        enrich(txns, dimensions, ["transaction_id"]), reasons, "reason"
    ).select(
        "transaction_id", "reason", "account_id", "card_id", "amount", "txn_timestamp"
    )


def common_purchase_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible points of compromise: merchants where cards were used before confirmed fraud.

    `cards_seen` counts the distinct cards used at a merchant, and `cards_defrauded` counts those
    used there before their first fraud. A high `defrauded_share` suggests a data breach.
    """
    card_txns = read_table(spark, source, "txns").filter(F.col("card_id").isNotNull())
    fraud_labels = read_table(spark, source, "transaction_labels").filter("is_fraud")
    first_fraud_by_card = (
        card_txns.join(fraud_labels, "transaction_id", "left_semi")
        .groupBy("card_id")
        .agg(F.min("txn_timestamp").alias("first_fraud"))
    )
    return (
        card_txns.filter(F.col("merchant_id").isNotNull())
        .groupBy("card_id", "merchant_id")
        .agg(F.min("txn_timestamp").alias("first_visit"))
        .transform(
            lookup, first_fraud_by_card, "card_id", ["merchant_id"], plan_on=card_txns
        )
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("cards_seen"),
            F.count_if(F.col("first_visit") < F.col("first_fraud")).alias(
                "cards_defrauded"
            ),
        )
        .filter(F.col("cards_defrauded") > 0)
        .withColumn("defrauded_share", F.col("cards_defrauded") / F.col("cards_seen"))
    )


def pass_through_accounts(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find days when an account's outflow closely matches its inflow, a money mule pattern.

    Only successful transfers with other accounts count. Inflow must exceed `limits.large_amount`,
    and outflow must differ from it by less than the fraction `limits.pass_through_margin`.
    """

    def sum_amount(direction: str) -> Column:
        return total(F.when(F.col("direction") == direction, F.col("amount")))

    received, sent = F.col("received"), F.col("sent")
    return (
        read_table(spark, source, "transfers")
        .filter(has_status("success") & (F.col("from_account") != F.col("to_account")))
        .withColumn("transfer_date", truncate_to_day("transfer_timestamp"))
        .unpivot(
            ["transfer_date", "amount"],
            ["from_account", "to_account"],
            "direction",
            "account_id",
        )
        .groupBy("account_id", "transfer_date")
        .agg(
            sum_amount("to_account").alias("received"),
            sum_amount("from_account").alias("sent"),
        )
        .filter(received > limits.large_amount)
        .filter(F.abs(sent - received) < received * limits.pass_through_margin)
    )


def dormant_reactivations(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Find days when a dormant account reactivates with turnover above `limits.large_amount`.

    An account is dormant after more than `limits.dormant_days` of inactivity. Only successful
    transactions count as activity or turnover. `turnover` sums the day's absolute amounts.
    """
    # Aggregating first leaves one row per account and day, which limits skew in this window.
    prev_txn_date = F.lag("txn_date").over(
        Window.partitionBy("account_id").orderBy("txn_date")
    )
    return (
        read_table(spark, source, "txns")
        .filter(has_status("success"))
        .groupBy("account_id", truncate_to_day("txn_timestamp").alias("txn_date"))
        .agg(F.count("*").alias("txn_count"), total(F.abs("amount")).alias("turnover"))
        .withColumn("idle_days", F.datediff("txn_date", prev_txn_date))
        .filter(F.col("idle_days") > limits.dormant_days)
        .filter(F.col("turnover") > limits.large_amount)
    )
