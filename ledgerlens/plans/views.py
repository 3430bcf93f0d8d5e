"""Joined views for browsing customers, transactions, logins and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import enrich_top_k, lookup, top_k_with_parent
from ledgerlens.session import checkpoint
from ledgerlens.sources.tables import Source, read_table


def _as_struct(table: DataFrame, name: str, key: str, *columns: str) -> DataFrame:
    """Nest the join key and columns in a struct, so an unmatched lookup also nulls the key."""
    return table.select(key, F.struct(key, *columns).alias(name))


def view_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every account that has a matching customer, with the customer's name."""
    accounts = read_table(spark, source, "accounts")
    customers = read_table(spark, source, "customers")
    return lookup(accounts, customers, "customer_id", ["account_id"], "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "account_id",
        "account_type",
        "balance",
    )


def view_recent_transactions(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return the latest transactions that have a matching account, with the account's owner."""
    txn_columns = [
        "transaction_id",
        "transaction_type",
        "amount",
        "status",
        "txn_timestamp",
    ]
    txns = read_table(spark, source, "txns").select("account_id", *txn_columns)
    owners = read_table(spark, source, "accounts").select("account_id", "customer_id")
    latest_first = [F.desc("txn_timestamp"), F.asc("transaction_id")]
    return (
        top_k_with_parent(txns, owners, "account_id", latest_first, count)
        .select("account_id", "customer_id", *txn_columns)
        .orderBy(*latest_first)
        .limit(count)
    )


def view_transaction_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Left join transactions to merchants; a null or unmatched key gives null merchant columns."""
    txns = read_table(spark, source, "txns")
    merchants = read_table(spark, source, "merchants")
    merchants = _as_struct(
        merchants, "merchant", "merchant_id", "merchant_name", "city", "country"
    )
    return lookup(txns, merchants, "merchant_id", ["transaction_id"]).select(
        "transaction_id", "amount", "transaction_type", "merchant.*"
    )


def view_transaction_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Left join transactions to cards; a null or unmatched key gives null card columns."""
    txns = read_table(spark, source, "txns")
    cards = read_table(spark, source, "cards")
    cards = _as_struct(
        cards, "card", "card_id", "card_type", "scheme", "card_number_hash"
    )
    return lookup(txns, cards, "card_id", ["transaction_id"]).select(
        "transaction_id", "amount", "card.*"
    )


def view_recent_logins(
    spark: SparkSession, source: Source, count: int = 30
) -> DataFrame:
    """Return the latest logins of known customers, with one row per login and owned account.

    `count` limits the joined rows. Without accounts, each login yields one row with a null account.
    """
    login_columns = ["login_id", "customer_id", "login_time", "ip_address"]
    logins = read_table(spark, source, "logins").select(*login_columns)
    customers = read_table(spark, source, "customers").select(
        "customer_id", "first_name", "last_name"
    )
    latest_first = [F.desc("login_time"), F.asc("login_id")]

    # Each login yields at least one row, so `count` logins and `count` accounts each are enough.
    latest_logins = top_k_with_parent(
        logins, customers, "customer_id", latest_first, count
    )
    account_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("account_id")
    )
    accounts = (
        read_table(spark, source, "accounts")
        .join(
            F.broadcast(latest_logins.select("customer_id")), "customer_id", "left_semi"
        )
        .select(
            "customer_id", "account_id", "account_type", account_rank.alias("place")
        )
        .filter(F.col("place") <= count)
    )
    return (
        latest_logins.join(accounts, "customer_id", "left")
        .select(*login_columns, "first_name", "last_name", "account_id", "account_type")
        .orderBy(*latest_first, "account_id")
        .limit(count)
    )


def view_top_alerts(spark: SparkSession, source: Source, count: int = 30) -> DataFrame:
    """Return the highest-scoring alerts, each with its transaction and the owner of its account."""
    alert_columns = [
        "alert_id",
        "alert_type",
        "alert_score",
        "alert_status",
        "created_at",
    ]
    highest_score_first = [F.desc_nulls_last("alert_score"), F.asc("alert_id")]
    alerts = checkpoint(
        read_table(spark, source, "fraud_alerts")
        .select(*alert_columns, "transaction_id", "account_id")
        .orderBy(*highest_score_first)
        .limit(count)
    )
    txns = read_table(spark, source, "txns")
    txns = _as_struct(txns, "txn", "transaction_id", "amount", "transaction_type")
    owners = _as_struct(
        read_table(spark, source, "accounts"), "owner", "account_id", "customer_id"
    )
    # The next lookup reads this small result twice; checkpoint it to avoid rescanning transactions.
    with_txns = checkpoint(enrich_top_k(alerts, txns, "transaction_id"))
    return (
        enrich_top_k(with_txns, owners, "account_id")
        .select(*alert_columns, "txn.*", "owner.*")
        .orderBy(*highest_score_first)
        .limit(count)
    )


VIEWS = (
    view_customer_accounts,
    view_recent_transactions,
    view_transaction_merchants,
    view_transaction_cards,
    view_recent_logins,
    view_top_alerts,
)
