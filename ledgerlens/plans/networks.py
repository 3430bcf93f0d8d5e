"""Graph-based fraud detection across accounts: shared-identity rings and fund flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.functions.money import total
from ledgerlens.functions.signals import has_status, is_type
from ledgerlens.operators import graph
from ledgerlens.operators.joins import lookup
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Source, read_table


def _read_transfer_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Read successful transfers as graph edges, excluding self-transfers."""
    return (
        read_table(spark, source, "transfers")
        .filter(has_status("success") & (F.col("from_account") != F.col("to_account")))
        .select("from_account", "to_account", "transfer_timestamp", "amount")
        .toDF("src", "dst", "at", "weight")
    )


def _read_confirmed_frauds(spark: SparkSession, source: Source) -> DataFrame:
    fraud_labels = read_table(spark, source, "transaction_labels").filter("is_fraud")
    return read_table(spark, source, "txns").join(
        fraud_labels, "transaction_id", "left_semi"
    )


def _with_component_totals(nodes: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Join component totals to nodes. A window would skew: one component often has most nodes."""
    nodes = materialize(nodes)
    return lookup(
        nodes, nodes.groupBy("component").agg(*agg_exprs), "component", ["node"]
    )


def shared_identity_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers linked, directly or transitively, by a shared login device or card token.

    The ring ID is the ring's lowest customer ID. Customers sharing a device or token are linked to
    the lowest ID among them, which connects them without generating all pairs.
    """
    owners = read_table(spark, source, "accounts").select("account_id", "customer_id")
    cards = lookup(
        read_table(spark, source, "cards"), owners, "account_id", ["card_id"], "inner"
    )
    logins = read_table(spark, source, "logins").filter(
        F.col("device_info").isNotNull()
    )
    customer_identifiers = materialize(
        logins.select(
            "customer_id", F.concat(F.lit("device:"), "device_info").alias("item")
        )
        .union(
            cards.select("customer_id", F.concat(F.lit("token:"), "card_number_hash"))
        )
        .distinct()
    )
    shared_identifiers = (
        customer_identifiers.groupBy("item")
        .agg(F.min("customer_id").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup(
        customer_identifiers, shared_identifiers, "item", ["customer_id"], "inner"
    )
    rings = graph.connected_components(
        edges.select(F.col("customer_id").alias("src"), "dst")
    )
    return _with_component_totals(
        rings, F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    ).select(F.col("node").alias("customer_id"), "ring_id", "ring_size")


def transfer_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts connected by successful transfers, with each network's size and total amount.

    The network ID is the network's lowest account ID. Accounts at other banks are included.
    """
    edges = _read_transfer_edges(spark, source)
    sent_totals = edges.groupBy(F.col("src").alias("node")).agg(
        total("weight").alias("sent")
    )
    return _with_component_totals(
        graph.connected_components(edges).join(sent_totals, "node", "left"),
        F.min("node").alias("network_id"),
        F.count("*").alias("network_size"),
        total("sent").alias("network_amount"),
    ).select(
        F.col("node").alias("account_id"),
        "network_id",
        "network_size",
        "network_amount",
    )


def trace_fraud_funds(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts reachable from confirmed fraudulent transfers, with earliest arrival times.

    Funds propagate only through successful transfers made at or after their arrival. `is_direct`
    flags the direct recipients of a fraudulent transfer.
    """
    payees = materialize(
        _read_confirmed_frauds(spark, source)
        .filter(is_type("transfer") & has_status("success"))
        .filter(F.col("related_account_id").isNotNull())
        .groupBy(F.col("related_account_id").alias("node"))
        .agg(F.min("txn_timestamp").alias("at"))
    )
    return (
        graph.earliest_arrivals(
            payees, _read_transfer_edges(spark, source).drop("weight")
        )
        .join(payees.toDF("node", "paid_at"), "node", "left")
        .select(
            F.col("node").alias("account_id"),
            F.col("at").alias("first_reached"),
            F.col("paid_at").isNotNull().alias("is_direct"),
        )
    )


def transfer_risk_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by their exposure to funds transferred from accounts with confirmed fraud.

    Uses personalized PageRank, weighted by amount and seeded with accounts that have a transaction
    labelled as fraud. Ranks sum to 1, and accounts unreachable from any seed have rank 0.
    """
    edges = _read_transfer_edges(spark, source).filter(F.col("weight") > 0)
    seeds = _read_confirmed_frauds(spark, source).select(
        F.col("account_id").alias("node")
    )
    ranks = graph.personalized_pagerank(edges, seeds, iterations, damping)
    return ranks.toDF("account_id", "risk_rank")


def transfer_round_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find same-day transfer cycles through three accounts, which can be used to inflate turnover.

    `account_a` has the lowest ID. `ring_amount` is the minimum of the three edges' daily totals,
    an upper bound on the amount that completed the cycle.
    """
    daily_edges = (
        _read_transfer_edges(spark, source)
        .groupBy(truncate_to_day("at").alias("transfer_date"), "src", "dst")
        .agg(total("weight").alias("weight"))
    )
    return graph.directed_triangles(daily_edges, "transfer_date").toDF(
        "transfer_date", "account_a", "account_b", "account_c", "ring_amount"
    )
