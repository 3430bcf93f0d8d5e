"""Fraud hotspot reports: confirmed fraud by merchant and by transaction pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import format_month, truncate_to_month
from ledgerlens.functions.money import zero_if_null, total
from ledgerlens.operators.joins import enrich, lookup
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds

_TEXT_TRAITS = (
    *("transaction_type", "channel", "status", "currency", "merchant_country"),
    *("merchant_category_code", "account_type"),
)
_FLAG_TRAITS = {"late_night": signals.is_late_night, "large_amount": signals.is_large}
_TRAITS = (*_TEXT_TRAITS, *_FLAG_TRAITS)
_COUNTS = ("txn_count", "fraud_count")


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def merchant_fraud_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly alerts, confirmed frauds, losses and fraud rates for each known merchant.

    Losses cover successful fraudulent transactions only. `peer_fraud_rate` is the rate across all
    other merchants with the same category code in that month, or null if they had no transactions.
    """
    frauds = read_table(spark, source, "transaction_labels").filter("is_fraud")
    alerted = (
        read_table(spark, source, "fraud_alerts").select("transaction_id").distinct()
    )
    categories = read_table(spark, source, "merchants")[
        "merchant_id", "merchant_category_code"
    ]
    loss = F.when(F.col("is_fraud") & signals.has_status("success"), F.col("amount"))
    monthly_stats = materialize(
        read_table(spark, source, "txns")
        .join(frauds, "transaction_id", "left")
        .join(alerted.withColumn("is_alerted", F.lit(True)), "transaction_id", "left")
        .groupBy("merchant_id", truncate_to_month("txn_timestamp").alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count("is_alerted").alias("alerted_count"),
            F.count("is_fraud").alias("fraud_count"),
            zero_if_null(total(loss)).alias("fraud_loss"),
        )
        .join(categories, "merchant_id")
        .withColumn("month", format_month("month"))
        .withColumn("peer_group", F.concat_ws("/", "month", "merchant_category_code"))
    )
    group_totals = _sum_counts(monthly_stats, "peer_group").toDF(
        "peer_group", "group_txns", "group_frauds"
    )
    txn_count, fraud_count = map(F.col, _COUNTS)
    peer_rate = F.try_divide(
        F.col("group_frauds") - fraud_count, F.col("group_txns") - txn_count
    )
    return lookup(monthly_stats, group_totals, "peer_group", ["merchant_id"]).select(
        *("merchant_id", "month", "merchant_category_code"),
        *("txn_count", "alerted_count", "fraud_count", "fraud_loss"),
        (fraud_count / txn_count).alias("fraud_rate"),
        peer_rate.alias("peer_fraud_rate"),
    )


def _count_by_features(
    spark: SparkSession, source: Source, limits: Thresholds
) -> DataFrame:
    """Count labelled transactions and frauds for each combination of the nine features."""
    labels = read_table(spark, source, "transaction_labels").dropna(subset="is_fraud")
    txn_cols = [
        "transaction_id",
        "account_id",
        "merchant_id",
        "is_fraud",
        *_TEXT_TRAITS[:-2],
    ]
    flags = (predicate(limits).alias(name) for name, predicate in _FLAG_TRAITS.items())
    labelled = (
        read_table(spark, source, "txns")
        .join(labels, "transaction_id")
        .select(*txn_cols, *flags)
    )
    dimensions = {
        "merchant_id": read_table(spark, source, "merchants"),
        "account_id": read_table(spark, source, "accounts").select(
            "account_id", "account_type"
        ),
    }
    return (
        enrich(materialize(labelled), dimensions, ["transaction_id"])
        .groupBy(*_TRAITS)
        .agg(
            F.count("*").alias("txn_count"), F.count_if("is_fraud").alias("fraud_count")
        )
    )


def _frequent_patterns(counts: DataFrame, is_frequent: Column) -> DataFrame:
    """Return the counts for every frequent pattern, with null features acting as wildcards.

    A value that is infrequent on its own cannot appear in a frequent pattern, so it is set to null
    first (Apriori pruning). This leaves at most 1 / minimum support values per feature. Patterns
    are then rolled up one feature at a time, which aggregates rows at each step instead of
    expanding them 512-fold.
    """
    string_cols = [F.col(feature).cast("string") for feature in _TRAITS]
    value_counts = _sum_counts(
        counts.unpivot(list(_COUNTS), string_cols, "trait", "value"), "trait", "value"
    )
    frequent_items = value_counts.filter(is_frequent).dropna().collect()

    def null_if_infrequent(feature: str) -> Column:
        values = [row.value for row in frequent_items if row.trait == feature]
        return F.when(F.col(feature).cast("string").isin(values), F.col(feature)).alias(
            feature
        )

    patterns = counts.select(*map(null_if_infrequent, _TRAITS), *_COUNTS)
    for feature in _TRAITS:
        value_or_wildcard = F.explode(F.array_distinct(F.array(feature, F.lit(None))))
        patterns = _sum_counts(
            patterns.withColumn(feature, value_or_wildcard), *_TRAITS
        )
    return patterns.filter(is_frequent)


def mine_fraud_patterns(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Mine frequent, high-lift feature combinations as candidates for new fraud rules.

    A pattern must match at least `pattern_frauds` labelled frauds and `pattern_fraud_share` of all
    frauds, with a lift of at least `pattern_lift`. Only minimal patterns are returned: dropping any
    one feature would match more transactions. Unconstrained features are null.
    """
    counts = materialize(_count_by_features(spark, source, limits))
    total_labelled, total_frauds = (count or 0 for count in _sum_counts(counts).first())
    txn_count, fraud_count = (F.col(name).cast("decimal(19,0)") for name in _COUNTS)
    is_frequent = fraud_count >= max(
        limits.pattern_frauds, limits.pattern_fraud_share * total_frauds
    )
    frequent = materialize(_frequent_patterns(counts, is_frequent))

    def pattern_key(exclude: str | None = None) -> Column:
        values = (
            F.when(F.lit(name != exclude), F.col(name)).alias(name) for name in _TRAITS
        )
        return F.struct(*values, "txn_count")

    high_lift = frequent.filter(
        fraud_count * total_labelled >= txn_count * (limits.pattern_lift * total_frauds)
    )
    subpattern_keys = F.array(
        *(F.when(F.col(name).isNotNull(), pattern_key(name)) for name in _TRAITS)
    )
    redundant = (
        high_lift.select(
            pattern_key().alias("pattern"), F.explode(subpattern_keys).alias("wider")
        )
        .join(frequent.select(pattern_key().alias("wider")), "wider", "left_semi")
        .select("pattern")
    )
    fraud_rate = F.col("fraud_count") / F.col("txn_count")
    return high_lift.join(
        redundant, pattern_key() == F.col("pattern"), "left_anti"
    ).withColumn("lift", fraud_rate * (total_labelled / max(total_frauds, 1)))
