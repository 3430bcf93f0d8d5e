"""Backtests of the detection rules against fraud labels from investigations."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import truncate_to_minute
from ledgerlens.operators.joins import lookup, plan_saltings
from ledgerlens.operators.ordered import with_running_counts
from ledgerlens.plans.rules import find_minute_bursts, rule_risky_merchants
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def _read_labels(spark: SparkSession, source: Source) -> DataFrame:
    labels = read_table(spark, source, "transaction_labels")
    return labels.filter(F.col("is_fraud").isNotNull()).select(
        "transaction_id", "is_fraud"
    )


def backtest_rules(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each transaction-level rule and `any`.

    Only labelled transactions are evaluated, but unlabelled ones still count towards a burst.
    """
    txns = read_table(spark, source, "txns")
    saltings = plan_saltings(txns, ["merchant_id", "account_id"])
    risky_merchants = rule_risky_merchants(spark, source, limits).select(
        "merchant_id", F.lit(True).alias("at_risky_merchant")
    )
    bursts = find_minute_bursts(txns, limits).select(
        "account_id",
        truncate_to_minute("window_start").alias("minute"),
        F.lit(True).alias("in_burst"),
    )
    labelled = txns.join(_read_labels(spark, source), "transaction_id")
    labelled = labelled.withColumn("minute", truncate_to_minute("txn_timestamp"))
    for flags, key, also_on in (
        (risky_merchants, "merchant_id", []),
        (bursts, "account_id", ["minute"]),
    ):
        labelled = lookup(
            labelled, flags, key, ["transaction_id"], "left", saltings[key], also_on
        )

    predicates = {
        "large_amount": signals.is_large(limits),
        "late_night": signals.is_late_night(limits),
        "refunds": signals.is_type("refund"),
        "risky_locations": signals.in_risky_city(limits),
        "risky_merchants": F.col("at_risky_merchant"),
        "high_velocity": F.col("in_burst"),
    }
    predicates["any"] = reduce(operator.or_, predicates.values())

    def build_rule_metrics(rule_name: str) -> Column:
        is_flagged = F.col(rule_name)
        is_fraud = F.col("is_fraud")
        true_positives = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "rule_precision"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("rule_recall"),
        )

    return (
        labelled.select(
            "is_fraud",
            *(
                predicate.eqNullSafe(True).alias(name)
                for name, predicate in predicates.items()
            ),
        )
        .agg(F.array(*map(build_rule_metrics, predicates)).alias("rules"))
        .select(F.inline("rules"))
    )


def amount_threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute alert volume, precision and recall of the large-amount rule at every labelled amount.

    Like the rule, a threshold flags the amounts strictly above it. `flagged` counts unlabelled
    transactions too, since each would cost an investigator's time.
    """
    histogram = materialize(
        read_table(spark, source, "txns")
        .join(_read_labels(spark, source), "transaction_id", "left")
        .groupBy(F.col("amount").alias("threshold"))
        .agg(
            F.count("*").alias("txns"),
            F.count("is_fraud").alias("labelled"),
            F.count_if("is_fraud").alias("frauds"),
        )
    )
    total_frauds = histogram.agg(F.sum("frauds")).first()[0]
    count_cols = {
        "flagged": "txns",
        "flagged_labelled": "labelled",
        "flagged_fraud": "frauds",
    }
    cumulative_counts = with_running_counts(
        histogram,
        [F.desc("threshold")],
        {name: F.col(bin_col) for name, bin_col in count_cols.items()},
    )
    return (
        cumulative_counts.filter(F.col("labelled") > 0)
        .select(
            "threshold",
            *(
                (F.col(name) - F.col(bin_col)).alias(name)
                for name, bin_col in count_cols.items()
            ),
        )
        .withColumn("rule_precision", F.try_divide("flagged_fraud", "flagged_labelled"))
        .withColumn(
            "rule_recall", F.try_divide("flagged_fraud", F.lit(total_frauds or 0))
        )
    )
