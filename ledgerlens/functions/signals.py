"""Row-level predicates shared by batch rules, streaming rules and backtests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.thresholds import Thresholds


def is_type(*transaction_types: str) -> Column:
    return F.col("transaction_type").isin(*transaction_types)


def has_status(status: str) -> Column:
    return F.col("status") == status


def is_failed_login() -> Column:
    """Check whether a login failed. A null outcome does not count as a failure."""
    return ~F.col("success")


def is_large(limits: Thresholds) -> Column:
    return F.col("amount") > limits.large_amount


def is_small_amount(limits: Thresholds) -> Column:
    return F.col("amount") < limits.small_amount


def is_late_night(limits: Thresholds) -> Column:
    """Check whether the transaction hour is in the night range, inclusive at both ends.

    The range wraps past midnight if the first hour is greater than the last.
    """
    hour = F.hour("txn_timestamp")
    first = limits.night_first_hour
    last = limits.night_last_hour
    return (
        hour.between(first, last) if first <= last else (hour >= first) | (hour <= last)
    )


def in_risky_city(limits: Thresholds) -> Column:
    return F.col("merchant_city").isin(list(limits.risky_cities))


def in_risky_category(limits: Thresholds) -> Column:
    return F.col("merchant_category_code").isin(list(limits.risky_categories))


def is_card_txn_with_city() -> Column:
    """Check whether the row is a card transaction with a known merchant city."""
    return F.col("card_id").isNotNull() & (F.col("merchant_city") != "Unknown")


def explode_matches(
    df: DataFrame, predicates: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching predicate, with the predicate's key in `label_col`."""
    labels = F.array(
        *(F.when(predicate, label) for label, predicate in predicates.items())
    )
    return df.withColumn(label_col, F.explode(labels)).filter(
        F.col(label_col).isNotNull()
    )
