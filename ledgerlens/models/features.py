"""Model features derived from a transaction's own row and its account's recent history.

Features are point-in-time correct: they never use later transactions or labels, so a score could
have been computed at transaction time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.clock import seconds_between
from ledgerlens.functions.signals import has_status, in_risky_city
from ledgerlens.operators.ordered import (
    count_preceding,
    sum_preceding,
    with_trailing_columns,
)
from ledgerlens.schema import CHANNELS, TRANSACTION_TYPES, TXN_ORDER
from ledgerlens.thresholds import DEFAULTS

HISTORY_LOOKBACK_ROWS = 20
TEXT_FEATURES = ("currency", "country", "entry_mode")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, replacing null with an empty string."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(""))


def encode_enum(column: str, categories: tuple[str, ...]) -> Column:
    """Return the value's 1-based index in `categories`, or 0 if it is null or not listed."""
    return F.coalesce(
        F.array_position(F.lit(list(categories)), F.col(column)), F.lit(0)
    )


def _row_features() -> dict[str, Column]:
    return {
        "type": encode_enum("transaction_type", TRANSACTION_TYPES),
        "channel": encode_enum("channel", CHANNELS),
        "log_amount": F.log1p(F.abs("amount")),
        "is_whole_hundreds": F.col("amount").cast("double") % 100 == 0,
        "hour": F.hour("txn_timestamp"),
        "is_failed": has_status("failed"),
        "has_card": F.col("card_id").isNotNull(),
        "has_order": F.col("order_id").isNotNull(),
        "in_risky_city": in_risky_city(DEFAULTS),
        "currency": normalize_text("currency"),
        "country": normalize_text("merchant_country"),
        "entry_mode": normalize_text(
            F.get_json_object("txn_raw_json", "$.terminal.entry")
        ),
    }


def _history_features(window: WindowSpec) -> dict[str, Column]:
    history_rows = count_preceding(window, HISTORY_LOOKBACK_ROWS)
    # Sum as integers so the mean does not depend on how an account's history is partitioned.
    scaled_log_amount = (F.col("log_amount") * 1000).cast("bigint")
    avg_log_amount = F.try_divide(
        sum_preceding(scaled_log_amount, window, HISTORY_LOOKBACK_ROWS),
        1000 * history_rows,
    )
    failure_flag = F.when(F.col("is_failed"), 1).otherwise(0)
    history_start = F.coalesce(
        F.lag("txn_timestamp", HISTORY_LOOKBACK_ROWS).over(window),
        F.first("txn_timestamp").over(window),
    )

    def log_seconds_since(start_time: Column) -> Column:
        return F.log1p(seconds_between(start_time, F.col("txn_timestamp")))

    def matches_previous(column: str) -> Column:
        return F.col(column) == F.lag(column).over(window)

    return {
        "history_rows": history_rows,
        "amount_jump": F.col("log_amount") - avg_log_amount,
        "amount_step": F.abs(F.col("log_amount") - F.lag("log_amount").over(window)),
        "since_previous": log_seconds_since(F.lag("txn_timestamp").over(window)),
        "since_third_last": log_seconds_since(F.lag("txn_timestamp", 3).over(window)),
        "since_history_start": log_seconds_since(history_start),
        "recent_failures": sum_preceding(failure_flag, window, HISTORY_LOOKBACK_ROWS),
        "same_type": matches_previous("type"),
        "same_channel": matches_previous("channel"),
        "same_city": matches_previous("city"),
        "same_counterparty": matches_previous("counterparty"),
    }


def transaction_features(txns: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each transaction's id, account, timestamp, `extra_cols` and a `features` struct."""
    row_features = _row_features()
    passthrough_cols = ["account_id", *TXN_ORDER, *extra_cols]
    projected_df = txns.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in row_features.items()),
        F.when(
            F.col("merchant_city").isNotNull(), normalize_text("merchant_city")
        ).alias("city"),
        F.coalesce("merchant_id", "related_account_id").alias("counterparty"),
    )
    features_df = with_trailing_columns(
        projected_df, "account_id", TXN_ORDER, HISTORY_LOOKBACK_ROWS, _history_features
    )
    history_cols = features_df.columns[len(projected_df.columns) :]
    return features_df.select(
        *passthrough_cols, F.struct(*row_features, *history_cols).alias("features")
    )


def numeric_inputs(features_df: DataFrame) -> list[Column]:
    """Return the numeric fields of `features`, with type and channel one-hot encoded."""
    features = F.col("features")
    enums = {"type": TRANSACTION_TYPES, "channel": CHANNELS}
    names = features_df.schema["features"].dataType.fieldNames()
    return [
        features[name] for name in names if name not in (*enums, *TEXT_FEATURES)
    ] + [
        features[name] == index + 1
        for name in enums
        for index in range(len(enums[name]))
    ]


def text_inputs() -> list[Column]:
    return [F.col("features")[name] for name in TEXT_FEATURES]
