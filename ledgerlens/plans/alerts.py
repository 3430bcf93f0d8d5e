"""Fraud alert generation and investigation backlog reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import truncate_to_day, truncate_to_minute
from ledgerlens.operators.ordered import number_rows
from ledgerlens.schema import FRAUD_ALERTS
from ledgerlens.session import materialize, new_temp_path
from ledgerlens.sources.tables import Source, StoredTable, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds

_ALERT_KEY = ["transaction_id", "alert_type"]


def detect_alerts(txns: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return one row per flagged transaction and alert type. A burst flags its last transaction."""
    predicates = {
        "suspicious_amount": signals.is_large(limits),
        "geo_anomaly": signals.in_risky_city(limits),
    }
    last_txn_id = F.max(F.struct("txn_timestamp", "transaction_id"))["transaction_id"]
    bursts = (
        txns.groupBy("account_id", truncate_to_minute("txn_timestamp"))
        .agg(last_txn_id.alias("transaction_id"), F.count("*").alias("txn_count"))
        .filter(F.col("txn_count") > limits.velocity)
        .withColumn("alert_type", F.lit("velocity"))
    )
    columns = [*_ALERT_KEY, "account_id"]
    return (
        signals.explode_matches(txns, predicates, "alert_type")
        .select(columns)
        .union(bursts.select(columns))
    )


def raise_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Thresholds = DEFAULTS,
    raised_at: datetime | None = None,
) -> DataFrame:
    """Append an open alert to `<output>/fraud_alerts` for each new rule hit, and return those alerts.

    The table is initialized from the one in `source`. A hit is new unless an alert with the same
    transaction and type already exists, in any status. The append is atomic, so reruns never
    create duplicates. `created_at` is set to `raised_at`, which defaults to the current time.
    """
    table = StoredTable(spark, output or new_temp_path(spark, "alerts"), FRAUD_ALERTS)
    existing_alerts = table.start_from(source).read()
    hits = detect_alerts(read_table(spark, source, "txns"), limits)
    new_hits = materialize(
        hits.join(
            existing_alerts.select(_ALERT_KEY).distinct(), _ALERT_KEY, "left_anti"
        )
    )

    last_id = existing_alerts.agg(F.greatest(F.max("alert_id"), F.lit(0))).first()[0]
    column_exprs = {name: F.col(name) for name in ("alert_id", *new_hits.columns)} | {
        "alert_status": F.lit("open"),
        "created_at": F.lit(raised_at.isoformat()) if raised_at else F.localtimestamp(),
    }
    alerts = number_rows(new_hits, _ALERT_KEY, "alert_id", last_id).select(
        *(
            column_exprs.get(field.name, F.lit(None)).cast(field.type).alias(field.name)
            for field in FRAUD_ALERTS.fields
        )
    )
    return (
        table.append(alerts)
        .read()
        .filter(F.col("alert_id") > last_id)
        .select(
            "alert_id", "transaction_id", "account_id", "alert_type", "alert_status"
        )
    )


def alert_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count opened, resolved and outstanding alerts per type for each day with activity.

    An alert is resolved once it is closed or a false positive and has a `closed_at`. Its resolution
    date is never earlier than its creation date. Alerts with a null `created_at` are excluded.
    """
    is_false_positive = F.col("alert_status") == "false_positive"
    is_resolved = (is_false_positive | (F.col("alert_status") == "closed")) & F.col(
        "closed_at"
    ).isNotNull()
    resolved_on = F.when(
        is_resolved,
        F.greatest(truncate_to_day("created_at"), truncate_to_day("closed_at")),
    )
    is_resolution_event = F.col("event") == "resolves"
    # Window partitions stay small: after aggregation, each alert type has one row per day.
    cumulative_window = Window.partitionBy("alert_type").orderBy("alert_date")
    return (
        read_table(spark, source, "fraud_alerts")
        .filter(F.col("created_at").isNotNull())
        .unpivot(
            ["alert_type", "alert_status"],
            [
                truncate_to_day("created_at").alias("opens"),
                resolved_on.alias("resolves"),
            ],
            "event",
            "alert_date",
        )
        .filter(F.col("alert_date").isNotNull())
        .groupBy("alert_type", "alert_date")
        .agg(
            F.count_if(~is_resolution_event).alias("opened"),
            F.count_if(is_resolution_event).alias("resolved"),
            F.count_if(is_resolution_event & is_false_positive).alias(
                "false_positives"
            ),
        )
        .withColumn(
            "backlog",
            F.sum(F.col("opened") - F.col("resolved")).over(cumulative_window),
        )
    )
