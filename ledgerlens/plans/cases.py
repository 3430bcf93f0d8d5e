"""Group fraud alerts into cases and derive transaction labels from investigation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import time_bucket_start
from ledgerlens.functions.money import zero_if_null, total
from ledgerlens.operators.joins import lookup, filter_to_batch_keys
from ledgerlens.operators.timeline import assign_session_ids, aggregate_time_buckets
from ledgerlens.schema import TRANSACTION_LABELS
from ledgerlens.session import materialize, new_temp_path
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, StoredTable, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds


def _alerts_with_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each alert with its transaction's `amount` and the account owner's `customer_id`.

    Falls back to the transaction's account when the alert has no `account_id`.
    """
    alerts = read_table(spark, source, "fraud_alerts")
    txns = read_table(spark, source, "txns").select(
        "transaction_id", "amount", F.col("account_id").alias("paying_account")
    )
    alerts_with_accounts = materialize(
        lookup(
            alerts,
            filter_to_batch_keys(txns, alerts, "transaction_id"),
            "transaction_id",
            ["alert_id"],
        )
        .withColumn("account_id", F.coalesce("account_id", "paying_account"))
        .drop("paying_account", "investigator", "notes")
    )
    owners = read_table(spark, source, "accounts").select("account_id", "customer_id")
    return materialize(lookup(alerts_with_accounts, owners, "account_id", ["alert_id"]))


def _with_case_ids(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    is_groupable = F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
    groupable = alerts.filter(is_groupable)
    first_id = F.min("alert_id").alias("first_id")
    buckets = aggregate_time_buckets(
        groupable, "customer_id", "created_at", gap_seconds, first_id
    )
    case_id = (
        F.min("first_id")
        .over(Window.partitionBy("customer_id", "run"))
        .alias("case_id")
    )
    cases = assign_session_ids(buckets, "customer_id", gap_seconds).select(
        "customer_id", "slot", case_id
    )
    bucketed_alerts = groupable.withColumn(
        "slot", time_bucket_start("created_at", gap_seconds)
    )
    return (
        lookup(bucketed_alerts, cases, "customer_id", ["alert_id"], also_on=["slot"])
        .drop("slot")
        .unionByName(
            alerts.filter(~is_groupable).withColumn("case_id", F.col("alert_id"))
        )
    )


def build_alert_cases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Sessionize each customer's alerts into cases so that an incident is investigated only once.

    A gap of more than `case_gap_seconds` starts a new case, and an alert with no customer or
    timestamp gets its own case. The case ID is the lowest alert ID in the case, and each
    transaction counts once towards the case's `amount_at_stake`. Overwrites `<output>/cases` and
    the alert-to-case mapping `<output>/case_alerts`.
    """
    output = output or new_temp_path(spark, "cases")
    enriched_alerts = _alerts_with_owners(spark, source)
    alerts = materialize(_with_case_ids(enriched_alerts, limits.case_gap_seconds))
    OutputTable(spark, f"{output}/case_alerts").replace(
        alerts.select("alert_id", "case_id")
    )

    is_open = F.col("alert_status").isin("open", "investigating")
    measures = {
        "first_alert": (F.min, "created_at"),
        "last_alert": (F.max, "created_at"),
        "max_score": (F.max, "alert_score"),
        "alert_count": (F.sum, F.lit(1)),
        "open_alerts": (F.sum, F.when(is_open, 1).otherwise(0)),
    }
    amount_at_stake = zero_if_null(total("amount")).alias("amount_at_stake")
    cases = (
        alerts.groupBy("case_id", "customer_id", "transaction_id", "amount")
        .agg(
            *(agg_fn(column).alias(name) for name, (agg_fn, column) in measures.items())
        )
        .groupBy("case_id", "customer_id")
        .agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
            amount_at_stake,
        )
    )
    return OutputTable(spark, f"{output}/cases").replace(cases).read()


def _investigation_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label known transactions from their resolved alerts: fraud if any alert was confirmed."""
    alerts = read_table(spark, source, "fraud_alerts")
    status = F.col("alert_status")
    resolved = alerts.filter(status.isin("closed", "false_positive"))
    known_txns = filter_to_batch_keys(
        read_table(spark, source, "txns"), resolved, "transaction_id"
    )
    return (
        resolved.groupBy("transaction_id")
        .agg(
            F.bool_or(status == "closed").alias("is_fraud"),
            F.lit("investigation").alias("label_source"),
            F.max("closed_at").alias("labeled_at"),
        )
        .join(known_txns, "transaction_id", "left_semi")
    )


def label_from_investigations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert investigation outcomes into `<output>/transaction_labels`, seeded from `source`.

    An outcome overwrites any stored label except a non-null one that itself came from an
    investigation. Stored labels that contradict an outcome, whether overwritten or not, are
    appended once to `<output>/contradicted_labels` for review. Returns the merged table with each
    row's `action`: 'inserted', 'updated' or 'unchanged'. The table is rewritten only if a stored
    label changes.
    """
    output = output or new_temp_path(spark, "labels")
    table = StoredTable(spark, output, TRANSACTION_LABELS)

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "transaction_id", F.struct(*TRANSACTION_LABELS.columns).alias(name)
        )

    stored = F.col("stored")
    outcome = F.col("outcome")
    join_inputs = to_struct(table.current(source), "stored"), to_struct(
        _investigation_labels(spark, source), "outcome"
    )
    joined = materialize(join_inputs[0].join(join_inputs[1], "transaction_id", "full"))

    review_table = OutputTable(
        spark, f"{output}/contradicted_labels", TRANSACTION_LABELS.ddl
    )
    contradicted = joined.filter(stored["is_fraud"] != outcome["is_fraud"]).select(
        "stored.*"
    )
    review_table.append(
        contradicted.subtract(review_table.read(review_table.live_folders()))
    )

    is_final = stored["is_fraud"].isNotNull() & (
        stored["label_source"] == "investigation"
    )
    keep_stored = outcome.isNull() | is_final
    action = (
        F.when(keep_stored, "unchanged")
        .when(stored.isNull(), "inserted")
        .otherwise("updated")
    )
    merged = joined.withColumns(
        {"row": F.when(keep_stored, stored).otherwise(outcome), "action": action}
    )
    updated, inserted = (
        merged.filter(F.col("action") == name) for name in ("updated", "inserted")
    )
    if not table.exists() or not updated.isEmpty():
        table.replace(merged.select("row.*"))
    elif not inserted.isEmpty():
        table.append(inserted.select("row.*"))
    return merged.select("row.*", "action")
