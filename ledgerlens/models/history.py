"""Point-in-time account and merchant features for each transaction.

To avoid a self-join on transactions, every entry into or exit from a time window is a delta event
on its key's timeline. Each transaction has a probe row that reads the running totals strictly
before its own timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import seconds, seconds_between
from ledgerlens.functions.money import zero_if_null
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.ordered import with_running_aggregates
from ledgerlens.operators.timeline import assign_session_ids, aggregate_time_buckets
from ledgerlens.session import materialize, new_temp_path, smaller_scans
from ledgerlens.sources.outputs import KeyedTable
from ledgerlens.sources.tables import Source, read_table

SPANS = {"24h": 24 * 3_600, "30d": 720 * 3_600}

# At equal timestamps, probes (_READ) sort before delta events (_STEP).
_READ, _STEP = 0, 1
_ORDER = ("at", "turn", "id")
_ACCOUNT_TOTALS = (
    *(f"{measure}_{name}" for name in SPANS for measure in ("count", "amount")),
    *("merchants_30d", "last_seen"),
)
# Account timeline rows per transaction: one probe, three deltas and up to two merchant deltas.
_ROWS_PER_TXN = 5


def _ordering_columns(
    event_time: Column | str, event_type: Column | int, row_id: str
) -> list[Column]:
    event_time = F.col(event_time) if isinstance(event_time, str) else event_time
    return [
        event_time.alias("at"),
        F.lit(event_type).alias("turn"),
        F.col(row_id).alias("id"),
    ]


def _sessionize_merchant_visits(visits: DataFrame) -> DataFrame:
    """Sessionize visits by account and merchant, splitting on gaps over 30 days; `run` is 0-based."""
    keyed_visits = visits.withColumn("pair", F.struct("account_id", "merchant_id"))
    buckets = aggregate_time_buckets(
        keyed_visits, "pair", "txn_timestamp", SPANS["30d"]
    )
    return (
        assign_session_ids(buckets, "pair", SPANS["30d"])
        .groupBy("pair", "run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .select("pair.*", "run", "run_start", "run_end")
    )


def _build_account_events(txns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the account timeline of probes and window entry and exit deltas.

    A merchant is counted from the start of a session until 30 days after its end. The probe is
    the row with a null delay, so a single scan of the transactions produces all their events.
    """
    delay = F.col("delay")
    is_probe = F.col("delay").isNull()
    deltas = {}
    for name, window_seconds in SPANS.items():
        sign = F.when(delay == 0, 1).when(delay == window_seconds, -1)
        deltas |= {f"count_{name}": sign, f"amount_{name}": F.col("amount") * sign}
    delayed_time = F.col("at") + F.coalesce(delay, F.lit(0)) * seconds(1)
    txn_events = txns.withColumn(
        "delay", F.explode(F.lit([None, 0, *SPANS.values()]))
    ).select(
        "account_id",
        *_ordering_columns(
            delayed_time, F.when(is_probe, _READ).otherwise(_STEP), "id"
        ),
        *(
            F.when(is_probe, F.col(name)).alias(name)
            for name in ("new_merchant", "merchant_frauds")
        ),
        F.when(delay == 0, F.col("at")).alias("last_seen"),
        *(delta.alias(name) for name, delta in deltas.items()),
    )
    expires_at = F.col("run_end") + seconds(SPANS["30d"])
    event_time = F.when(F.col("merchants_30d") > 0, F.col("run_start")).otherwise(
        expires_at
    )
    merchant_events = sessions.withColumn(
        "merchants_30d", F.explode(F.lit([1, -1]))
    ).select(
        "account_id",
        *_ordering_columns(event_time, _STEP, "merchant_id"),
        "merchants_30d",
    )
    return txn_events.unionByName(merchant_events, allowMissingColumns=True)


def _running_totals_at_probes(
    timeline: DataFrame, key: str, agg_cols: Iterable[str], size: int
) -> DataFrame:
    """Return the probes with per-key sums of earlier deltas (the maximum for `last_seen`)."""
    values = {name: F.col(name) for name in agg_cols}

    def aggregate(name: str) -> Column:
        return F.max(name) if name == "last_seen" else F.sum(name)

    return with_running_aggregates(
        timeline, key, _ORDER, aggregate, values, size
    ).filter(F.col("turn") == _READ)


def _build_probes(txns: DataFrame) -> DataFrame:
    order_cols = _ordering_columns("txn_timestamp", _READ, "transaction_id")
    return txns.select("account_id", "merchant_id", "amount", *order_cols)


def _with_merchant_frauds(
    probes: DataFrame, frauds: DataFrame, count: int
) -> DataFrame:
    """Add the count of the merchant's frauds that occurred and were labelled before each probe."""
    known_at = F.greatest("txn_timestamp", "labeled_at")
    fraud_events = frauds.dropna(subset="labeled_at").select(
        "merchant_id",
        *_ordering_columns(known_at, _STEP, "transaction_id"),
        F.lit(1).alias("merchant_frauds"),
    )
    timeline = probes.unionByName(fraud_events, allowMissingColumns=True)
    fraud_counts = _running_totals_at_probes(
        timeline, "merchant_id", ["merchant_frauds"], count
    )
    return fraud_counts.fillna({"merchant_frauds": 0})


def _merchant_history(
    visits: DataFrame, sessions: DataFrame, labels: DataFrame, count: int
) -> DataFrame:
    """Return probes for merchant transactions, with `merchant_frauds` and `new_merchant`."""
    required_cols = ["transaction_id", "merchant_id", "txn_timestamp", "labeled_at"]
    frauds = materialize(visits.join(labels, "transaction_id").select(required_cols))
    probes = _with_merchant_frauds(_build_probes(visits), frauds, count)
    first_sessions = sessions.filter(F.col("run") == 0).drop("run", "run_end")
    return (
        lookup(
            probes,
            first_sessions,
            "account_id",
            ["id"],
            also_on=["merchant_id"],
            plan_on=visits,
        )
        .withColumn("new_merchant", F.col("at") == F.col("run_start"))
        .drop("run_start")
    )


def _account_history(probes: DataFrame, sessions: DataFrame, count: int) -> DataFrame:
    timeline = _build_account_events(
        materialize(probes.drop("merchant_id", "turn")), sessions
    )
    return _running_totals_at_probes(
        timeline, "account_id", _ACCOUNT_TOTALS, _ROWS_PER_TXN * count
    )


def txn_history_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite `<output>/txn_history`, a date-partitioned table of point-in-time features.

    Account features: transaction count and amount over the last 24 hours and 30 days, distinct
    merchants over 30 days, seconds since the last transaction, and whether the merchant is new.
    Merchant feature: the number of frauds confirmed so far. Only strictly earlier events count,
    so later transactions and labels never change a row.
    """
    txns = read_table(spark, source, "txns")
    labels = read_table(spark, source, "transaction_labels").filter("is_fraud")
    has_merchant = F.col("merchant_id").isNotNull()
    required_cols = [
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "txn_timestamp",
    ]
    visits = materialize(txns.filter(has_merchant).select(required_cols))
    sessions = materialize(_sessionize_merchant_visits(visits))
    txn_count = txns.count()
    # Compute merchant features first so that only narrow intermediate rows are materialized.
    probes = _merchant_history(visits, sessions, labels, txn_count).unionByName(
        _build_probes(txns.filter(~has_merchant)), allowMissingColumns=True
    )
    history = _account_history(probes, sessions, txn_count)

    def count_or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    features = history.select(
        F.col("id").alias("transaction_id"),
        *(count_or_zero("count_24h"), zero_if_null("amount_24h").alias("amount_24h")),
        *(count_or_zero("count_30d"), zero_if_null("amount_30d").alias("amount_30d")),
        count_or_zero("merchants_30d"),
        seconds_between(F.col("last_seen"), F.col("at")).alias("idle_seconds"),
        "new_merchant",
        "merchant_frauds",
        F.col("at").alias("txn_timestamp"),
    )
    path = f"{output or new_temp_path(spark, 'history')}/txn_history"
    table = KeyedTable(
        spark, path, features.schema.toDDL(), ["transaction_id"], "txn_timestamp"
    )
    # Each scan task explodes its narrow input rows, so use smaller input partitions.
    with smaller_scans(spark, _ROWS_PER_TXN):
        table.replace(features)
    return table.rows().drop("txn_timestamp")
