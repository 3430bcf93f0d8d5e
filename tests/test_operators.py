"""Tests that skew-resistant operators match reference implementations and distribute hot keys."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import ordered
from ledgerlens.operators.joins import lookup, plan_salting
from ledgerlens.operators.timeline import (
    Timeline,
    as_of_join,
    peak_counts,
    with_time_range_sums,
)
from ledgerlens.schema import TXN_ORDER
from ledgerlens.sources.tables import read_table
from tests.banks import at
from tests.comparing import collect_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where hot key 0 has a third of the rows, all with the same time."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(NUM_ROWS).select(
        "id",
        F.when(is_hot, 0).otherwise(F.col("id") % 1_000).alias("key"),
        F.when(is_hot, 0).otherwise(F.col("id") % 7).alias("time"),
    )


@pytest.fixture
def events(spark, bank):
    """Return (id, key, second) tuples with many ties, and the equivalent Timeline."""
    randrange = random.Random(3).randrange
    rows = [
        (txn_id, max(0, randrange(-5, 5)), randrange(200)) for txn_id in range(1, 1_201)
    ]
    source = bank(
        txns=[{"account_id": key, "txn_timestamp": at(t)} for _, key, t in rows]
    )
    txns = read_table(spark, source, "txns").select("account_id", *TXN_ORDER)
    return rows, Timeline(txns, *TXN_ORDER)


def test_running_sum_matches_native_window(skewed):
    expected_sum = F.sum("id").over(Window.partitionBy("key").orderBy("time", "id"))
    result = ordered.with_running_aggregates(
        skewed, "key", ["time", "id"], F.sum, {"sum": F.col("id")}
    )
    assert collect_rows(result) == collect_rows(skewed.withColumn("sum", expected_sum))


@pytest.mark.parametrize("lookback", [1, 20])
def test_trailing_sum_matches_native_window(skewed, lookback):
    native_window = (
        Window.partitionBy("key").orderBy("time", "id").rowsBetween(-lookback, -1)
    )
    result = ordered.with_trailing_columns(
        skewed,
        "key",
        ["time", "id"],
        lookback,
        lambda window: {
            "sum": ordered.sum_preceding("id", window, lookback),
            "count": ordered.count_preceding(window, lookback),
        },
    )
    expected = skewed.select(
        "*", F.sum("id").over(native_window), F.count("*").over(native_window)
    )
    assert collect_rows(result) == collect_rows(expected)


def test_hot_key_is_split_across_window_partitions(skewed):
    numbered = ordered.with_trailing_columns(
        skewed,
        "key",
        ["time", "id"],
        1,
        lambda window: {"n": F.row_number().over(window)},
    )
    assert numbered.agg(F.max("n")).first()[0] < NUM_ROWS / 8


@pytest.mark.parametrize("partitions", [1, 7])
def test_numbering_has_no_gaps_under_any_partitioning(skewed, partitions):
    numbered = ordered.number_rows(
        skewed.repartition(partitions), ["id"], "number", after=7
    )
    assert collect_rows(numbered, "id", "number") == [
        (n, n + 8) for n in range(NUM_ROWS)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, large_dimensions, how):
    facts = skewed.withColumn("key", F.when(F.col("id") % 5 > 0, F.col("key")))
    dimension = spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    result = lookup(facts, dimension, "key", ["id"], how)
    assert collect_rows(result) == collect_rows(facts.join(dimension, "key", how))


@pytest.mark.parametrize("dominant", [0, None])
def test_lookup_salts_hot_key_evenly(
    spark, skewed, large_dimensions, setting, dominant
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    facts = skewed.withColumn(
        "key", F.when(F.col("key") > 0, F.col("key")).otherwise(dominant)
    )
    assert plan_salting(facts, "key").pieces.keys() == {dominant}
    joined = lookup(
        facts, spark.range(1_000).toDF("key").withColumn("x", F.lit(1)), "key", ["id"]
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id(), "x").collect()
    )
    assert max(partition_sizes.values()) < NUM_ROWS / 10


def test_lookup_skips_salting_for_broadcast_dimension(spark, capsys):
    failing_df = spark.range(10**9).withColumn("key", F.expr("id div (id - id)"))
    lookup(failing_df, spark.range(9).toDF("key"), "key", ["id"], "inner").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_peak_counts(events):
    rows, timeline = events
    peaks = Counter()
    for _, key, end in rows:
        peaks[key] = max(
            peaks[key], sum(k == key and end - 10 < t <= end for _, k, t in rows)
        )
    assert collect_rows(peak_counts(timeline, "account_id", 10)) == sorted(
        peaks.items()
    )


@pytest.mark.parametrize("time", [datetime.min, datetime.max])
def test_peak_counts_at_min_and_max_timestamps(spark, bank, time):
    txns = read_table(spark, bank(txns=[{"txn_timestamp": time}] * 200), "txns")
    assert collect_rows(peak_counts(Timeline(txns, *TXN_ORDER), "account_id", 10)) == [
        (1, 200)
    ]


@pytest.mark.parametrize("span", [10, -10])
def test_time_range_sums(events, span):
    rows, timeline = events
    offsets = range(10) if span > 0 else range(-9, 1)
    expected = [
        (txn_id, sum(n for n, k, t in rows if k == key and t - time in offsets))
        for txn_id, key, time in rows
    ]
    result = with_time_range_sums(
        timeline, timeline, "account_id", span, {"sum": F.col("transaction_id")}
    )
    assert collect_rows(result, "transaction_id", "sum") == expected


def test_as_of_join_forward_fills_sparse_events_across_time_buckets(events):
    rows, timeline = events
    sparse_events = timeline.rows.filter("transaction_id <= 6").toDF(
        "account_id", "event_time", "event_id"
    )

    def get_latest_event_id(key: int, time: int) -> int | None:
        prior_events = [(t, n) for n, k, t in rows[:6] if k == key and t <= time]
        return max(prior_events)[1] if prior_events else None

    result = as_of_join(
        timeline, Timeline(sparse_events, "event_time", "event_id"), "account_id"
    )
    expected = [(txn_id, get_latest_event_id(key, time)) for txn_id, key, time in rows]
    assert collect_rows(result, "transaction_id", "event_id") == expected
