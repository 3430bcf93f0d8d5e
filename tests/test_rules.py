"""Boundary tests for the fraud rule thresholds, with hand-computed expected results."""

from dataclasses import fields, replace
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens.plans import rules, sweep, timed_rules
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.thresholds import DEFAULTS, Thresholds
from tests.banks import at
from tests.comparing import collect_rows, collect_values


def same(**values):
    return lambda index: values


def distinct(column, value_type=str):
    return lambda index: {column: value_type(index)}


@pytest.mark.parametrize(
    ("rule", "table", "subject", "limit", "row"),
    [
        (rules.rule_high_velocity, "txns", "account_id", 10, same()),
        (
            rules.rule_failed_transactions,
            "txns",
            "account_id",
            5,
            same(status="failed"),
        ),
        (rules.rule_structuring, "txns", "account_id", 20, same(amount="499.99")),
        (
            rules.rule_many_countries,
            "txns",
            "account_id",
            2,
            distinct("merchant_country"),
        ),
        (
            rules.rule_many_refunds,
            "txns",
            "account_id",
            3,
            same(transaction_type="refund"),
        ),
        (rules.rule_many_transfers, "transfers", "from_account", 10, same()),
        (rules.rule_many_alerts, "fraud_alerts", "account_id", 5, same()),
        (rules.rule_many_logins, "logins", "customer_id", 20, same()),
        (rules.rule_failed_logins, "logins", "customer_id", 5, same(success=False)),
        (rules.rule_many_ips, "logins", "customer_id", 5, distinct("ip_address")),
        (rules.rule_many_devices, "logins", "customer_id", 3, distinct("device_info")),
        (
            rules.rule_many_accounts,
            "logins",
            "customer_id",
            1,
            distinct("account_id", int),
        ),
    ],
)
def test_count_must_exceed_threshold(spark, bank, rule, table, subject, limit, row):
    rows = [
        {subject: size, **row(n)} for size in (limit, limit + 1) for n in range(size)
    ]
    (hit,) = rule(spark, bank(**{table: rows})).collect()
    assert hit[:2] == (limit + 1, limit + 1)


@pytest.mark.parametrize(
    ("rule", "limit"),
    [
        (rules.rule_large_amount, 50_000),
        (rules.rule_high_outflow, 100_000),
        (rules.rule_high_average, 20_000),
        (timed_rules.daily_outflow, 100_000),
    ],
)
def test_amount_must_exceed_threshold(spark, bank, rule, limit):
    txns = [{"amount": limit}, {"account_id": 2, "amount": f"{limit}.01"}]
    assert collect_values(
        rule(spark, bank(accounts=[{}, {}], txns=txns)), "account_id"
    ) == [2]


def test_late_night_rule_includes_end_hour(spark, bank):
    times = [(23, 59, 59), (0, 0, 0), (4, 59, 59), (5, 0, 0)]
    source = bank(
        txns=[{"txn_timestamp": datetime(2024, 3, 10, *time)} for time in times]
    )
    assert collect_values(rules.rule_late_night(spark, source), "transaction_id") == [
        2,
        3,
    ]
    hits_from_11pm = rules.rule_late_night(
        spark, source, Thresholds(night_first_hour=23)
    )
    assert collect_values(hits_from_11pm, "transaction_id") == [1, 2, 3]


def test_short_card_span_includes_cards_with_one_transaction(spark, bank):
    card_txns = [(1, 0), (2, 0), (2, 899.999999), (3, 0), (3, 900)]
    source = bank(
        txns=[{"card_id": card, "txn_timestamp": at(time)} for card, time in card_txns]
    )
    assert collect_values(rules.rule_short_card_span(spark, source), "card_id") == [
        1,
        2,
    ]


def test_null_ip_is_a_group_key_but_excluded_from_distinct_count(spark, bank):
    logins = [{"customer_id": n} for n in range(4)] + [
        {"ip_address": f"{n}"} for n in range(5)
    ]
    source = bank(logins=logins)
    assert collect_rows(rules.rule_shared_ip(spark, source)) == [(None, 4)]
    assert collect_rows(rules.rule_many_ips(spark, source)) == []


def test_only_sliding_window_detects_burst_across_minute_boundary(spark, bank):
    times = {1: [59] * 6 + [60] * 5, 2: [0] * 10 + [299.999999], 3: [0] * 10 + [300]}
    source = bank(
        txns=[
            {"account_id": a, "txn_timestamp": at(t)} for a in times for t in times[a]
        ]
    )
    assert collect_rows(rules.rule_high_velocity(spark, source)) == []
    assert collect_rows(timed_rules.rolling_velocity(spark, source)) == [
        (1, 11),
        (2, 11),
    ]


def test_card_city_hop_skips_unknown_cities(spark, bank):
    city_times = [
        ("A", 0),
        ("Unknown", 1),
        (None, 2),
        ("B", 899.5),
        ("B", 900),
        ("C", 1800),
    ]
    txns = [
        {"card_id": 1, "merchant_city": city, "txn_timestamp": at(t)}
        for city, t in city_times
    ]
    source = bank(txns=txns)
    assert collect_rows(timed_rules.card_city_hop(spark, source)) == [
        (1, 4, "A", "B", 899)
    ]


def test_amount_spike_requires_min_history_and_uses_bounded_lookback(spark, bank):
    amounts = {
        1: [100] * 5 + [500],
        2: [100] * 5 + ["500.01"],
        3: [100] * 4 + [9_000],
        4: [9_000] + [100] * 20 + [501],
        5: [9_000] + [100] * 19 + [501],
    }
    source = bank(
        txns=[{"account_id": a, "amount": x} for a in amounts for x in amounts[a]]
    )
    result = timed_rules.amount_spike(spark, source)
    assert collect_rows(result, "account_id", "baseline_avg") == [(2, 100), (4, 100)]


def test_sweep_matches_individual_rules_with_custom_thresholds(
    spark, sample_bank, output
):
    numeric_fields = [
        f.name for f in fields(Thresholds) if isinstance(f.default, int | Decimal)
    ]
    # Vary the offset per threshold to catch a rule that reads another rule's threshold.
    overrides = {
        name: getattr(DEFAULTS, name) // 2 + i % 4
        for i, name in enumerate(numeric_fields)
    }
    thresholds = replace(
        DEFAULTS, **overrides, risky_cities=("Unknown",), risky_categories=()
    )

    sweep.sweep_fraud_rules(spark, sample_bank, output)
    hits = sweep.sweep_fraud_rules(spark, sample_bank, output, thresholds)
    counts = dict(hits.groupBy("rule_name").count().collect())
    for rule in rules.RULES:
        assert (
            counts.get(rule.__name__, 0) == rule(spark, sample_bank, thresholds).count()
        )

    (folder,) = OutputTable(spark, f"{output}/rule_hits").live_folders()
    rule_partition = spark.read.parquet(f"{folder}/rule_name=rule_many_ips")
    assert rule_partition.count() == counts["rule_many_ips"]
