"""Tests for views, KPIs and investigations on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens.plans import access, backtests, kpis, ledger, patterns, rules, views
from ledgerlens.sources.tables import read_table
from tests.banks import at
from tests.comparing import collect_rows, collect_values

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (kpis.kpi_daily_count, "transaction_date", False),
        (kpis.kpi_monthly_count, "month", False),
        (kpis.kpi_top_transactions, "amount", True),
        (kpis.kpi_top_spenders, "total_spent", True),
        (kpis.kpi_top_merchants, "txn_count", True),
        (kpis.kpi_account_credits, "total_credit", True),
        (kpis.kpi_account_debits, "total_debit", True),
        (kpis.kpi_merchant_revenue, "total_revenue", True),
        (kpis.kpi_city_revenue, "total_amount", True),
        (rules.rule_refunds, "amount", True),
        (views.view_recent_transactions, "txn_timestamp", True),
        (views.view_recent_logins, "login_time", True),
        (views.view_top_alerts, "alert_score", True),
    ],
)
def test_report_sort_order(spark, sample_bank, report, column, descending):
    values = [row[column] for row in report(spark, sample_bank).collect()]
    assert values == sorted(values, reverse=descending)


def test_report_accepts_dataframes_as_source(spark, bank):
    txns = read_table(spark, bank(txns=[{"amount": 3}, {"amount": 4}]), "txns")
    assert collect_rows(
        kpis.kpi_total_debits(spark, {"txns": txns.filter("amount > 3")})
    ) == [(4,)]


def test_customer_mean_is_over_transactions_not_accounts(spark, bank):
    txns = [{"amount": 10}, {"amount": 20}, {"account_id": 2, "amount": 60}]
    source = bank(customers=[{}], accounts=[{}, {}], txns=txns)
    assert collect_values(
        kpis.kpi_customer_avg_amount(spark, source), "avg_amount"
    ) == [30]


def test_means_round_half_away_from_zero(spark, bank):
    txns = [
        {"amount": amount, "txn_timestamp": at(day * SECONDS_PER_DAY)}
        for day, cent in enumerate(("0.01", "-0.01"))
        for amount in (cent, *[0] * 31)
    ]
    means = collect_values(
        kpis.kpi_daily_avg_amount(spark, bank(txns=txns)), "avg_txn_amount"
    )
    assert means == [Decimal("-0.000313"), Decimal("0.000313")]


def test_failed_debits_and_refunds_count_as_revenue(spark, bank):
    txns = [
        {"merchant_id": 1, "amount": 10, "status": "failed"},
        {"merchant_id": 1, "amount": 5, "transaction_type": "refund"},
    ]
    source = bank(merchants=[{}], txns=txns)
    assert collect_rows(kpis.kpi_total_debits(spark, source)) == [(10,)]
    assert collect_values(
        kpis.kpi_merchant_revenue(spark, source), "total_revenue"
    ) == [15]


def test_top_transactions_break_ties_by_lowest_id(spark, bank):
    source = bank(txns=[{"transaction_id": txn_id} for txn_id in (9, 4, 7)])
    assert collect_values(
        kpis.kpi_top_transactions(spark, source, 2), "transaction_id"
    ) == [4, 7]


def test_unmatched_cards_are_null(spark, bank):
    source = bank(cards=[{}], txns=[{"card_id": 1}, {"card_id": 2}, {}])
    result = views.view_transaction_cards(spark, source)
    assert collect_rows(result, "transaction_id", "card_id") == [
        (1, 1),
        (2, None),
        (3, None),
    ]


def test_recent_transactions_do_not_count_orphans_towards_limit(spark, bank):
    orphans = [{"account_id": 9, "txn_timestamp": at(100)}] * 200
    source = bank(
        accounts=[{}], txns=[{"txn_timestamp": at(n)} for n in range(3)] + orphans
    )
    assert collect_values(
        views.view_recent_transactions(spark, source, 2), "transaction_id"
    ) == [2, 3]


def test_recent_logins_apply_limit_after_account_fan_out(spark, bank):
    source = bank(
        customers=[{}, {}],
        accounts=[{}, {}, {}],
        logins=[{"customer_id": 1}, {"customer_id": 2, "login_time": at(1)}],
    )
    result = views.view_recent_logins(spark, source, 3)
    assert collect_rows(result, "login_id", "account_id") == [(1, 1), (1, 2), (2, None)]


def test_login_context_takes_all_fields_from_latest_login(spark, bank):
    source = bank(
        accounts=[{}],
        logins=[
            {"login_time": at(0), "device_info": "old"},
            {"login_time": at(10), "device_info": "lower id"},
            {"login_time": at(10)},
            {"login_time": at(11), "success": False},
        ],
        txns=[{"txn_timestamp": at(n)} for n in (-1, 9.9, 10, 12)]
        + [{"account_id": 2}],
    )
    result = access.txn_login_context(spark, source)
    assert collect_rows(
        result, "transaction_id", "login_id", "device_info", "age_seconds"
    ) == [
        (1, None, None, None),
        (2, 1, "old", 9),
        (3, 3, None, 0),
        (4, 3, None, 2),
        (5, None, None, None),
    ]


def test_takeover_signals_use_one_hour_windows_before_and_after_login(spark, bank):
    times = (-3600, -3599, -3, -2, -1, 0, 0, 1)
    failures = [{"success": False, "login_time": at(time)} for time in times]
    source = bank(
        accounts=[{}],
        logins=[
            {"device_info": "new"},
            {"device_info": "new", "login_time": at(1)},
            *failures,
        ],
        txns=[
            {"txn_timestamp": at(n), "amount": 2**i}
            for i, n in enumerate((-1, 0, 3599, 3600))
        ],
    )
    result = access.takeover_signals(spark, source)
    columns = ("login_id", "failed_before", "outflow_count", "outflow_total")
    assert collect_rows(result, *columns) == [(1, 6, 2, 6)]


def test_daily_balances_are_derived_from_current_balance(spark, bank):
    txns = [
        {"transaction_type": "deposit", "amount": 200_000},
        {"amount": "100000.01", "txn_timestamp": at(SECONDS_PER_DAY)},
        {"amount": 7, "txn_timestamp": at(2 * SECONDS_PER_DAY), "status": "failed"},
    ]
    result = ledger.daily_balances(spark, bank(accounts=[{"balance": 5}], txns=txns))
    assert collect_rows(result, "txn_date", "closing_balance", "sharp_drop") == [
        (date(2024, 3, 1), Decimal("100005.01"), False),
        (date(2024, 3, 2), 5, True),
    ]


def test_double_postings_require_identical_successful_transactions(spark, bank):
    source = bank(txns=[{}, {}, {}, {"status": "failed"}, {"merchant_id": 1}])
    result = ledger.double_postings(spark, source)
    assert collect_rows(
        result, "first_transaction_id", "postings", "excess_amount"
    ) == [(1, 3, 20)]


def test_json_payload_fields_are_decoded(spark, bank):
    # Synthetic payloads; the last one is intentionally malformed.
    payloads = [
        '{"\\u0074erminal": {"entry": "\\ud83d\\ude00\\n"}, "auth": {"code": -%s}}'
        % ("9" * 40),
        '{"terminal": "tap", "auth": {"code": "%s"}}' % ("😀" * 9_000),
        '{"terminal": {"entry": "tap"}}]',
    ]
    result = ledger.payload_forensics(
        spark, bank(txns=[{"txn_raw_json": p} for p in payloads])
    )
    assert collect_rows(result, "entry_mode", "auth_code") == [
        ("😀\n", "-" + "9" * 40),
        (None, "😀" * 9_000),
        (None, None),
    ]


def test_threshold_curve_flags_strictly_larger_amounts(spark, bank):
    source = bank(
        txns=[{"amount": amount} for amount in (10, 20, 20, 30)],
        transaction_labels=[
            {"is_fraud": False},
            {"is_fraud": True},
            {"is_fraud": None},
        ],
    )
    assert collect_rows(backtests.amount_threshold_curve(spark, source)) == [
        (10, 3, 1, 1, 1.0, 1.0),
        (20, 1, 0, 0, None, 0.0),
    ]


def test_common_purchase_point_must_precede_fraud(spark, bank):
    purchases = [(1, 7, 0), (1, 8, 1), (1, 9, 2), (2, 7, 0)]
    source = bank(
        txns=[
            {"card_id": c, "merchant_id": m, "txn_timestamp": at(t)}
            for c, m, t in purchases
        ],
        transaction_labels=[{"transaction_id": 2, "is_fraud": True}],
    )
    assert collect_rows(patterns.common_purchase_points(spark, source)) == [
        (7, 2, 1, 0.5)
    ]
