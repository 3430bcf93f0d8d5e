"""Views, KPIs and rules on cases worked out by hand: limits, null groups and unknown parents."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens.plans import kpis, rules, sweep, timed_rules, views
from ledgerlens.plans.summaries import SummarisedTables
from ledgerlens.schema import TABLES
from ledgerlens.session import run_concurrently
from ledgerlens.sources.tables import snapshot
from tests.banks import at, records, write_bank
from tests.comparing import (
    assert_matches_sql,
    collect_rows,
    get_reference_sql,
    collect_values,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def small_bank(tmp_path_factory) -> str:
    """Customer 9, account 8, branch 7 and merchant 6 are unknown. Customer 3 has no account."""
    return write_bank(
        tmp_path_factory.mktemp("small"),
        customers=[{"first_name": "Kit"}] * 3,
        branches=[{"name": "Quay"}] * 3,
        merchants=[{"merchant_name": "Shop", "city": "Ashby"}],
        accounts=records(
            "customer_id account_type balance branch_id status",
            (1, "savings", "0.01", 1, "closed"),
            (1, "savings", "-0.02", 1, "active"),
            (2, None, None, 2, "active"),
            (9, "savings", 0, 7, "active"),
            (9, "savings", None, None, "active"),
        ),
        cards=[{"account_id": n, "status": "blocked"} for n in (1, 2, 3, 4, 4, 8, 8)],
        txns=records(
            "account_id merchant_id channel status",
            (1, 1, "atm", "success"),
            (2, 6, "atm", "pending"),
            (3, None, "ATM", None),
            (4, None, None, None),
            (8, 1, None, "success"),
        ),
        logins=records(
            "customer_id success", (1, True), (1, False), (1, None), (9, True)
        ),
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            views.view_customer_accounts,
            [
                (1, "Kit", None, 1, "savings", Decimal("0.01")),
                (1, "Kit", None, 2, "savings", Decimal("-0.02")),
                (2, "Kit", None, 3, None, None),
            ],
        ),
        (
            views.view_transaction_merchants,
            [
                (1, 10, "debit", 1, "Shop", "Ashby", None),
                *((n, 10, "debit", None, None, None, None) for n in (2, 3, 4)),
                (5, 10, "debit", 1, "Shop", "Ashby", None),
            ],
        ),
        (kpis.kpi_customer_txn_count, [(1, "Kit", None, 2), (2, "Kit", None, 1)]),
        (kpis.kpi_count_by_channel, [("ATM", 1), ("atm", 2), (None, 2)]),
        (kpis.kpi_count_by_status, [("pending", 1), ("success", 2), (None, 2)]),
        (
            kpis.kpi_avg_balance_by_type,
            [("savings", Decimal("-0.003333")), (None, None)],
        ),
        (kpis.kpi_branch_balance, [(1, "Quay", Decimal("-0.01")), (2, "Quay", None)]),
        (kpis.kpi_multi_card_customers, [(1, 2), (9, 2)]),
        (kpis.kpi_customer_login_count, [(1, 3)]),
    ],
)
def test_nulls_and_unknown_parents(spark, small_bank, report, expected):
    assert collect_rows(report(spark, small_bank)) == expected


def test_the_cube_tells_a_subtotal_from_a_null_group(spark, bank):
    source = bank(txns=records("channel amount", (None, 1), ("atm", -4)))
    cube = kpis.txn_summary_cube(spark, source)
    assert cube.count() == 8 + 2 * 8
    assert collect_rows(cube.filter("grouped_by in ('', 'month,channel')")) == [
        ("", None, None, None, None, 2, -3),
        ("month,channel", "2024-03", None, "atm", None, 1, -4),
        ("month,channel", "2024-03", None, None, None, 1, 1),
    ]


def test_risky_category_codes_compare_as_text(spark, bank):
    codes = ("5411", "5814", "4111", " 5411", "05411", None, "7011")
    source = bank(merchants=[{"merchant_category_code": code} for code in codes])
    assert collect_values(rules.rule_risky_merchants(spark, source), "merchant_id") == [
        1,
        2,
        3,
    ]


def test_a_reissued_token_is_not_shared(spark, bank):
    cards = records(
        "card_number_hash account_id", ("a", 1), ("a", 1), ("A", 2), ("b", 1), ("b", 2)
    )
    assert collect_rows(rules.rule_shared_card(spark, bank(cards=cards))) == [("b", 2)]


def test_exposure_counts_owners_and_has_a_null_group(spark, bank):
    accounts = [{"customer_id": n} for n in (1, *range(1, 52))]
    visits = {None: range(2, 53), 1: range(2, 53), 2: [*range(1, 52), 99]}
    txns = [
        {"merchant_id": shop, "account_id": n}
        for shop, ids in visits.items()
        for n in ids
    ]
    found = rules.rule_merchant_exposure(spark, bank(accounts=accounts, txns=txns))
    assert collect_rows(found) == [(1, 51), (None, 51)]


def test_cities_are_the_merchants_own_and_cards_have_a_null_group(spark, bank):
    merchants = [{"city": city} for city in (*"ABCDEa", "A", None)]
    visits = {None: range(1, 7), 1: range(1, 7), 2: [1, 2, 3, 4, 5, 7, 8, 99, None]}
    txns = [
        {"card_id": card, "merchant_id": n, "merchant_city": f"terminal {n}"}
        for card, ids in visits.items()
        for n in ids
    ]
    found = rules.rule_card_many_cities(spark, bank(merchants=merchants, txns=txns))
    assert collect_rows(found) == [(1, 6), (None, 6)]


def test_withdrawals_count_on_any_channel_and_in_any_status(spark, bank):
    cash = {
        "transaction_type": "cash_withdrawal",
        "channel": "branch",
        "status": "failed",
    }
    txns = (
        [cash] * 6
        + [cash | {"account_id": 2}] * 5
        + [{"account_id": 2, "channel": "atm"}]
    )
    assert collect_rows(rules.rule_many_withdrawals(spark, bank(txns=txns))) == [(1, 6)]


def test_countries_count_per_day_for_accounts_and_for_cards(spark, bank):
    txns = records(
        "account_id card_id merchant_country txn_timestamp",
        *[(1, None, country, at(0)) for country in "ABa"],
        *[
            (2, 5, "A", at(0)),
            (2, 5, "B", at(0)),
            (2, 5, None, at(0)),
            (3, 5, "C", at(0)),
        ],
        (2, 5, "D", at(SECONDS_PER_DAY / 2)),
    )
    assert collect_rows(timed_rules.daily_countries(spark, bank(txns=txns))) == [
        ("account", 1, date(2024, 3, 1), 3),
        ("card", 5, date(2024, 3, 1), 3),
    ]


def test_a_login_exactly_an_hour_earlier_is_outside_the_burst(spark, bank):
    times = {1: [0.000001, *[3_600] * 20], 2: [0, *[3_600] * 20]}
    logins = [
        {"customer_id": customer, "login_time": at(time), "success": None}
        for customer in times
        for time in times[customer]
    ]
    assert collect_rows(timed_rules.login_burst(spark, bank(logins=logins))) == [
        (1, 21)
    ]


def test_a_refund_exactly_a_day_earlier_is_outside_the_burst(spark, bank):
    times = {
        1: [0.000001, SECONDS_PER_DAY, SECONDS_PER_DAY, SECONDS_PER_DAY],
        2: [0, SECONDS_PER_DAY, SECONDS_PER_DAY, SECONDS_PER_DAY],
    }
    txns = [
        {"account_id": account, "txn_timestamp": at(time), "transaction_type": "refund"}
        for account in times
        for time in times[account]
    ]
    txns.append({"account_id": 2, "txn_timestamp": at(SECONDS_PER_DAY)})
    assert collect_rows(timed_rules.refund_burst(spark, bank(txns=txns))) == [(1, 4)]


def test_the_scorecard_lists_each_rule_once_for_known_accounts(spark, bank):
    bursts = [
        {"txn_timestamp": at(minute * 60), "status": "failed"} for minute in (0, 1)
    ] * 11
    source = bank(
        accounts=[{"customer_id": 7}] * 3,
        txns=bursts
        + [{"account_id": 9, "amount": 200_000}, {"account_id": 3, "amount": 20_000}],
        transfers=[{"from_account": 2}] * 11 + [{"from_account": 3}] * 10,
        fraud_alerts=[{"account_id": 2}] * 6 + [{"account_id": 3}] * 5,
    )
    assert collect_rows(sweep.account_rule_scorecard(spark, source)) == [
        (1, 7, "failed_transactions,high_velocity,structuring", 3),
        (2, 7, "many_alerts,many_transfers", 2),
    ]


def test_every_report_is_the_same_when_drawn_from_stored_summaries(spark, awkward_bank):
    tables = SummarisedTables(spark, snapshot(spark, awkward_bank, TABLES))

    def compare(report) -> None:
        assert_matches_sql(
            report(spark, tables), get_reference_sql(report.__name__), awkward_bank
        )

    run_concurrently(spark, compare, kpis.KPIS + rules.RULES)
