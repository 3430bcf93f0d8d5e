"""Tests for the network reports on small graphs with hand-computed expected results."""

from datetime import date

import pytest

from ledgerlens.plans import networks
from tests.banks import at, records
from tests.comparing import collect_rows

SECONDS_PER_DAY = 86_400
TRANSFER_COLUMNS = "from_account to_account amount"


def test_identity_rings_match_devices_and_card_tokens_separately(spark, bank):
    devices = [(1, "d"), (2, "d"), (4, "t"), (5, None), (6, None), (7, "D")]
    source = bank(
        logins=records(
            "customer_id device_info ip_address", *((*login, "i") for login in devices)
        ),
        accounts=[{"customer_id": 2}, {"customer_id": 3}, {"customer_id": 5}],
        cards=records(
            "account_id card_number_hash", (1, "t"), (2, "t"), (3, "u"), (9, "u")
        ),
    )
    rings = networks.shared_identity_rings(spark, source)
    assert collect_rows(rings) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_networks_exclude_failed_transfers_and_self_transfers(spark, bank):
    transfers = records(
        TRANSFER_COLUMNS,
        (3, 2, 1),
        (1, 2, 2),
        (2, 1, 4),
        (2, 2, 8),
        (5, 4, 16),
        (6, 6, 32),
    )
    transfers.append({"from_account": 3, "to_account": 4, "status": "failed"})
    assert collect_rows(
        networks.transfer_networks(spark, bank(transfers=transfers))
    ) == [
        *[(1, 1, 3, 7), (2, 1, 3, 7), (3, 1, 3, 7)],
        *[(4, 4, 2, 16), (5, 4, 2, 16)],
    ]


def test_fund_tracing_only_follows_transfers_at_or_after_arrival(spark, bank):
    payments = [
        (2, 0, "success"),
        (3, 50, "success"),
        (7, 0, "failed"),
        (8, 0, "success"),
    ]
    txns = records(
        "related_account_id txn_timestamp status",
        *((n, at(t), s) for n, t, s in payments),
    )
    transfers = [
        (2, 3, 0, "success"),
        (3, 4, 1, "success"),
        (2, 5, -1, "success"),
        (2, 6, 1, "failed"),
    ]
    source = bank(
        txns=[txn | {"transaction_type": "transfer"} for txn in txns],
        transaction_labels=[
            {"is_fraud": is_fraud} for is_fraud in (True, True, True, False)
        ],
        transfers=records(
            "from_account to_account transfer_timestamp status",
            *((src, dst, at(time), status) for src, dst, time, status in transfers),
        ),
    )
    traced = networks.trace_fraud_funds(spark, source)
    assert collect_rows(traced) == [
        (2, at(0), True),
        (3, at(0), True),
        (4, at(1), False),
    ]


def test_risk_rank_is_weighted_by_amount_and_restarts_at_defrauded_account(spark, bank):
    source = bank(
        txns=[{"account_id": 1}],
        transaction_labels=[{"is_fraud": True}],
        transfers=records(
            TRANSFER_COLUMNS, (1, 2, 30), (1, 3, 10), (4, 1, 5), (1, 5, 0), (2, 2, 9)
        ),
    )
    # Each iteration updates account 1's rank from r to 1 - 0.85 * r, which converges to 1 / 1.85.
    seed_rank = (1 + 0.85**21) / 1.85
    expected = {
        1: seed_rank,
        2: 0.75 * (1 - seed_rank),
        3: 0.25 * (1 - seed_rank),
        4: 0,
    }
    assert dict(networks.transfer_risk_rank(spark, source).collect()) == pytest.approx(
        expected
    )


def test_round_trip_must_complete_on_the_same_day(spark, bank):
    transfers = records(
        TRANSFER_COLUMNS,
        (2, 3, 4),
        (2, 3, 4),
        (3, 1, 9),
        (1, 2, 20),
        (2, 1, 1),
        (1, 3, 1),
    )
    reverse = {"from_account": 3, "to_account": 2}
    transfers += [
        reverse | {"transfer_timestamp": at(SECONDS_PER_DAY)},
        reverse | {"status": "pending"},
    ]
    round_trips = networks.transfer_round_trips(spark, bank(transfers=transfers))
    assert collect_rows(round_trips) == [(date(2024, 3, 1), 1, 2, 3, 8)]
