"""Thresholds and watchlists for the fraud rules."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Thresholds:
    """Settings for one run, shared by the batch rules, streaming rules and backtests.

    Thresholds are exclusive: an equal value is not flagged. Watchlist entries must match exactly.
    """

    # Single transactions and merchants.
    large_amount: Decimal = Decimal(50_000)
    night_first_hour: int = 0
    night_last_hour: int = 4
    risky_cities: tuple[str, ...] = ("Unknown", "Outside India")
    # Merchant category codes of grocers, fast food and commuter transport.
    risky_categories: tuple[str, ...] = ("5411", "5814", "4111")

    # Per account.
    velocity: int = 10
    failed_txns: int = 5
    outflow: Decimal = Decimal(100_000)
    small_amount: Decimal = Decimal(500)
    small_txns: int = 20
    countries: int = 2
    withdrawals: int = 5
    average_amount: Decimal = Decimal(20_000)
    refunds: int = 3
    transfers: int = 10
    alerts: int = 5
    pass_through_margin: Decimal = Decimal("0.1")

    # Per customer or IP address.
    logins: int = 20
    failed_logins: int = 5
    login_accounts: int = 1
    customer_ips: int = 5
    customer_devices: int = 3
    ip_customers: int = 3
    sprayed_customers: int = 3

    # Per card or merchant.
    card_cities: int = 5
    token_accounts: int = 1
    merchant_customers: int = 50

    # Time windows.
    velocity_seconds: int = 300
    card_span_seconds: int = 900
    login_burst_seconds: int = 3_600
    refund_burst_seconds: int = 86_400
    takeover_seconds: int = 3_600
    failure_gap_seconds: int = 900
    spend_after_failure_seconds: int = 900
    lateness_seconds: int = 86_400
    case_gap_seconds: int = 259_200
    dormant_days: int = 60

    # Amount spikes relative to the account's recent transactions.
    spike_factor: Decimal = Decimal(5)
    spike_lookback: int = 20
    spike_min_history: int = 5

    # Inclusive minimums; a mined pattern must meet all of them.
    pattern_frauds: int = 5
    pattern_fraud_share: Decimal = Decimal("0.01")
    pattern_lift: Decimal = Decimal(2)


DEFAULTS = Thresholds()
