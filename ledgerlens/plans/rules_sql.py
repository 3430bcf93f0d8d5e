"""DuckDB reference queries for testing the fraud rules at their default thresholds."""

from ledgerlens.functions.sql import (
    LATE_NIGHT,
    MINUTE,
    RISKY_CATEGORY,
    RISKY_CITY,
    average,
    total,
)


def _aggregate_above_limit(
    from_clause: str, group_col: str, measure: str, name: str, limit: int
) -> str:
    return f"SELECT {group_col}, {measure} AS {name} FROM {from_clause} GROUP BY 1 HAVING {name} > {limit}"


def _row_count_above_limit(
    from_clause: str, group_col: str, name: str, limit: int
) -> str:
    return _aggregate_above_limit(from_clause, group_col, "count(*)", name, limit)


def _distinct_count_above_limit(
    from_clause: str, group_col: str, value_col: str, name: str, limit: int
) -> str:
    return _aggregate_above_limit(
        from_clause, group_col, f"count(DISTINCT {value_col})", name, limit
    )


def minute_bursts_sql(txns: str) -> str:
    return f"""
    SELECT account_id, count(*) AS txn_count,
        min(txn_timestamp) AS window_start, max(txn_timestamp) AS window_end
    FROM {txns} GROUP BY account_id, {MINUTE} HAVING count(*) > 10
    """


RULE_LARGE_AMOUNT = "SELECT * FROM txns WHERE amount > 50000"
RULE_LATE_NIGHT = f"SELECT * FROM txns WHERE {LATE_NIGHT}"
RULE_RISKY_LOCATIONS = f"SELECT * FROM txns WHERE {RISKY_CITY}"
RULE_REFUNDS = (
    "SELECT * FROM txns WHERE transaction_type = 'refund' ORDER BY amount DESC"
)
RULE_RISKY_MERCHANTS = f"SELECT * FROM merchants WHERE {RISKY_CATEGORY}"

RULE_HIGH_VELOCITY = minute_bursts_sql("txns")
RULE_FAILED_TRANSACTIONS = _row_count_above_limit(
    "txns WHERE status = 'failed'", "account_id", "failed_txns", 5
)
RULE_HIGH_OUTFLOW = _aggregate_above_limit(
    "txns SEMI JOIN accounts USING (account_id) WHERE transaction_type = 'debit'",
    "account_id",
    total("amount"),
    "total_out",
    100_000,
)
RULE_STRUCTURING = _row_count_above_limit(
    "txns WHERE amount < 500", "account_id", "txn_count", 20
)
RULE_MANY_COUNTRIES = _distinct_count_above_limit(
    "txns", "account_id", "merchant_country", "country_count", 2
)
RULE_MANY_WITHDRAWALS = _row_count_above_limit(
    "txns WHERE transaction_type = 'cash_withdrawal'",
    "account_id",
    "cash_withdrawals",
    5,
)
RULE_HIGH_AVERAGE = _aggregate_above_limit(
    "txns", "account_id", average("amount"), "avg_amount", 20_000
)
RULE_MANY_REFUNDS = _row_count_above_limit(
    "txns WHERE transaction_type = 'refund'", "account_id", "refund_count", 3
)
RULE_MANY_TRANSFERS = _row_count_above_limit(
    "transfers", "from_account", "transfer_count", 10
)
RULE_MANY_ALERTS = _row_count_above_limit(
    "fraud_alerts", "account_id", "total_alerts", 5
)

RULE_SHORT_CARD_SPAN = """
SELECT * FROM (
    SELECT DISTINCT card_id,
        min(txn_timestamp) OVER card AS first_txn, max(txn_timestamp) OVER card AS last_txn
    FROM txns WINDOW card AS (PARTITION BY card_id)
) WHERE last_txn < first_txn + INTERVAL 900 SECOND
"""
RULE_SHARED_CARD = _distinct_count_above_limit(
    "cards", "card_number_hash", "account_id", "linked_accounts", 1
)
RULE_CARD_MANY_CITIES = _distinct_count_above_limit(
    "txns LEFT JOIN merchants USING (merchant_id)",
    "card_id",
    "city",
    "different_cities",
    5,
)
RULE_MERCHANT_EXPOSURE = _distinct_count_above_limit(
    "txns JOIN accounts USING (account_id)",
    "merchant_id",
    "customer_id",
    "unique_customers",
    50,
)

RULE_MANY_LOGINS = _row_count_above_limit("logins", "customer_id", "total_logins", 20)
RULE_FAILED_LOGINS = _row_count_above_limit(
    "logins WHERE NOT success", "customer_id", "failed_attempts", 5
)
RULE_MANY_IPS = _distinct_count_above_limit(
    "logins", "customer_id", "ip_address", "ip_count", 5
)
RULE_MANY_DEVICES = _distinct_count_above_limit(
    "logins", "customer_id", "device_info", "device_count", 3
)
RULE_MANY_ACCOUNTS = _distinct_count_above_limit(
    "logins", "customer_id", "account_id", "total_accounts", 1
)
RULE_SHARED_IP = _distinct_count_above_limit(
    "logins", "ip_address", "customer_id", "different_customers", 3
)

RULES = {
    name.lower(): sql
    for name, sql in dict(globals()).items()
    if name.startswith("RULE_")
}
