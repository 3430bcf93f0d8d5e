"""DuckDB reference queries for testing the streaming alerts once all input has been processed."""

from ledgerlens.functions.sql import LATE_NIGHT, RISKY_CATEGORY, RISKY_CITY

STREAM_TXN_ALERTS = " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{rule_name}' AS rule_name, account_id, customer_id, amount, txn_timestamp
    FROM txns LEFT JOIN accounts USING (account_id) LEFT JOIN merchants USING (merchant_id)
    WHERE {predicate}
    """
    for rule_name, predicate in {
        "large_amount": "amount > 50000",
        "late_night": LATE_NIGHT,
        "risky_locations": RISKY_CITY,
        "risky_merchants": RISKY_CATEGORY,
    }.items()
)

STREAM_LOGIN_FAILURE_RUNS = """
WITH failures AS (
    SELECT customer_id, login_time,
        login_time > lag(login_time) OVER by_time + INTERVAL 900 SECOND AS starts_run
    FROM logins WHERE NOT success WINDOW by_time AS (PARTITION BY customer_id ORDER BY login_time)
), numbered AS (
    SELECT *,
        count(*) FILTER (starts_run) OVER (PARTITION BY customer_id ORDER BY login_time) AS run
    FROM failures
)
SELECT customer_id, min(login_time) AS run_start, max(login_time) AS run_end,
    count(*) AS failed_attempts
FROM numbered GROUP BY customer_id, run HAVING count(*) > 5
"""

STREAM_SPEND_AFTER_FAILED_LOGIN = """
SELECT transaction_id, login_id, account_id, amount, txn_timestamp, login_time, ip_address
FROM txns JOIN logins USING (account_id)
WHERE amount > 50000 AND NOT success
    AND login_time <= txn_timestamp AND login_time > txn_timestamp - INTERVAL 900 SECOND
"""
