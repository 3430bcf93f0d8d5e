"""DuckDB reference queries used to test the customer and login reports."""

from ledgerlens.functions.sql import total, whole_seconds


def _accounts_subquery(agg_expr: str, table: str) -> str:
    return f"""(
        SELECT {agg_expr} FROM {table} JOIN accounts a USING (account_id)
        WHERE a.customer_id = c.customer_id)"""


def _customer_subquery(agg_expr: str, table: str) -> str:
    return f"(SELECT {agg_expr} FROM {table} own WHERE own.customer_id = c.customer_id)"


_DEBIT_TOTAL = total("if(transaction_type = 'debit', amount, 0)")

CUSTOMER_RISK_PROFILE = f"""
SELECT customer_id,
    {_customer_subquery("count(*)", "accounts")} AS account_count,
    coalesce({_customer_subquery(total("balance"), "accounts")}, 0) AS total_balance,
    {_accounts_subquery("count(*)", "cards")} AS card_count,
    {_accounts_subquery("count(*)", "txns")} AS txn_count,
    coalesce({_accounts_subquery(_DEBIT_TOTAL, "txns")}, 0) AS total_debit,
    {_accounts_subquery("max(txn_timestamp)", "txns")} AS last_txn,
    {_accounts_subquery("count(*)", "fraud_alerts")} AS alert_count,
    {_customer_subquery("count(*)", "logins")} AS login_count,
    {_customer_subquery("count(*) FILTER (NOT success)", "logins")} AS failed_logins,
    {_customer_subquery("count(DISTINCT ip_address)", "logins")} AS ip_count,
    {_customer_subquery("count(DISTINCT device_info)", "logins")} AS device_count
FROM customers c
"""

TXN_LOGIN_CONTEXT = f"""
WITH successes AS (
    SELECT * FROM logins WHERE success
    QUALIFY login_id = max(login_id) OVER (PARTITION BY customer_id, login_time)
), owned AS (
    SELECT transaction_id, txn_timestamp, customer_id
    FROM txns LEFT JOIN accounts USING (account_id)
)
SELECT transaction_id, t.customer_id, login_id, device_info, ip_address,
    {whole_seconds("login_time", "txn_timestamp")} AS age_seconds
FROM owned t ASOF LEFT JOIN successes l
    ON t.customer_id = l.customer_id AND t.txn_timestamp >= l.login_time
"""

TAKEOVER_SIGNALS = f"""
WITH new_devices AS (
    SELECT login_id, customer_id, login_time, device_info FROM logins
    WHERE success AND device_info IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, device_info ORDER BY login_time, login_id) = 1
), suspects AS (
    SELECT n.*, count(*) AS failed_before
    FROM new_devices n JOIN logins f ON f.customer_id = n.customer_id AND NOT f.success
        AND f.login_time > n.login_time - INTERVAL 1 HOUR AND f.login_time <= n.login_time
    GROUP BY ALL HAVING count(*) > 5
), outflows AS (
    SELECT customer_id, txn_timestamp, amount FROM txns JOIN accounts USING (account_id)
    WHERE transaction_type IN ('debit', 'transfer')
)
SELECT s.*, count(amount) AS outflow_count, {total("coalesce(amount, 0)")} AS outflow_total
FROM suspects s LEFT JOIN outflows o ON o.customer_id = s.customer_id
    AND txn_timestamp >= login_time AND txn_timestamp < login_time + INTERVAL 1 HOUR
GROUP BY ALL
"""

UNOWNED_ACCOUNT_LOGINS = """
SELECT l.customer_id, account_id, a.customer_id AS owner_id,
    count(*) AS attempts, count(*) FILTER (success) AS successes,
    min(login_time) AS first_login, max(login_time) AS last_login
FROM logins l LEFT JOIN accounts a USING (account_id)
WHERE account_id IS NOT NULL AND a.customer_id IS DISTINCT FROM l.customer_id
GROUP BY 1, 2, 3
"""

PASSWORD_SPRAYING_IPS = """
SELECT ip_address, CAST(login_time AS DATE) AS login_date,
    count(DISTINCT customer_id) FILTER (NOT success) AS failed_customers,
    count(*) FILTER (NOT success) AS failed_attempts, count(*) AS total_attempts
FROM (
    FROM logins
    UNION
    SELECT * EXCLUDE (received_at) FROM login_feed ANTI JOIN logins USING (login_id))
WHERE ip_address IS NOT NULL AND customer_id IS NOT NULL AND login_time IS NOT NULL
GROUP BY 1, 2 HAVING failed_customers > 3
"""
