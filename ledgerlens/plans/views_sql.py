"""DuckDB reference queries for testing the joined views."""

VIEW_CUSTOMER_ACCOUNTS = """
SELECT customer_id, first_name, last_name, account_id, account_type, balance
FROM accounts JOIN customers USING (customer_id)
"""

VIEW_RECENT_TRANSACTIONS = """
SELECT account_id, customer_id, transaction_id, transaction_type, amount, t.status, txn_timestamp
FROM txns t JOIN accounts USING (account_id)
ORDER BY txn_timestamp DESC, transaction_id LIMIT 20
"""

VIEW_TRANSACTION_MERCHANTS = """
SELECT transaction_id, amount, transaction_type, m.merchant_id, merchant_name, city, country
FROM txns LEFT JOIN merchants m USING (merchant_id)
"""

VIEW_TRANSACTION_CARDS = """
SELECT transaction_id, amount, c.card_id, card_type, scheme, card_number_hash
FROM txns LEFT JOIN cards c USING (card_id)
"""

VIEW_RECENT_LOGINS = """
SELECT login_id, customer_id, login_time, ip_address, first_name, last_name,
    a.account_id, account_type
FROM logins JOIN customers USING (customer_id) LEFT JOIN accounts a USING (customer_id)
ORDER BY login_time DESC, login_id, a.account_id LIMIT 30
"""

VIEW_TOP_ALERTS = """
SELECT alert_id, alert_type, alert_score, alert_status, f.created_at,
    t.transaction_id, amount, transaction_type, a.account_id, customer_id
FROM fraud_alerts f
LEFT JOIN txns t ON t.transaction_id = f.transaction_id
LEFT JOIN accounts a ON a.account_id = f.account_id
ORDER BY alert_score DESC NULLS LAST, alert_id LIMIT 30
"""

VIEWS = {
    name.lower(): sql
    for name, sql in dict(globals()).items()
    if name.startswith("VIEW_")
}
