"""DuckDB reference queries used to test the business reports."""

from ledgerlens.functions.sql import DAY, MONTH, average, total

_CUSTOMER_TXNS = (
    "txns JOIN accounts USING (account_id) JOIN customers USING (customer_id)"
)
_MERCHANT_TXNS = "txns JOIN merchants USING (merchant_id)"

KPI_DAILY_COUNT = f"""
SELECT {DAY} AS transaction_date, count(*) AS total_transactions FROM txns GROUP BY ALL ORDER BY 1
"""

KPI_MONTHLY_COUNT = (
    f"SELECT {MONTH} AS month, count(*) AS total FROM txns GROUP BY ALL ORDER BY 1"
)

KPI_DAILY_AVG_AMOUNT = f"""
SELECT {DAY} AS txn_date, {average("amount")} AS avg_txn_amount FROM txns GROUP BY 1
"""

KPI_COUNT_BY_TYPE = (
    "SELECT transaction_type, count(*) AS total_count FROM txns GROUP BY ALL"
)

KPI_COUNT_BY_CHANNEL = (
    "SELECT channel, count(*) AS total_transactions FROM txns GROUP BY ALL"
)

KPI_COUNT_BY_STATUS = "SELECT status, count(*) AS total_count FROM txns GROUP BY ALL"

KPI_TOTAL_DEBITS = f"""
SELECT {total("amount")} AS total_revenue FROM txns WHERE transaction_type = 'debit'
"""

KPI_TOP_TRANSACTIONS = """
SELECT transaction_id, amount, txn_timestamp FROM txns ORDER BY 2 DESC, 1 LIMIT 10
"""

KPI_CUSTOMER_AVG_AMOUNT = f"""
SELECT customer_id, first_name, last_name, {average("amount")} AS avg_amount
FROM {_CUSTOMER_TXNS} GROUP BY 1, 2, 3
"""

KPI_CUSTOMER_TXN_COUNT = f"""
SELECT customer_id, first_name, last_name, count(*) AS total_transactions
FROM {_CUSTOMER_TXNS} GROUP BY ALL
"""

KPI_TOP_SPENDERS = f"""
SELECT customer_id, first_name, last_name, {total("amount")} AS total_spent
FROM {_CUSTOMER_TXNS} WHERE transaction_type = 'debit' GROUP BY ALL ORDER BY 4 DESC, 1 LIMIT 10
"""

KPI_ACCOUNT_CREDITS = f"""
SELECT account_id, {total("amount")} AS total_credit FROM txns SEMI JOIN accounts USING (account_id)
WHERE transaction_type = 'credit' GROUP BY ALL ORDER BY 2 DESC
"""

KPI_ACCOUNT_DEBITS = f"""
SELECT account_id, {total("amount")} AS total_debit FROM txns SEMI JOIN accounts USING (account_id)
WHERE transaction_type = 'debit' GROUP BY ALL ORDER BY 2 DESC
"""

KPI_MERCHANT_REVENUE = f"""
SELECT merchant_id, merchant_name, {total("amount")} AS total_revenue
FROM {_MERCHANT_TXNS} GROUP BY ALL ORDER BY 3 DESC
"""

KPI_CITY_REVENUE = f"""
SELECT city, {total("amount")} AS total_amount FROM {_MERCHANT_TXNS} GROUP BY ALL ORDER BY 2 DESC
"""

KPI_TOP_MERCHANTS = f"""
SELECT merchant_id, merchant_name, count(*) AS txn_count
FROM {_MERCHANT_TXNS} GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 10
"""

KPI_AVG_BALANCE_BY_TYPE = f"""
SELECT account_type, {average("balance")} AS avg_balance FROM accounts GROUP BY 1
"""

KPI_BRANCH_BALANCE = f"""
SELECT branch_id, name AS branch_name, {total("balance")} AS total_balance
FROM accounts JOIN branches USING (branch_id) GROUP BY ALL
"""

KPI_MULTI_CARD_CUSTOMERS = """
SELECT customer_id, count(*) AS total_cards FROM cards JOIN accounts USING (account_id)
GROUP BY ALL HAVING count(*) > 1
"""

KPI_CUSTOMER_LOGIN_COUNT = """
SELECT customer_id, count(*) AS total_logins FROM logins SEMI JOIN customers USING (customer_id)
GROUP BY ALL
"""

KPIS = {
    name.lower(): sql
    for name, sql in dict(globals()).items()
    if name.startswith("KPI_")
}

# Selects the measure column. Exactly one column name in each report matches this pattern.
_MEASURE = "COLUMNS('^(total|avg_|amount$|txn_count$)')"

PUBLISH_KPIS = " UNION ALL ".join(f"""
    SELECT '{name}' AS report, count(*) AS row_count,
        CAST(sum({_MEASURE}) AS DECIMAL(38, 6)) AS measure_total
    FROM ({sql})
    """ for name, sql in KPIS.items())

TXN_SUMMARY_CUBE = f"""
SELECT
    concat_ws(',',
        if(grouping(month) = 0, 'month', NULL),
        if(grouping(transaction_type) = 0, 'transaction_type', NULL),
        if(grouping(channel) = 0, 'channel', NULL),
        if(grouping(status) = 0, 'status', NULL)) AS grouped_by,
    month, transaction_type, channel, status,
    count(*) AS txn_count, {total("amount")} AS total_amount
FROM (SELECT *, {MONTH} AS month FROM txns)
GROUP BY CUBE (month, transaction_type, channel, status) HAVING count(*) > 0
"""
