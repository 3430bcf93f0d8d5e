"""DuckDB reference queries used to test the reconciliation reports."""

from ledgerlens.functions.sql import DAY, is_json, total

UNMATCHED_REFUNDS = f"""
WITH refunds AS (
    SELECT account_id, order_id, count(*) AS refund_count, {total("amount")} AS refunded
    FROM txns WHERE status = 'success' AND transaction_type = 'refund' GROUP BY ALL
), purchases AS (
    SELECT account_id, order_id, {total("amount")} AS paid
    FROM txns WHERE status = 'success' AND transaction_type IN ('debit', 'payment') GROUP BY ALL
)
SELECT r.*, coalesce(paid, 0) AS purchased
FROM refunds r LEFT JOIN purchases USING (account_id, order_id) WHERE refunded > purchased
"""

DOUBLE_POSTINGS = """
SELECT min(transaction_id) AS first_transaction_id,
    account_id, txn_timestamp, transaction_type, amount, currency,
    count(*) AS postings, CAST(sum(amount) - amount AS DECIMAL(28, 2)) AS excess_amount
FROM txns WHERE status = 'success'
GROUP BY 2, 3, 4, 5, 6, related_account_id, card_id, merchant_id, order_id HAVING count(*) > 1
"""

RECONCILE_TRANSFERS = """
WITH booked AS (
    SELECT account_id AS from_account, related_account_id AS to_account, amount,
        txn_timestamp AS transfer_timestamp,
        count(*) AS n, count(*) FILTER (status = 'success') AS successes
    FROM txns WHERE transaction_type = 'transfer' GROUP BY ALL
), copied AS (
    SELECT from_account, to_account, amount, transfer_timestamp,
        count(*) AS n, count(*) FILTER (status = 'success') AS successes
    FROM transfers GROUP BY ALL
)
SELECT from_account, to_account, amount, transfer_timestamp,
    coalesce(b.n, 0) AS txn_rows, coalesce(c.n, 0) AS transfer_rows,
    CASE WHEN c.n IS NULL THEN 'only_in_txns' WHEN b.n IS NULL THEN 'only_in_transfers'
        WHEN b.n <> c.n THEN 'count_differs'
        WHEN b.successes <> c.successes THEN 'status_differs' END AS break_type
FROM booked b FULL JOIN copied c USING (from_account, to_account, amount, transfer_timestamp)
WHERE break_type IS NOT NULL
"""

_SIGNED_AMOUNT = (
    "if(transaction_type IN ('credit', 'deposit', 'refund'), amount, -amount)"
)

DAILY_BALANCES = f"""
WITH days AS (
    SELECT account_id, {DAY} AS txn_date, {total(_SIGNED_AMOUNT)} AS net_change
    FROM txns WHERE status = 'success' GROUP BY 1, 2
)
SELECT d.*,
    CAST(balance - coalesce((
        SELECT sum(net_change) FROM days later
        WHERE later.account_id = d.account_id AND later.txn_date > d.txn_date
    ), 0) AS DECIMAL(28, 2)) AS closing_balance,
    net_change < -100000 AS sharp_drop
FROM days d JOIN accounts USING (account_id)
"""

PAYLOAD_FORENSICS = f"""
SELECT json_extract_string(payload, '$.terminal.entry') AS entry_mode,
    json_extract_string(payload, '$.auth.code') AS auth_code,
    count(*) AS txn_count, count(*) FILTER (status = 'failed') AS failed_count,
    {total("amount")} AS total_amount
FROM (SELECT *, CASE WHEN {is_json("txn_raw_json")} THEN txn_raw_json END AS payload FROM txns)
GROUP BY 1, 2
"""
