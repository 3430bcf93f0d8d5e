"""DuckDB reference queries used to test abuse pattern detection at the default thresholds."""

from ledgerlens.functions.sql import DAY, total

BARRED_INSTRUMENT_USE = " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{reason}' AS reason, t.account_id, t.card_id, amount, txn_timestamp
    FROM txns t
    LEFT JOIN accounts a ON a.account_id = t.account_id LEFT JOIN cards c ON c.card_id = t.card_id
    WHERE t.status = 'success' AND {predicate}
    """
    for reason, predicate in {
        "account_closed": "a.status = 'closed'",
        "account_frozen": "a.status = 'frozen'",
        "card_blocked": "c.status = 'blocked'",
        "card_past_expiry": f"coalesce({DAY} > expiry_date, c.status = 'expired')",
        "card_of_other_account": "c.account_id <> t.account_id",
    }.items()
)

COMMON_PURCHASE_POINTS = """
WITH uses AS (
    SELECT card_id, merchant_id,
        txn_timestamp < min(txn_timestamp) FILTER (is_fraud) OVER (PARTITION BY card_id) AS precedes
    FROM txns LEFT JOIN transaction_labels USING (transaction_id) WHERE card_id IS NOT NULL
)
SELECT merchant_id, count(DISTINCT card_id) AS cards_seen,
    count(DISTINCT card_id) FILTER (precedes) AS cards_defrauded,
    cards_defrauded / cards_seen AS defrauded_share
FROM uses WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING cards_defrauded > 0
"""

PASS_THROUGH_ACCOUNTS = f"""
WITH payments AS (
    SELECT *, CAST(transfer_timestamp AS DATE) AS transfer_date FROM transfers
    WHERE status = 'success' AND from_account <> to_account
), incoming AS (
    SELECT to_account AS account_id, transfer_date, {total("amount")} AS received
    FROM payments GROUP BY ALL
), outgoing AS (
    SELECT from_account AS account_id, transfer_date, {total("amount")} AS sent
    FROM payments GROUP BY ALL
)
SELECT * FROM incoming JOIN outgoing USING (account_id, transfer_date)
WHERE received > 50000 AND sent > 0.9 * received AND sent < 1.1 * received
"""

DORMANT_REACTIVATIONS = f"""
SELECT account_id, {DAY} AS txn_date, count(*) AS txn_count, {total("abs(amount)")} AS turnover,
    CAST(txn_date - lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS INTEGER)
        AS idle_days
FROM txns WHERE status = 'success' GROUP BY 1, 2 QUALIFY idle_days > 60 AND turnover > 50000
"""
