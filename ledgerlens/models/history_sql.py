"""DuckDB reference SQL for the history features, used by the tests."""

from ledgerlens.functions.sql import whole_seconds

_EARLIER = "ORDER BY txn_timestamp RANGE BETWEEN {} PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

TXN_HISTORY_FEATURES = f"""
WITH frauds AS (
    SELECT merchant_id, txn_timestamp, labeled_at
    FROM txns JOIN transaction_labels USING (transaction_id) WHERE is_fraud
), known AS (
    SELECT transaction_id, count(f.merchant_id) AS merchant_frauds
    FROM txns t LEFT JOIN frauds f ON f.merchant_id = t.merchant_id
        AND f.txn_timestamp < t.txn_timestamp AND f.labeled_at < t.txn_timestamp
    WHERE t.merchant_id IS NOT NULL GROUP BY 1
)
SELECT transaction_id,
    count(*) OVER one_day AS count_24h,
    CAST(coalesce(sum(amount) OVER one_day, 0) AS DECIMAL(28, 2)) AS amount_24h,
    count(*) OVER thirty_days AS count_30d,
    CAST(coalesce(sum(amount) OVER thirty_days, 0) AS DECIMAL(28, 2)) AS amount_30d,
    count(DISTINCT merchant_id) OVER thirty_days AS merchants_30d,
    {whole_seconds("max(txn_timestamp) OVER ever", "txn_timestamp")} AS idle_seconds,
    if(merchant_id IS NULL, NULL,
        txn_timestamp = min(txn_timestamp) OVER (PARTITION BY account_id, merchant_id))
        AS new_merchant,
    merchant_frauds
FROM txns LEFT JOIN known USING (transaction_id)
WINDOW one_day AS (PARTITION BY account_id {_EARLIER.format("INTERVAL 24 HOUR")}),
    thirty_days AS (PARTITION BY account_id {_EARLIER.format("INTERVAL 720 HOUR")}),
    ever AS (PARTITION BY account_id {_EARLIER.format("UNBOUNDED")})
"""
