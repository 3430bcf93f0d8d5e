"""DuckDB reference queries used to test the case and label jobs."""

BUILD_ALERT_CASES = """
WITH owned AS (
    SELECT f.*, t.amount, a.customer_id,
        if(a.customer_id IS NULL OR f.created_at IS NULL, alert_id, NULL) AS alone
    FROM fraud_alerts f
    LEFT JOIN txns t ON t.transaction_id = f.transaction_id
    LEFT JOIN accounts a ON a.account_id = coalesce(f.account_id, t.account_id)
), paused AS (
    SELECT *, created_at - INTERVAL 72 HOUR
        > lag(created_at) OVER (PARTITION BY customer_id, alone ORDER BY created_at) AS opens
    FROM owned
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY customer_id, alone ORDER BY created_at) AS n
    FROM paused
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, alone, n, transaction_id) AS mention
    FROM numbered
)
SELECT min(alert_id) AS case_id, customer_id, min(created_at) AS first_alert,
    max(created_at) AS last_alert, max(alert_score) AS max_score, count(*) AS alert_count,
    count(*) FILTER (alert_status IN ('open', 'investigating')) AS open_alerts,
    CAST(coalesce(sum(amount) FILTER (mention = 1), 0) AS DECIMAL(28, 2)) AS amount_at_stake
FROM ranked GROUP BY customer_id, alone, n
"""

LABEL_FROM_INVESTIGATIONS = """
WITH outcomes AS (
    SELECT transaction_id, bool_or(alert_status = 'closed') AS upheld, max(closed_at) AS decided_at
    FROM fraud_alerts SEMI JOIN txns USING (transaction_id)
    WHERE alert_status IN ('closed', 'false_positive') GROUP BY 1
), judged AS (
    SELECT coalesce(l.transaction_id, o.transaction_id) AS id, l.* EXCLUDE (transaction_id),
        upheld, decided_at,
        CASE WHEN l.transaction_id IS NULL THEN 'inserted'
            WHEN upheld IS NOT NULL
                AND (is_fraud IS NULL OR label_source IS DISTINCT FROM 'investigation')
            THEN 'updated' ELSE 'unchanged' END AS action
    FROM transaction_labels l FULL JOIN outcomes o ON o.transaction_id = l.transaction_id
)
SELECT id AS transaction_id, is_fraud, label_source, labeled_at, action
FROM judged WHERE action = 'unchanged'
UNION ALL
SELECT id, upheld, 'investigation', decided_at, action FROM judged WHERE action <> 'unchanged'
"""
