"""DuckDB reference queries used to test the alert jobs."""

from ledgerlens.functions.sql import MINUTE, RISKY_CITY

RAISE_ALERTS = f"""
WITH hits AS (
    SELECT transaction_id, account_id, 'suspicious_amount' AS alert_type
    FROM txns WHERE amount > 50000
    UNION ALL
    SELECT transaction_id, account_id, 'geo_anomaly' FROM txns WHERE {RISKY_CITY}
    UNION ALL
    SELECT last(transaction_id ORDER BY txn_timestamp, transaction_id), account_id, 'velocity'
    FROM txns GROUP BY account_id, {MINUTE} HAVING count(*) > 10
)
SELECT (SELECT greatest(max(alert_id), 0) FROM fraud_alerts)
        + row_number() OVER (ORDER BY transaction_id, alert_type) AS alert_id,
    transaction_id, account_id, alert_type, 'open' AS alert_status
FROM hits ANTI JOIN fraud_alerts USING (transaction_id, alert_type)
"""

ALERT_BACKLOG = """
WITH alerts AS (
    SELECT alert_type, alert_status, CAST(created_at AS DATE) AS opens,
        CASE WHEN alert_status IN ('closed', 'false_positive') AND closed_at IS NOT NULL
            THEN CAST(greatest(created_at, closed_at) AS DATE) END AS resolves
    FROM fraud_alerts WHERE created_at IS NOT NULL
), days AS (
    SELECT alert_type, opens AS alert_date FROM alerts
    UNION
    SELECT alert_type, resolves FROM alerts WHERE resolves IS NOT NULL
)
SELECT d.alert_type, alert_date,
    count(*) FILTER (opens = alert_date) AS opened,
    count(*) FILTER (resolves = alert_date) AS resolved,
    count(*) FILTER (resolves = alert_date AND alert_status = 'false_positive') AS false_positives,
    count(*) FILTER (resolves IS NULL OR resolves > alert_date) AS backlog
FROM days d JOIN alerts a ON a.alert_type IS NOT DISTINCT FROM d.alert_type AND opens <= alert_date
GROUP BY 1, 2
"""
