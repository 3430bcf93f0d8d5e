"""DuckDB reference queries for testing the time-windowed rules at their default thresholds."""

from ledgerlens.functions.sql import DAY, mean, total, whole_seconds


def _rolling_peak_sql(
    from_clause: str, group_col: str, time_col: str, window_seconds: int, limit: int
) -> str:
    return f"""
    SELECT {group_col}, max(in_span) AS peak_count FROM (
        SELECT {group_col}, count(*) OVER (
            PARTITION BY {group_col} ORDER BY epoch_us({time_col})
            RANGE BETWEEN {window_seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW) AS in_span
        FROM {from_clause}
    ) GROUP BY ALL HAVING peak_count > {limit}
    """


def daily_outflow_sql(txns: str) -> str:
    return f"""
    SELECT account_id, {DAY} AS txn_date, {total("amount")} AS total_out
    FROM {txns} WHERE transaction_type = 'debit' GROUP BY ALL HAVING total_out > 100000
    """


def city_hops_sql(txns: str) -> str:
    return f"""
    SELECT card_id, transaction_id, lag(merchant_city) OVER uses AS prev_city, merchant_city,
        {whole_seconds("lag(txn_timestamp) OVER uses", "txn_timestamp")} AS gap_seconds
    FROM {txns} WHERE card_id IS NOT NULL AND merchant_city <> 'Unknown'
    WINDOW uses AS (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id)
    QUALIFY prev_city <> merchant_city AND gap_seconds < 900
    """


ROLLING_VELOCITY = _rolling_peak_sql("txns", "account_id", "txn_timestamp", 300, 10)

LOGIN_BURST = _rolling_peak_sql("logins", "customer_id", "login_time", 3_600, 20)

REFUND_BURST = _rolling_peak_sql(
    "txns WHERE transaction_type = 'refund'", "account_id", "txn_timestamp", 86_400, 3
)

DAILY_OUTFLOW = daily_outflow_sql("txns")

DAILY_COUNTRIES = f"""
SELECT subject_type, subject_id, {DAY} AS txn_date,
    count(DISTINCT merchant_country) AS country_count
FROM (
    SELECT 'account' AS subject_type, account_id AS subject_id, * FROM txns
    UNION ALL
    SELECT 'card', card_id, * FROM txns WHERE card_id IS NOT NULL
) GROUP BY ALL HAVING country_count > 2
"""

CARD_CITY_HOP = city_hops_sql("txns")

AMOUNT_SPIKE = f"""
SELECT account_id, transaction_id, amount, {mean("spent", "seen")} AS baseline_avg FROM (
    SELECT *, sum(amount) OVER history AS spent, count(*) OVER history AS seen FROM txns
    WINDOW history AS (
        PARTITION BY account_id ORDER BY txn_timestamp, transaction_id
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
) WHERE seen >= 5 AND CAST(amount AS DECIMAL(30, 2)) * seen > 5 * spent
"""
