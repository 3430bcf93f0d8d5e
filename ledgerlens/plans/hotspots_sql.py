"""DuckDB reference queries used to test the hotspot reports at their default thresholds."""

from ledgerlens.functions.sql import LATE_NIGHT, MONTH

MERCHANT_FRAUD_RATES = f"""
WITH monthly AS (
    SELECT merchant_id, {MONTH} AS month, merchant_category_code, count(*) AS txn_count,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fraud_alerts))
            AS alerted_count,
        count(*) FILTER (is_fraud) AS fraud_count,
        CAST(coalesce(sum(amount) FILTER (is_fraud AND status = 'success'), 0) AS DECIMAL(28, 2))
            AS fraud_loss
    FROM txns JOIN merchants USING (merchant_id) LEFT JOIN transaction_labels USING (transaction_id)
    GROUP BY 1, 2, 3
)
SELECT *, fraud_count / txn_count AS fraud_rate,
    (sum(fraud_count) OVER peers - fraud_count) / nullif(sum(txn_count) OVER peers - txn_count, 0)
        AS peer_fraud_rate
FROM monthly WINDOW peers AS (PARTITION BY month, merchant_category_code)
"""

_FEATURES = (
    "transaction_type channel status currency merchant_country merchant_category_code account_type "
    "late_night large_amount"
).split()
_FEATURE_COLUMNS_SQL = ", ".join(_FEATURES)
_FEATURE_BITS = {name: 2**index for index, name in enumerate(_FEATURES)}
_MASKED_FEATURES = ", ".join(
    f"if(mask & {bit} > 0, {name}, NULL) AS {name}"
    for name, bit in _FEATURE_BITS.items()
)
_SELECTED_FEATURES_NOT_NULL = " AND ".join(
    f"(mask & {bit} = 0 OR t.{name} IS NOT NULL)" for name, bit in _FEATURE_BITS.items()
)
_SUBPATTERN_CONDITION = " AND ".join(
    f"(w.{name} IS NULL OR w.{name} = p.{name})" for name in _FEATURES
)

MINE_FRAUD_PATTERNS = f"""
WITH traits AS MATERIALIZED (
    SELECT transaction_type, channel, t.status, t.currency, merchant_country,
        merchant_category_code, account_type, {LATE_NIGHT} AS late_night,
        amount > 50000 AS large_amount, is_fraud
    FROM txns t JOIN transaction_labels USING (transaction_id)
    LEFT JOIN merchants USING (merchant_id) LEFT JOIN accounts USING (account_id)
    WHERE is_fraud IS NOT NULL
), overall AS (
    SELECT count(*) AS labelled, count(*) FILTER (is_fraud) AS frauds FROM traits
), patterns AS MATERIALIZED (
    SELECT {_FEATURE_COLUMNS_SQL}, mask, count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count
    FROM (SELECT {_MASKED_FEATURES}, mask, is_fraud FROM traits t, range(512) masks(mask) WHERE {_SELECTED_FEATURES_NOT_NULL})
    GROUP BY ALL HAVING fraud_count >= 5
)
SELECT {_FEATURE_COLUMNS_SQL}, txn_count, fraud_count, fraud_count / txn_count / (frauds / labelled) AS lift
FROM (FROM patterns p
    ANTI JOIN patterns w ON w.txn_count = p.txn_count AND w.fraud_count = p.fraud_count
        AND w.mask < p.mask AND {_SUBPATTERN_CONDITION}), overall
WHERE 100 * fraud_count >= frauds AND fraud_count * labelled >= 2 * txn_count * frauds
"""
