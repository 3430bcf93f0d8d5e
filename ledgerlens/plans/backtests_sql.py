"""DuckDB reference queries used to test the backtest reports."""

from ledgerlens.functions.sql import LATE_NIGHT, MINUTE, RISKY_CATEGORY, RISKY_CITY

_RULE_PREDICATES = {
    "large_amount": "amount > 50000",
    "late_night": LATE_NIGHT,
    "refunds": "transaction_type = 'refund'",
    "risky_locations": RISKY_CITY,
    "risky_merchants": RISKY_CATEGORY,
    "high_velocity": "in_minute > 10",
}
_RULE_PREDICATES["any"] = " OR ".join(_RULE_PREDICATES.values())

BACKTEST_RULES = f"""
WITH judged AS MATERIALIZED (
    SELECT t.*, merchant_category_code, is_fraud
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id, {MINUTE}) AS in_minute FROM txns) t
    JOIN transaction_labels USING (transaction_id) LEFT JOIN merchants USING (merchant_id)
    WHERE is_fraud IS NOT NULL
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name,
        count(*) FILTER (flagged AND is_fraud) AS true_positives,
        count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
        count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
        count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
        avg(CAST(is_fraud AS DOUBLE)) FILTER (flagged) AS rule_precision,
        avg(CAST(flagged AS DOUBLE)) FILTER (is_fraud) AS rule_recall
    FROM (SELECT coalesce({predicate}, false) AS flagged, is_fraud FROM judged)
    """ for name, predicate in _RULE_PREDICATES.items()
)

AMOUNT_THRESHOLD_CURVE = """
SELECT DISTINCT amount AS threshold, flagged, flagged_labelled, flagged_fraud,
    flagged_fraud / nullif(flagged_labelled, 0) AS rule_precision,
    flagged_fraud / nullif(all_frauds, 0) AS rule_recall
FROM (
    SELECT amount, is_fraud,
        count(*) OVER larger AS flagged,
        count(is_fraud) OVER larger AS flagged_labelled,
        count(nullif(is_fraud, false)) OVER larger AS flagged_fraud,
        count(nullif(is_fraud, false)) OVER () AS all_frauds
    FROM txns LEFT JOIN transaction_labels USING (transaction_id)
    WINDOW larger AS (ORDER BY amount DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE is_fraud IS NOT NULL
"""
