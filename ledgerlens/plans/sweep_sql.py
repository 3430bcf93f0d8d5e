"""DuckDB reference queries for testing the rule sweep and the scorecard."""

from ledgerlens.plans.rules_sql import RULES

_RULES_BY_SUBJECT = {
    "transaction_id": ("large_amount", "late_night", "risky_locations", "refunds"),
    "merchant_id": ("risky_merchants", "merchant_exposure"),
    "account_id": (
        "high_velocity",
        "failed_transactions",
        "high_outflow",
        "structuring",
        "many_countries",
        "many_withdrawals",
        "high_average",
        "many_refunds",
        "many_alerts",
    ),
    "from_account": ("many_transfers",),
    "card_id": ("short_card_span", "card_many_cities"),
    "card_number_hash": ("shared_card",),
    "customer_id": (
        "many_logins",
        "failed_logins",
        "many_ips",
        "many_devices",
        "many_accounts",
    ),
    "ip_address": ("shared_ip",),
}


def _rule_hits_sql(rule: str, subject: str) -> str:
    measure = "amount" if subject == "transaction_id" else "#2"
    if rule in ("risky_merchants", "short_card_span"):
        measure = "NULL"
    return f"""
    SELECT 'rule_{rule}' AS rule_name, '{subject}' AS subject_column,
        CAST({subject} AS VARCHAR) AS subject, CAST({measure} AS DECIMAL(38, 6)) AS measure
    FROM ({RULES["rule_" + rule]})
    """


SWEEP_FRAUD_RULES = " UNION ALL ".join(
    _rule_hits_sql(rule, subject)
    for subject, rules in _RULES_BY_SUBJECT.items()
    for rule in rules
)

_ACCOUNT_HITS = " UNION ".join(
    f"SELECT {subject} AS account_id, '{rule}' AS rule FROM ({RULES['rule_' + rule]})"
    for subject in ("account_id", "from_account")
    for rule in _RULES_BY_SUBJECT[subject]
)

ACCOUNT_RULE_SCORECARD = f"""
SELECT account_id, customer_id, string_agg(rule, ',' ORDER BY rule) AS rules_hit,
    CAST(count(*) AS INTEGER) AS rule_count
FROM ({_ACCOUNT_HITS}) JOIN accounts USING (account_id) GROUP BY 1, 2
"""
