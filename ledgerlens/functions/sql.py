"""DuckDB expressions shared by the `*_sql` modules, which define each query's expected result."""

from __future__ import annotations

DAY = "CAST(txn_timestamp AS DATE)"
MONTH = "strftime(txn_timestamp, '%Y-%m')"
MINUTE = "date_trunc('minute', txn_timestamp)"

LATE_NIGHT = "hour(txn_timestamp) < 5"
RISKY_CITY = "merchant_city IN ('Unknown', 'Outside India')"
RISKY_CATEGORY = "merchant_category_code IN ('5411', '5814', '4111')"


def total(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(28, 2))"


def mean(amount_sum: str, count: str) -> str:
    """Build SQL for a mean rounded half away from zero to six decimal places.

    Uses integer arithmetic because DuckDB's regular division is floating-point.
    """
    millionths = f"CAST(abs({amount_sum}) * 100 AS HUGEINT) * 10000"
    rounded = f"sign({amount_sum}) * ((2 * {millionths} + {count}) // (2 * nullif({count}, 0)))"
    return f"CAST(CAST({rounded} AS DECIMAL(30, 0)) * 0.000001 AS DECIMAL(22, 6))"


def average(amount: str) -> str:
    return mean(f"sum({amount})", f"count({amount})")


def whole_seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def is_json(text: str) -> str:
    """Build a strict JSON check that rejects the trailing commas, NaN and Infinity DuckDB allows."""
    skeleton = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({skeleton}, '(?i),\s*[\]}}]|nan|inf'))"
