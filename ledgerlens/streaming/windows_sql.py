"""Reference SQL for the windowed streaming rules: the batch rules applied to on-time rows."""

from ledgerlens.plans.rules_sql import minute_bursts_sql
from ledgerlens.plans.timed_rules_sql import city_hops_sql, daily_outflow_sql

_ON_TIME_TXNS = "(FROM txns WHERE created_at IS NULL OR created_at <= txn_timestamp + INTERVAL 24 HOUR)"

STREAM_MINUTE_VELOCITY = minute_bursts_sql(_ON_TIME_TXNS)

STREAM_DAILY_OUTFLOW = daily_outflow_sql(_ON_TIME_TXNS)

STREAM_CARD_CITY_HOP = city_hops_sql(_ON_TIME_TXNS)
