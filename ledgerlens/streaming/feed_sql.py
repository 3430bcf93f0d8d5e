"""DuckDB reference SQL for testing the final state of the streaming tables."""

from ledgerlens.functions.sql import DAY, average, total
from ledgerlens.ingest.parsing_sql import TYPED_MESSAGES

STREAM_FEED_UPSERT = f"""
SELECT transaction_id, feed_id, account_id, transaction_type, amount, status, txn_timestamp
FROM ({TYPED_MESSAGES}) WHERE fault IS NULL
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY transaction_id)
"""

STREAM_DAILY_KPIS = f"""
SELECT {DAY} AS txn_date, count(*) AS total_transactions,
    count(*) FILTER (status = 'failed') AS failed_count,
    {total("if(transaction_type = 'debit', amount, NULL)")} AS total_debit,
    {average("amount")} AS avg_txn_amount
FROM txns GROUP BY 1
"""
