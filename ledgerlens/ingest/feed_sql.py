"""DuckDB reference queries for testing the transaction feed loads."""

from ledgerlens.ingest.parsing_sql import TYPED_MESSAGES
from ledgerlens.schema import MESSAGE_FIELDS, TXNS

_CHECKED_MESSAGES = f"""
SELECT * REPLACE (coalesce(fault, CASE WHEN
    account_id NOT IN (SELECT account_id FROM accounts)
    OR card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards)
    OR merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
    OR branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
    THEN 'orphan' END) AS fault)
FROM ({TYPED_MESSAGES})
"""

VALIDATED_MESSAGES = f"""
SELECT *, coalesce(fault, if(
    transaction_id IN (SELECT transaction_id FROM txns)
    OR row_number() OVER (PARTITION BY transaction_id, fault ORDER BY feed_id) > 1,
    'duplicate', 'loaded')) AS verdict
FROM ({_CHECKED_MESSAGES})
"""

LOAD_TXN_FEED = f"""
SELECT feed_id, transaction_id, verdict,
    if(verdict = 'loaded', transaction_type, NULL) AS transaction_type,
    if(verdict = 'loaded', amount, NULL) AS amount,
    if(verdict = 'loaded', txn_timestamp, NULL) AS txn_timestamp
FROM ({VALIDATED_MESSAGES})
"""

_MESSAGE_COLUMNS = ", ".join(field.name for field in MESSAGE_FIELDS)

MERGE_TXN_FEED = f"""
WITH winners AS (
    SELECT {", ".join(TXNS.columns)} FROM ({_CHECKED_MESSAGES}) WHERE fault IS NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY transaction_id)
), changed AS (SELECT {_MESSAGE_COLUMNS} FROM winners EXCEPT SELECT {_MESSAGE_COLUMNS} FROM txns)
SELECT *, 'unchanged' AS action FROM txns ANTI JOIN changed USING (transaction_id)
UNION ALL BY NAME
SELECT c.*, t.created_at, 'updated' AS action FROM changed c JOIN txns t USING (transaction_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS action FROM winners ANTI JOIN txns USING (transaction_id)
"""
