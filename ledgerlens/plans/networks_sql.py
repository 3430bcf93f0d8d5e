"""DuckDB reference queries used to test the network analyses."""

from ledgerlens.functions.sql import total

# Connected components: propagate the minimum ID along `links(node, neighbour)` until convergence.
_COMPONENTS = """
components(node, lowest) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT l.neighbour, min(c.lowest)
    FROM components c JOIN links l ON l.node = c.node
    JOIN recurring.components known ON known.node = l.neighbour AND c.lowest < known.lowest
    GROUP BY 1
)
"""

_PAYMENTS = (
    "SELECT * FROM transfers WHERE status = 'success' AND from_account <> to_account"
)
_FRAUDS = "SELECT t.* FROM txns t JOIN transaction_labels USING (transaction_id) WHERE is_fraud"

SHARED_IDENTITY_RINGS = f"""
WITH RECURSIVE holders AS (
    SELECT customer_id, 'device' AS kind, device_info AS item FROM logins WHERE item IS NOT NULL
    UNION
    SELECT customer_id, 'token', card_number_hash FROM cards JOIN accounts USING (account_id)
), stars AS (
    SELECT customer_id, max(customer_id) OVER (PARTITION BY kind, item) AS centre FROM holders
    QUALIFY customer_id <> centre
), links AS (
    SELECT customer_id AS node, centre AS neighbour FROM stars
    UNION
    SELECT centre, customer_id FROM stars
), {_COMPONENTS}
SELECT node AS customer_id, lowest AS ring_id, count(*) OVER (PARTITION BY lowest) AS ring_size
FROM components
"""

TRANSFER_NETWORKS = f"""
WITH RECURSIVE payments AS ({_PAYMENTS}), links AS (
    SELECT from_account AS node, to_account AS neighbour FROM payments
    UNION
    SELECT to_account, from_account FROM payments
), {_COMPONENTS}, turnover AS (
    SELECT lowest, {total("amount")} AS network_amount
    FROM payments JOIN components ON node = to_account GROUP BY 1
)
SELECT node AS account_id, lowest AS network_id,
    count(*) OVER (PARTITION BY lowest) AS network_size, network_amount
FROM components JOIN turnover USING (lowest)
"""

TRACE_FRAUD_FUNDS = f"""
WITH RECURSIVE paid AS (
    SELECT related_account_id AS account_id, txn_timestamp AS since FROM ({_FRAUDS})
    WHERE transaction_type = 'transfer' AND status = 'success' AND related_account_id IS NOT NULL
), reached(account_id, since) AS (
    SELECT * FROM paid
    UNION
    SELECT to_account, transfer_timestamp FROM reached JOIN transfers
    ON from_account = account_id AND transfer_timestamp >= since AND status = 'success'
)
SELECT account_id, min(since) AS first_reached,
    account_id IN (SELECT account_id FROM paid) AS is_direct
FROM reached GROUP BY account_id
"""

_RANK_ITERATIONS = ", ".join(f"""
    ranks_{step + 1} AS MATERIALIZED (
        SELECT account_id, 0.15 * start + 0.85 * (coalesce(received, 0) + start * (
            SELECT coalesce(sum(risk_rank), 0) FROM ranks_{step}
            WHERE account_id NOT IN (SELECT from_account FROM shares))) AS risk_rank
        FROM starts LEFT JOIN (
            SELECT to_account AS account_id, sum(risk_rank * share) AS received
            FROM shares JOIN ranks_{step} r ON r.account_id = from_account GROUP BY to_account
        ) USING (account_id)
    )""" for step in range(20))

TRANSFER_RISK_RANK = f"""
WITH shares AS MATERIALIZED (
    SELECT from_account, to_account, amount / sum(amount) OVER (PARTITION BY from_account) AS share
    FROM ({_PAYMENTS}) WHERE amount > 0
), members AS (
    SELECT account_id, account_id IN (SELECT account_id FROM ({_FRAUDS})) AS has_fraud
    FROM (SELECT from_account AS account_id FROM shares UNION SELECT to_account FROM shares)
), starts AS MATERIALIZED (
    SELECT account_id, is_start / sum(is_start) OVER () AS start FROM (
        SELECT *, CAST(has_fraud OR NOT bool_or(has_fraud) OVER () AS DOUBLE) AS is_start
        FROM members)
), ranks_0 AS (SELECT account_id, start AS risk_rank FROM starts), {_RANK_ITERATIONS}
SELECT * FROM ranks_20
"""

TRANSFER_ROUND_TRIPS = f"""
WITH legs AS (
    SELECT CAST(transfer_timestamp AS DATE) AS day, from_account, to_account,
        {total("amount")} AS moved
    FROM ({_PAYMENTS}) GROUP BY ALL
)
SELECT a.day AS transfer_date,
    a.from_account AS account_a, b.from_account AS account_b, c.from_account AS account_c,
    least(a.moved, b.moved, c.moved) AS ring_amount
FROM legs a
JOIN legs b ON b.day = a.day AND b.from_account = a.to_account
JOIN legs c ON c.day = a.day AND c.from_account = b.to_account AND c.to_account = a.from_account
WHERE a.from_account < least(b.from_account, c.from_account)
"""
