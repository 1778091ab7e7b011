-- Returned rows cut into bursts wherever more than 240 hours pass.
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER w + INTERVAL 240 HOUR AS after_pause
    FROM stg_payments
    WHERE is_returned AND account_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY received_at)
        AS burst
    FROM marked
)
SELECT account_id, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(DISTINCT payment_id) AS return_count,
    count(DISTINCT payment_id) FILTER (payment_method = 'eft') AS nsf_count
FROM numbered
GROUP BY account_id, burst
HAVING return_count >= 2
