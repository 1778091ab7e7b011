-- Each first pending row with the first outcome in the following 168 hours.
WITH p AS (
    SELECT payment_id, min(received_at) AS pending_at, pending_at + INTERVAL 168 HOUR AS deadline
    FROM stg_payments
    WHERE is_pending
    GROUP BY payment_id
)
SELECT p.payment_id, pending_at,
    coalesce(
        payment_status,
        if((SELECT max(received_at) FROM stg_payments) > deadline, 'overdue', 'waiting')
    ) AS resolution,
    (epoch_us(received_at) - epoch_us(pending_at)) // 1000000 AS seconds_to_resolve
FROM p
LEFT JOIN stg_payments o ON o.payment_id = p.payment_id AND (is_settled OR is_returned)
    AND received_at BETWEEN pending_at AND deadline
QUALIFY 1 = row_number() OVER (PARTITION BY p.payment_id ORDER BY received_at, is_settled)
