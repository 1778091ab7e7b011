-- Payments from three days before the newest one that had arrived by the end of September.
WITH stored AS (
    SELECT max(payment_date) - 3 AS cut_off FROM stg_payments WHERE received_at < DATE '2025-10-01'
)
SELECT payment_id, account_id, payment_date, payment_amount_cad, payment_method, payment_status,
    received_at
FROM stg_payments
WHERE (SELECT cut_off FROM stored) IS NULL OR payment_date >= (SELECT cut_off FROM stored)
