-- The payments that the return model scores, with their outcomes.
SELECT payment_id, payment_status = 'returned' AS returned
FROM latest_payments
WHERE payment_status IN ('settled', 'returned') AND payment_date >= DATE '2025-07-01'
