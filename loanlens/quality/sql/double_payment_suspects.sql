-- Settled payments that differ only in their id.
SELECT account_id, payment_date, payment_method, payment_amount_cad,
    count(*) AS payment_count,
    min(payment_id) AS first_payment_id,
    max(payment_id) AS last_payment_id,
    sum(payment_amount_cad) - min(payment_amount_cad) AS excess_cad
FROM latest_payments
WHERE payment_status = 'settled' AND payment_amount_cad > 0
    AND COLUMNS('account_id|payment_date|payment_method') IS NOT NULL
GROUP BY ALL
HAVING payment_count > 1
