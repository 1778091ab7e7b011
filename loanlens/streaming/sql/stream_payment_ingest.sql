-- Distinct staged payment rows with their first arrival.
SELECT payment_id, account_id, payment_date, payment_amount_cad, payment_method, payment_status,
    min(received_at) AS first_received_at
FROM stg_payments
GROUP BY ALL
