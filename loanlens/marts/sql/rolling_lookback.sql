-- Payments of the last 90 days and later.
SELECT payment_id, account_id, payment_date, payment_amount_cad, payment_method, payment_status
FROM stg_payments
WHERE payment_date >= DATE '2025-12-31' - 90
