-- Typed payments with status flags.
WITH p AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(payment_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            AS payment_date,
        TRY_CAST(regexp_extract(payment_amount_cad, '^ *([+-]?\d+(\.\d+)?) *$', 1)
            AS DECIMAL(12, 2)) AS payment_amount_cad,
        lower(payment_method) AS payment_method,
        lower(payment_status) AS payment_status
    )
    FROM raw_payments
)
SELECT * EXCLUDE (received_at),
    payment_status = 'settled' AS is_settled,
    payment_status = 'returned' AS is_returned,
    payment_status = 'pending' AS is_pending,
    is_returned AND payment_method = 'eft' AS is_nsf_return,
    date_trunc('month', payment_date)::DATE AS payment_month,
    received_at
FROM p
WHERE payment_id IS NOT NULL
