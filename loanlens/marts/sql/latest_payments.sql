-- The last received row of each payment.
SELECT payment_id, account_id, payment_date, payment_amount_cad, payment_method, payment_status,
    is_nsf_return IS TRUE AS is_nsf,
    count(*) OVER (PARTITION BY payment_id) AS delivery_count
FROM stg_payments
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_id
    ORDER BY received_at DESC, payment_status DESC, account_id DESC, payment_date DESC,
        payment_amount_cad DESC, payment_method DESC
)
