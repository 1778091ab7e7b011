-- Each return with the best of all its candidates.
SELECT r.payment_id, r.account_id, r.payment_date, r.payment_amount_cad,
    s.payment_id AS recovery_payment_id,
    s.payment_amount_cad AS recovery_amount_cad,
    (s.payment_date - r.payment_date)::INT AS days_to_recover
FROM latest_payments r
LEFT JOIN latest_payments s ON s.account_id = r.account_id AND s.payment_status = 'settled'
    AND s.payment_date BETWEEN r.payment_date AND r.payment_date + 30
    AND s.payment_amount_cad >= r.payment_amount_cad
WHERE r.payment_status = 'returned' AND r.payment_amount_cad > 0
    AND r.account_id IS NOT NULL AND r.payment_date IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY r.payment_id ORDER BY s.payment_date, s.payment_id)
