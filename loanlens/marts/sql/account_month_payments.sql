-- Payment totals per account and month; the trailing count spans three rows.
SELECT account_id, payment_month,
    coalesce(sum(payment_amount_cad) FILTER (is_settled), 0) AS settled_amount,
    count(*) FILTER (is_returned) AS return_count,
    count(*) FILTER (is_nsf_return) AS nsf_count,
    count(*) AS total_payment_attempts,
    nsf_count + lag(nsf_count, 1, 0) OVER w + lag(nsf_count, 2, 0) OVER w AS nsf_trailing_3m
FROM stg_payments
GROUP BY account_id, payment_month
WINDOW w AS (PARTITION BY account_id ORDER BY payment_month NULLS LAST)
