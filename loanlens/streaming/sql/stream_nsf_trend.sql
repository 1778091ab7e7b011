-- The NSF trend over the latest state of each payment.
SELECT left(payment_date::TEXT, 7) AS month,
    count(*) AS total_payments,
    count(*) FILTER (is_nsf) AS nsf_count,
    0.001 * ((200000 * nsf_count + total_payments) // (2 * total_payments)) AS nsf_rate_pct
FROM latest_payments
WHERE year(payment_date) >= 2023
GROUP BY month
