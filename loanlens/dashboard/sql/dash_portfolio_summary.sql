-- Statements since 2024, once per row of their account, by month, product and bucket.
SELECT left(snapshot_month::TEXT, 7) AS month, product_type, dpd_bucket,
    count(DISTINCT account_id) AS account_count,
    sum(statement_balance_cad) AS total_balance_cad,
    round((100 * avg(utilization_rate))::DECIMAL(30, 10), 1) AS avg_utilization_pct,
    count(*) FILTER (made_no_payment) AS no_payment_count,
    count(*) FILTER (paid_in_full) AS paid_full_count,
    if(dpd_bucket = 'charge_off', round(0.85 * total_balance_cad, 2), 0) AS estimated_loss_cad
FROM stg_monthly_balances JOIN stg_accounts USING (account_id)
WHERE year(snapshot_month) >= 2024
GROUP BY month, product_type, dpd_bucket
