-- Distinct accounts per month and bucket since 2023.
SELECT left(snapshot_month::TEXT, 7) AS month,
    count(DISTINCT account_id) FILTER (days_past_due = 0) AS current_count,
    count(DISTINCT account_id) FILTER (days_past_due BETWEEN 1 AND 30) AS dpd_30_count,
    count(DISTINCT account_id) FILTER (days_past_due BETWEEN 31 AND 60) AS dpd_60_count,
    count(DISTINCT account_id) FILTER (days_past_due BETWEEN 61 AND 90) AS dpd_90_count,
    count(DISTINCT account_id) FILTER (days_past_due > 90) AS serious_delinq_count,
    count(DISTINCT account_id) AS total_accounts,
    0.01 * (
        (20000 * count(DISTINCT account_id) FILTER (days_past_due IS DISTINCT FROM 0)
            + total_accounts)
        // (2 * total_accounts)
    ) AS delinquency_rate_pct
FROM stg_monthly_balances
WHERE year(snapshot_month) >= 2023
GROUP BY month
