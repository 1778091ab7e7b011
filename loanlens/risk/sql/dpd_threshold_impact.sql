-- Buckets under the default edges and under 15, 45, 95 and 150 days.
SELECT snapshot_month_key, dpd_bucket AS default_bucket,
    CASE
        WHEN days_past_due > 150 THEN 'charge_off'
        WHEN days_past_due > 95 THEN 'dpd_91_180'
        WHEN days_past_due > 45 THEN 'dpd_61_90'
        WHEN days_past_due > 15 THEN 'dpd_31_60'
        ELSE dpd_bucket
    END AS trial_bucket,
    count(*) AS statement_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(statement_balance_cad), 0) AS total_balance_cad
FROM stg_monthly_balances
GROUP BY ALL
