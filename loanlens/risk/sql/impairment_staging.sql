-- Reporting rows by month, product and impairment stage.
SELECT snapshot_month_key, product_type,
    CASE
        WHEN days_past_due > 90 THEN 3
        WHEN days_past_due > 30 OR dpd_bucket = 'unknown' OR is_high_nsf_risk THEN 2
        ELSE 1
    END AS stage,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(statement_balance_cad), 0) AS balance_cad,
    coalesce(sum(estimated_loss_exposure_cad), 0) AS loss_exposure_cad,
    coalesce(balance_cad / nullif(sum(balance_cad) OVER book, 0), 0) AS balance_share,
    coalesce(loss_exposure_cad / nullif(balance_cad, 0), 0) AS coverage_rate
FROM credit_reporting_monthly
GROUP BY snapshot_month_key, product_type, stage
WINDOW book AS (PARTITION BY snapshot_month_key, product_type)
