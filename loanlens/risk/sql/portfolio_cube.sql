-- The reporting table cubed by product, province and risk label within each month.
SELECT snapshot_month_key,
    grouping(product_type, province_code, credit_score_risk_label)::INT AS rollup_level,
    product_type, province_code, credit_score_risk_label,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT borrower_id) AS borrower_count,
    count(DISTINCT account_id) FILTER (days_past_due > 30) AS delinquent_accounts,
    coalesce(sum(statement_balance_cad), 0) AS total_balance_cad,
    coalesce(sum(estimated_loss_exposure_cad), 0) AS total_loss_exposure_cad
FROM credit_reporting_monthly
GROUP BY snapshot_month_key, CUBE (product_type, province_code, credit_score_risk_label)
