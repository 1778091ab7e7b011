-- The reporting table with its third edge at 95 days, beside the summary under default edges.
SELECT 'credit_reporting_monthly' AS table_name,
    if(days_past_due BETWEEN 91 AND 95, 'dpd_61_90', r.dpd_bucket) AS dpd_bucket,
    count(*) AS row_count, sum(statement_balance_cad) AS total_balance_cad
FROM credit_reporting_monthly r
GROUP BY ALL
UNION ALL
SELECT 'portfolio_risk_summary', dpd_bucket, count(*), sum(total_balance_cad)
FROM portfolio_risk_summary
GROUP BY ALL
