-- The last twelve months of both trends.
WITH points(trend, month, total, rate_pct) AS (
    SELECT 'delinquency', month, total_accounts, delinquency_rate_pct FROM dash_delinquency_trend
    UNION ALL
    SELECT 'nsf', month, total_payments, nsf_rate_pct FROM dash_nsf_trend
),
kept AS (
    SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY trend ORDER BY month DESC) <= 12
)
SELECT trend, month, (row_number() OVER (PARTITION BY trend ORDER BY month))::INT AS period_no,
    total, rate_pct
FROM kept
