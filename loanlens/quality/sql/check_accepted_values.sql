-- Codes outside their lists.
WITH strays(table_name, column_name, failing_value) AS (
    SELECT 'stg_borrowers', 'province_code', province_code FROM stg_borrowers
    WHERE province_code NOT IN
        ('AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT')
    UNION ALL
    SELECT 'stg_borrowers', 'credit_score_band', credit_score_band FROM stg_borrowers
    WHERE credit_score_band NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')
    UNION ALL
    SELECT 'stg_accounts', 'delinquency_bucket', delinquency_bucket::TEXT FROM stg_accounts
    WHERE delinquency_bucket NOT IN (-99, -1, 0, 1, 2, 3, 4)
    UNION ALL
    SELECT 'stg_payments', 'payment_status', payment_status FROM stg_payments
    WHERE payment_status NOT IN ('settled', 'returned', 'pending')
    UNION ALL
    SELECT 'risk_bands', 'band_name', band_name FROM risk_bands
    WHERE band_name NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')
    UNION ALL
    SELECT 'risk_bands', 'risk_label', risk_label FROM risk_bands
    WHERE risk_label NOT IN ('high', 'medium_high', 'medium', 'low_medium', 'low')
)
SELECT *, count(*) AS row_count FROM strays GROUP BY ALL
