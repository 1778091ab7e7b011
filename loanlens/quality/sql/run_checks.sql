-- Each standard check with the number of its failures.
WITH listed(check_name, table_name, column_name) AS (
    VALUES
        ('unique', 'stg_borrowers', 'borrower_id'),
        ('unique', 'stg_accounts', 'account_id'),
        ('unique', 'stg_monthly_balances', 'balance_id'),
        ('unique', 'stg_payments', 'payment_id'),
        ('unique', 'credit_reporting_monthly', 'snapshot_id'),
        ('unique', 'risk_bands', 'band_id'),
        ('unique', 'risk_bands', 'band_name'),
        ('accepted_values', 'stg_borrowers', 'province_code'),
        ('accepted_values', 'stg_borrowers', 'credit_score_band'),
        ('accepted_values', 'stg_accounts', 'delinquency_bucket'),
        ('accepted_values', 'stg_payments', 'payment_status'),
        ('accepted_values', 'risk_bands', 'band_name'),
        ('accepted_values', 'risk_bands', 'risk_label'),
        ('relationships', 'stg_accounts', 'borrower_id'),
        ('relationships', 'stg_monthly_balances', 'account_id'),
        ('no_negative_shortfall', 'credit_reporting_monthly', 'payment_shortfall_cad'),
        ('chargeoff_exposure', 'credit_reporting_monthly', 'estimated_loss_exposure_cad')
),
found AS (
    SELECT 'unique' AS check_name, table_name, column_name FROM check_unique
    UNION ALL SELECT 'accepted_values', table_name, column_name FROM check_accepted_values
    UNION ALL SELECT 'relationships', table_name, column_name FROM check_relationships
    UNION ALL SELECT listed.* FROM check_reporting_assertions JOIN listed USING (check_name)
),
tallied AS (
    SELECT listed.*, count(found.check_name) AS failures
    FROM listed LEFT JOIN found USING (check_name, table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'not_null', table_name, column_name, null_count FROM check_not_null
)
SELECT *, failures = 0 AS passed FROM tallied
