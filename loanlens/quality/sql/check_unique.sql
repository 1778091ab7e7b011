-- Key values that occur in more than one row.
WITH key_values(table_name, column_name, failing_value) AS (
    SELECT 'stg_borrowers', 'borrower_id', borrower_id FROM stg_borrowers
    UNION ALL SELECT 'stg_accounts', 'account_id', account_id FROM stg_accounts
    UNION ALL SELECT 'stg_monthly_balances', 'balance_id', balance_id FROM stg_monthly_balances
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM stg_payments
    UNION ALL
    SELECT 'credit_reporting_monthly', 'snapshot_id', snapshot_id FROM credit_reporting_monthly
    UNION ALL SELECT 'risk_bands', 'band_id', band_id::TEXT FROM risk_bands
    UNION ALL SELECT 'risk_bands', 'band_name', band_name FROM risk_bands
)
SELECT *, count(failing_value) AS row_count FROM key_values GROUP BY ALL HAVING row_count > 1
