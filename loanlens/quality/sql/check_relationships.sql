-- Rows whose parent does not exist.
SELECT 'stg_accounts' AS table_name, 'borrower_id' AS column_name,
    account_id AS row_id, borrower_id AS failing_value
FROM stg_accounts ANTI JOIN stg_borrowers USING (borrower_id)
UNION ALL
SELECT 'stg_monthly_balances', 'account_id', balance_id, account_id
FROM stg_monthly_balances ANTI JOIN stg_accounts USING (account_id)
