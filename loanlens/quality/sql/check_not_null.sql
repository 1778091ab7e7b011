-- Rows and nulls of each required column.
WITH counted(table_name, row_count, names, filled) AS (
    SELECT 'stg_borrowers', count(*), ['borrower_id', 'province_code', 'is_active'],
        [count(borrower_id), count(province_code), count(is_active)]
    FROM stg_borrowers
    UNION ALL
    SELECT 'stg_accounts', count(*), ['account_id', 'borrower_id', 'credit_limit_cad'],
        [count(account_id), count(borrower_id), count(credit_limit_cad)]
    FROM stg_accounts
    UNION ALL
    SELECT 'stg_monthly_balances', count(*), ['balance_id', 'account_id'],
        [count(balance_id), count(account_id)]
    FROM stg_monthly_balances
    UNION ALL
    SELECT 'stg_payments', count(*), ['payment_id'], [count(payment_id)] FROM stg_payments
    UNION ALL
    SELECT 'credit_reporting_monthly', count(*), ['snapshot_id', 'snapshot_month', 'account_id'],
        [count(snapshot_id), count(snapshot_month), count(account_id)]
    FROM credit_reporting_monthly
    UNION ALL
    SELECT 'portfolio_risk_summary', count(*), ['snapshot_month', 'product_type'],
        [count(snapshot_month), count(product_type)]
    FROM portfolio_risk_summary
    UNION ALL
    SELECT 'risk_bands', count(*), ['band_id'], [count(band_id)] FROM risk_bands
)
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS null_count
FROM counted
