-- Size, control total and failed checks of each built table.
WITH built(table_name, layer, row_count, control_total_cad) AS (
    SELECT 'stg_accounts', 'staging', count(*), sum(credit_limit_cad) FROM stg_accounts
    UNION ALL
    SELECT 'stg_borrowers', 'staging', count(*), NULL FROM stg_borrowers
    UNION ALL
    SELECT 'stg_monthly_balances', 'staging', count(*), sum(statement_balance_cad)
    FROM stg_monthly_balances
    UNION ALL
    SELECT 'stg_payments', 'staging', count(*), sum(payment_amount_cad) FROM stg_payments
    UNION ALL
    SELECT 'credit_reporting_monthly', 'marts', count(*), sum(statement_balance_cad)
    FROM credit_reporting_monthly
    UNION ALL
    SELECT 'portfolio_risk_summary', 'marts', count(*), sum(total_balance_cad)
    FROM portfolio_risk_summary
    UNION ALL
    SELECT 'borrower_profile_history', 'snapshots', count(*), NULL FROM borrower_profile_history
)
SELECT built.*, count(*) FILTER (NOT passed) AS failed_checks
FROM built LEFT JOIN run_checks USING (table_name)
GROUP BY ALL
