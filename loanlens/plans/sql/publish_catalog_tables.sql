-- The size and control total of each published table after September's load and December's merge.
WITH september_rows AS (SELECT * FROM reporting_by_run WHERE run_as_of = DATE '2025-09-30'),
september_summary AS (
    WITH credit_reporting_monthly AS (SELECT * FROM september_rows)
    SELECT * FROM ($portfolio_risk_summary)
),
published(schema_name, table_name, amount, in_september, in_december) AS (
    SELECT 'staging', 'stg_borrowers', NULL::DECIMAL(22, 2), true, true FROM stg_borrowers
    UNION ALL
    SELECT 'staging', 'stg_accounts', credit_limit_cad, true, true FROM stg_accounts
    UNION ALL
    SELECT 'staging', 'stg_monthly_balances', statement_balance_cad,
        received_at < '2025-10-01', false
    FROM stg_monthly_balances
    UNION ALL
    SELECT 'staging', 'stg_monthly_balances', statement_balance_cad, false, true
    FROM apply_balance_corrections
    UNION ALL
    SELECT 'staging', 'stg_payments', payment_amount_cad, received_at < '2025-10-01', true
    FROM stg_payments
    UNION ALL
    SELECT 'marts', 'credit_reporting_monthly', statement_balance_cad, true, false
    FROM september_rows
    UNION ALL
    SELECT 'marts', 'credit_reporting_monthly', statement_balance_cad, false, true
    FROM credit_reporting_incremental
    UNION ALL
    SELECT 'marts', 'portfolio_risk_summary', total_balance_cad, true, false FROM september_summary
    UNION ALL
    SELECT 'marts', 'portfolio_risk_summary', total_balance_cad, false, true
    FROM portfolio_summary_refresh
    UNION ALL
    SELECT 'seeds', 'risk_bands', NULL, true, true FROM risk_bands
    UNION ALL
    SELECT 'snapshots', 'borrower_profile_history', NULL, valid_from <= '2025-09-30',
        valid_from <= '2025-12-31'
    FROM borrower_profile_history
),
listed(schema_name, table_name) AS (
    VALUES ('staging', 'stg_borrowers'), ('staging', 'stg_accounts'),
        ('staging', 'stg_monthly_balances'), ('staging', 'stg_payments'),
        ('marts', 'credit_reporting_monthly'), ('marts', 'portfolio_risk_summary'),
        ('seeds', 'risk_bands'), ('snapshots', 'borrower_profile_history')
),
by_run AS (
    SELECT unnest([DATE '2025-09-30', DATE '2025-12-31']) AS run_as_of, schema_name, table_name,
        amount, unnest([in_september, in_december]) AS is_there
    FROM listed LEFT JOIN published USING (schema_name, table_name)
)
SELECT run_as_of, schema_name, table_name, count(*) FILTER (is_there) AS row_count,
    (sum(amount) FILTER (is_there))::DECIMAL(22, 2) AS control_total_cad
FROM by_run
GROUP BY ALL
