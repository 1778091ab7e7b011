-- All reporting rows that each run would compute from what it sees: the four month ends without
-- corrections, and a run at the end of the year that sees everything, corrections included.
WITH runs(run_as_of, is_corrected) AS (
    VALUES (DATE '2025-09-30', false), (DATE '2025-10-31', false), (DATE '2025-11-30', false),
        (DATE '2025-12-31', false), (DATE '2025-12-31', true)
)
SELECT computed.*, runs.*
FROM runs, LATERAL (
    WITH stg_monthly_balances AS (
        SELECT * FROM stg_monthly_balances WHERE NOT is_corrected AND received_at::DATE <= run_as_of
        UNION ALL
        SELECT * EXCLUDE (change_type) FROM apply_balance_corrections WHERE is_corrected
    ),
    stg_payments AS (
        SELECT * FROM stg_payments WHERE is_corrected OR received_at::DATE <= run_as_of
    ),
    stg_accounts AS (
        SELECT * REPLACE (
            date_diff('month', opened_at, coalesce(closed_at, run_as_of))::INT AS account_age_months
        )
        FROM stg_accounts
    ),
    stg_borrowers AS (
        SELECT * REPLACE ((run_as_of - onboarded_at < 90) IS TRUE AS is_thin_file)
        FROM stg_borrowers
    ),
    account_month_payments AS ($account_month_payments),
    account_monthly_risk_features AS ($account_monthly_risk_features)
    $credit_reporting_monthly
) computed
