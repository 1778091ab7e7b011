-- Each staged row's outcome, and the two tables built from the rows that are kept.
WITH borrowers AS (
    SELECT *, CASE
        WHEN 1 < row_number() OVER (
            PARTITION BY borrower_id
            ORDER BY received_at DESC, province_code DESC, onboarded_at DESC,
                credit_score_band DESC, is_active DESC
        ) THEN 'superseded'
        WHEN province_code IS NULL OR is_active IS NULL THEN 'not_null'
        WHEN province_code NOT IN (
            'AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT'
        ) OR credit_score_band NOT IN ('poor', 'fair', 'good', 'very_good', 'excellent')
            THEN 'accepted_values'
        ELSE 'kept'
    END AS outcome
    FROM stg_borrowers
),
accounts AS (
    SELECT *, CASE
        WHEN 1 < row_number() OVER (
            PARTITION BY account_id
            ORDER BY received_at DESC, borrower_id DESC, product_type DESC, opened_at DESC,
                closed_at_raw DESC, credit_limit_cad DESC, account_status DESC, cycle_due_day DESC
        ) THEN 'superseded'
        WHEN credit_limit_cad IS NULL THEN 'not_null'
        WHEN borrower_id NOT IN (SELECT borrower_id FROM borrowers WHERE outcome = 'kept')
            THEN 'relationships'
        ELSE 'kept'
    END AS outcome
    FROM stg_accounts
),
ranked_statements AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY account_id, snapshot_month_key
        ORDER BY received_at DESC, balance_id DESC, snapshot_month DESC, statement_balance_cad DESC,
            credit_limit_cad DESC, utilization_rate DESC, minimum_payment_cad DESC,
            amount_paid_cad DESC, days_past_due DESC
    ) AS wins
    FROM stg_monthly_balances
),
statements AS (
    SELECT * EXCLUDE (wins), CASE
        WHEN NOT wins THEN 'superseded'
        WHEN count(*) OVER (PARTITION BY balance_id, wins) > 1 THEN 'unique'
        WHEN account_id NOT IN (SELECT account_id FROM accounts WHERE outcome = 'kept')
            THEN 'relationships'
        ELSE 'kept'
    END AS outcome
    FROM ranked_statements
),
payments AS (
    SELECT *, CASE
        WHEN 1 < row_number() OVER (
            PARTITION BY payment_id
            ORDER BY received_at DESC, payment_status DESC, account_id DESC, payment_date DESC,
                payment_amount_cad DESC, payment_method DESC
        ) THEN 'superseded'
        WHEN payment_status NOT IN ('settled', 'returned', 'pending') THEN 'accepted_values'
        ELSE 'kept'
    END AS outcome
    FROM stg_payments
),
built AS (
    WITH stg_borrowers AS (SELECT * EXCLUDE (outcome) FROM borrowers WHERE outcome = 'kept'),
    stg_accounts AS (SELECT * EXCLUDE (outcome) FROM accounts WHERE outcome = 'kept'),
    stg_monthly_balances AS (SELECT * EXCLUDE (outcome) FROM statements WHERE outcome = 'kept'),
    stg_payments AS (SELECT * EXCLUDE (outcome) FROM payments WHERE outcome = 'kept'),
    account_month_payments AS ($account_month_payments),
    account_monthly_risk_features AS ($account_monthly_risk_features),
    credit_reporting_monthly AS ($credit_reporting_monthly)
    SELECT 'credit_reporting_monthly', 'built', statement_balance_cad FROM credit_reporting_monthly
    UNION ALL
    SELECT 'portfolio_risk_summary', 'built', total_balance_cad FROM ($portfolio_risk_summary)
),
screened(table_name, outcome, amount) AS (
    SELECT * FROM built
    UNION ALL SELECT 'stg_borrowers', outcome, NULL FROM borrowers
    UNION ALL SELECT 'stg_accounts', outcome, credit_limit_cad FROM accounts
    UNION ALL SELECT 'stg_monthly_balances', outcome, statement_balance_cad FROM statements
    UNION ALL SELECT 'stg_payments', outcome, payment_amount_cad FROM payments
)
SELECT table_name, outcome, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS control_total_cad
FROM screened
GROUP BY ALL
