-- Staged numbers against their plausible ranges.
WITH ranges(table_name, column_name, lowest, highest) AS (
    VALUES
        ('stg_accounts', 'cycle_due_day', 1, 28),
        ('stg_accounts', 'credit_limit_cad', 0.01, NULL),
        ('stg_monthly_balances', 'utilization_rate', 0, 1),
        ('stg_monthly_balances', 'statement_balance_cad', 0, NULL),
        ('stg_monthly_balances', 'amount_paid_cad', 0, NULL),
        ('stg_monthly_balances', 'days_past_due', 0, NULL),
        ('stg_payments', 'payment_amount_cad', 0.01, NULL)
),
numbers(column_name, x) AS (
    SELECT 'cycle_due_day', cycle_due_day::DECIMAL(14, 4) FROM stg_accounts
    UNION ALL SELECT 'credit_limit_cad', credit_limit_cad FROM stg_accounts
    UNION ALL SELECT 'utilization_rate', utilization_rate FROM stg_monthly_balances
    UNION ALL SELECT 'statement_balance_cad', statement_balance_cad FROM stg_monthly_balances
    UNION ALL SELECT 'amount_paid_cad', amount_paid_cad FROM stg_monthly_balances
    UNION ALL SELECT 'days_past_due', days_past_due FROM stg_monthly_balances
    UNION ALL SELECT 'payment_amount_cad', payment_amount_cad FROM stg_payments
)
SELECT table_name, column_name, count(x) AS checked_count,
    count(*) FILTER (x < lowest) AS below_count,
    count(*) FILTER (x > highest) AS above_count,
    min(x) AS min_value, max(x) AS max_value,
    below_count + above_count = 0 AS passed
FROM ranges LEFT JOIN numbers USING (column_name)
GROUP BY table_name, column_name
