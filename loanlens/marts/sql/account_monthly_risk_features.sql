-- Each statement against its predecessor, once per row of its account.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY snapshot_month, balance_id, statement_balance_cad NULLS FIRST,
            credit_limit_cad NULLS FIRST, utilization_rate NULLS FIRST,
            minimum_payment_cad NULLS FIRST, amount_paid_cad NULLS FIRST, days_past_due NULLS FIRST
    ) AS n
    FROM stg_monthly_balances
)
SELECT s.balance_id, s.account_id, borrower_id, s.snapshot_month, s.snapshot_month_key,
    product_type, opened_at, account_age_months, account_status, s.statement_balance_cad,
    s.credit_limit_cad, s.utilization_rate, s.minimum_payment_cad, s.days_past_due, s.dpd_bucket,
    older.dpd_bucket AS prev_dpd_bucket,
    older.days_past_due AS prev_days_past_due,
    if(s.n = 1, 'new_account',
        CASE sign(s.days_past_due::BIGINT - coalesce(older.days_past_due, 0))
            WHEN 1 THEN 'roll_worse' WHEN -1 THEN 'roll_better' ELSE 'stable'
        END) AS roll_direction,
    s.paid_at_least_minimum, s.paid_in_full, s.made_no_payment,
    coalesce(settled_amount, 0) AS monthly_settled_amount,
    coalesce(return_count, 0) AS monthly_return_count,
    coalesce(p.nsf_trailing_3m, 0) AS nsf_trailing_3m,
    s.utilization_rate - coalesce(older.utilization_rate, s.utilization_rate)
        AS utilization_delta_mom
FROM numbered s
JOIN stg_accounts a ON a.account_id = s.account_id
LEFT JOIN numbered older ON older.account_id = s.account_id AND older.n = s.n - 1
LEFT JOIN account_month_payments p
    ON p.account_id = s.account_id AND last_day(p.payment_month) = last_day(s.snapshot_month)
