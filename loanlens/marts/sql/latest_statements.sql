-- The last received statement of each account and calendar month.
SELECT account_id, date_trunc('month', snapshot_month)::DATE AS statement_month, balance_id,
    statement_balance_cad, credit_limit_cad, utilization_rate, minimum_payment_cad,
    amount_paid_cad, days_past_due, dpd_bucket
FROM stg_monthly_balances
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, snapshot_month_key
    ORDER BY received_at DESC, balance_id DESC, snapshot_month DESC, statement_balance_cad DESC,
        credit_limit_cad DESC, utilization_rate DESC, minimum_payment_cad DESC,
        amount_paid_cad DESC, days_past_due DESC
)
