-- Statements after the last correction of each id has replaced all rows of that id.
WITH winners AS (
    SELECT * EXCLUDE (is_correction) FROM typed_statement_rows
    WHERE is_correction
    QUALIFY 1 = row_number() OVER (
        PARTITION BY balance_id
        ORDER BY received_at DESC, account_id DESC, snapshot_month DESC, statement_balance_cad DESC,
            credit_limit_cad DESC, utilization_rate DESC, minimum_payment_cad DESC,
            amount_paid_cad DESC, days_past_due DESC
    )
)
SELECT *, 'unchanged' AS change_type
FROM stg_monthly_balances
WHERE balance_id NOT IN (SELECT balance_id FROM winners)
UNION ALL
SELECT *, if(balance_id IN (SELECT balance_id FROM stg_monthly_balances), 'updated', 'inserted')
FROM winners
