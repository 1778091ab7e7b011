-- Each account's status against its newest statement up to December.
WITH newest AS (
    SELECT * FROM latest_statements
    WHERE statement_month <= DATE '2025-12-01'
    QUALIFY statement_month = max(statement_month) OVER (PARTITION BY account_id)
)
SELECT account_id, account_status, statement_month, statement_balance_cad, days_past_due,
    dpd_bucket,
    CASE
        WHEN days_past_due > 180 AND account_status IS DISTINCT FROM 'charged_off'
            THEN 'charge_off_not_booked'
        WHEN days_past_due > 30 AND account_status = 'current' THEN 'arrears_not_shown'
        WHEN days_past_due = 0 AND starts_with(account_status, 'delinquent') THEN 'cure_not_shown'
        WHEN days_past_due = 0 AND account_status = 'charged_off' THEN 'charged_off_but_current'
        WHEN statement_balance_cad > 0 AND account_status = 'closed' THEN 'closed_with_balance'
    END AS "conflict"
FROM account_master JOIN newest USING (account_id)
WHERE "conflict" IS NOT NULL
