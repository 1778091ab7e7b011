-- The last received row of each account, with the last received row of its borrower.
WITH a AS (
    SELECT * FROM stg_accounts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id
        ORDER BY received_at DESC, borrower_id DESC, product_type DESC, opened_at DESC,
            closed_at_raw DESC, credit_limit_cad DESC, account_status DESC, cycle_due_day DESC
    )
),
b AS (
    SELECT * FROM stg_borrowers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY borrower_id
        ORDER BY received_at DESC, province_code DESC, onboarded_at DESC, credit_score_band DESC
    )
)
SELECT account_id, a.borrower_id, product_type, opened_at, closed_at, credit_limit_cad,
    account_status, province_code, onboarded_at, credit_score_band,
    b.borrower_id IS NOT NULL AS borrower_known
FROM a LEFT JOIN b ON a.borrower_id = b.borrower_id
