-- Staged statements against the reporting table; what is left unexplained is due to repeats.
WITH fates AS (
    SELECT snapshot_month_key, coalesce(statement_balance_cad, 0) AS balance,
        account_id NOT IN (SELECT account_id FROM stg_accounts) AS no_account,
        account_id IN (
            SELECT account_id FROM stg_accounts
            EXCEPT SELECT account_id FROM credit_reporting_monthly
        ) AS no_borrower
    FROM stg_monthly_balances
),
staged AS (
    SELECT snapshot_month_key, count(*) AS staged_rows, sum(balance) AS staged_cad,
        count(*) FILTER (no_account) AS unknown_account_rows,
        sum(if(no_account, balance, 0)) AS unknown_account_cad,
        count(*) FILTER (no_borrower) AS unknown_borrower_rows,
        sum(if(no_borrower, balance, 0)) AS unknown_borrower_cad
    FROM fates
    GROUP BY ALL
),
reported AS (
    SELECT snapshot_month_key, count(*) AS n, sum(statement_balance_cad) AS total
    FROM credit_reporting_monthly
    GROUP BY ALL
)
SELECT staged.*,
    coalesce(n, 0) - staged_rows + unknown_account_rows + unknown_borrower_rows AS repeated_rows,
    coalesce(total, 0) - staged_cad + unknown_account_cad + unknown_borrower_cad AS repeated_cad,
    coalesce(n, 0) AS reported_rows,
    coalesce(total, 0) AS reported_cad
FROM staged LEFT JOIN reported USING (snapshot_month_key)
