-- The twenty largest delinquent balances of each month and province.
SELECT statement_month, province_code,
    (row_number() OVER (
        region ORDER BY statement_balance_cad DESC, days_past_due DESC, account_id
    ))::INT AS place,
    account_id, borrower_id, statement_balance_cad, days_past_due,
    statement_balance_cad / sum(statement_balance_cad) OVER region AS share_of_delinquent
FROM latest_statements JOIN account_master USING (account_id)
WHERE days_past_due > 30 AND statement_balance_cad > 0
WINDOW region AS (PARTITION BY statement_month, province_code)
QUALIFY place <= 20
