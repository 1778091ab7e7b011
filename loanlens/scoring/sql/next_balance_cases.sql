-- The complete pairs of consecutive statements on which the balance model is fitted.
WITH pairs AS (
    SELECT product_type, 1 AS constant, s.statement_balance_cad, s.amount_paid_cad,
        s.credit_limit_cad, later.statement_balance_cad AS next_balance
    FROM latest_statements s
    JOIN account_master USING (account_id)
    JOIN latest_statements later ON later.account_id = s.account_id
        AND later.statement_month = s.statement_month + INTERVAL 1 MONTH
)
SELECT * FROM pairs WHERE COLUMNS(*) IS NOT NULL
