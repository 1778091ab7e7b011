-- Arrears worked out one statement at a time.
WITH RECURSIVE s AS MATERIALIZED (
    SELECT account_id, statement_month,
        row_number() OVER (PARTITION BY account_id ORDER BY statement_month) AS n,
        greatest(statement_balance_cad, 0) AS balance,
        greatest(minimum_payment_cad, 0) AS minimum,
        greatest(amount_paid_cad, 0) AS paid
    FROM latest_statements
),
ledger(account_id, n, opening, due, closing, streak) AS (
    SELECT DISTINCT account_id, 0::BIGINT,
        0::DECIMAL(12, 2), 0::DECIMAL(12, 2), 0::DECIMAL(12, 2), 0
    FROM s
    UNION ALL
    SELECT s.account_id, s.n, l.closing, least(l.closing + minimum, balance) AS now_due,
        greatest(now_due - paid, 0), if(now_due > paid, l.streak + 1, 0)
    FROM ledger l JOIN s ON s.account_id = l.account_id AND s.n = l.n + 1
)
SELECT account_id, statement_month, opening AS opening_arrears_cad, due AS amount_due_cad,
    closing AS closing_arrears_cad, streak AS statements_in_arrears
FROM ledger JOIN s USING (account_id, n)
