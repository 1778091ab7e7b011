-- Account months whose statement and settled payments disagree.
WITH settled AS (
    SELECT account_id, date_trunc('month', payment_date)::DATE AS statement_month,
        count(*) AS n, sum(payment_amount_cad) AS amount
    FROM latest_payments
    WHERE payment_status = 'settled' AND account_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, statement_month, amount_paid_cad AS stated_paid_cad,
    coalesce(n, 0) AS settled_count,
    coalesce(amount, 0) AS settled_cad,
    settled_cad - coalesce(amount_paid_cad, 0) AS difference_cad,
    CASE
        WHEN balance_id IS NULL THEN 'no_statement'
        WHEN amount_paid_cad IS NULL THEN 'unknown_amount'
        WHEN difference_cad <> 0 THEN if(n IS NULL, 'no_payments', 'amount_differs')
    END AS break_type
FROM latest_statements FULL JOIN settled USING (account_id, statement_month)
WHERE break_type IS NOT NULL
