-- Settled payments in the twelve months after first charge-offs up to the end of 2024.
WITH firsts AS (
    SELECT * FROM latest_statements
    WHERE dpd_bucket = 'charge_off'
    QUALIFY statement_month = min(statement_month) OVER (PARTITION BY account_id)
),
followed AS (
    SELECT *, (
        SELECT sum(payment_amount_cad) FROM latest_payments p
        WHERE p.account_id = firsts.account_id AND payment_status = 'settled'
            AND date_diff('month', statement_month, payment_date) BETWEEN 1 AND 12
    ) AS recovered
    FROM firsts
    WHERE year(statement_month) <= 2024
)
SELECT date_trunc('quarter', statement_month)::DATE AS charge_off_quarter, product_type,
    count(*) AS account_count,
    coalesce(sum(statement_balance_cad), 0) AS charged_off_balance_cad,
    coalesce(sum(recovered), 0) AS recovered_cad,
    coalesce(recovered_cad / nullif(charged_off_balance_cad, 0), 0) AS recovery_rate,
    recovered_cad < 0.15 * charged_off_balance_cad AS below_assumption
FROM followed LEFT JOIN account_master USING (account_id)
GROUP BY charge_off_quarter, product_type
