-- Headline figures over all account rows. Percentages of counts are rounded in whole numbers.
WITH means AS (
    SELECT account_id, avg(statement_balance_cad) AS balance, avg(utilization_rate) AS rate
    FROM stg_monthly_balances
    GROUP BY ALL
)
SELECT count(DISTINCT account_id) AS total_accounts,
    count(DISTINCT borrower_id) AS total_borrowers,
    round(fsum(balance)::DECIMAL(30, 7), 2)::DOUBLE AS total_portfolio_balance,
    round((100 * favg(rate))::DECIMAL(30, 10), 1) AS avg_utilization_pct,
    0.01 * ((20000 * count(*) FILTER (is_delinquent) + count(*)) // nullif(2 * count(*), 0))
        AS delinquency_rate_pct,
    0.01 * ((20000 * count(*) FILTER (is_charged_off) + count(*)) // nullif(2 * count(*), 0))
        AS charge_off_rate_pct,
    count(*) FILTER (account_status = 'current') AS current_accounts,
    count(*) FILTER (starts_with(account_status, 'delinquent')) AS delinquent_accounts,
    count(*) FILTER (is_charged_off) AS charged_off_accounts
FROM stg_accounts LEFT JOIN means USING (account_id)
