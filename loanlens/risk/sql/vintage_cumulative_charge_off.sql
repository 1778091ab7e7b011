-- Each account at each age that its whole cohort has reached, lost or not.
WITH losses AS (
    SELECT account_id, age, round(0.85 * statement_balance_cad, 2) AS loss
    FROM aged_statements
    WHERE dpd_bucket = 'charge_off'
    QUALIFY age = min(age) OVER (PARTITION BY account_id)
),
lives AS (
    SELECT date_trunc('quarter', opened_at)::DATE AS vintage_quarter,
        unnest(range(25))::INT AS mob, age, loss
    FROM account_master LEFT JOIN losses USING (account_id)
)
SELECT vintage_quarter, mob, count(*) AS cohort_accounts,
    count(*) FILTER (age <= mob) AS charged_off_accounts,
    coalesce(sum(loss) FILTER (age <= mob), 0) AS cumulative_loss_cad,
    charged_off_accounts / cohort_accounts AS cumulative_rate
FROM lives
WHERE vintage_quarter + to_months(2 + mob) <= DATE '2025-12-01'
GROUP BY vintage_quarter, mob
