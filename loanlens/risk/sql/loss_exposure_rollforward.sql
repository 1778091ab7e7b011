-- Each account's exposure in each month beside its exposure a month earlier.
WITH present AS (
    SELECT account_id, statement_month, dpd_bucket,
        if(dpd_bucket = 'charge_off', coalesce(round(0.85 * statement_balance_cad, 2), 0), NULL)
            AS this_month
    FROM latest_statements
),
past AS (
    SELECT account_id, (statement_month + INTERVAL 1 MONTH)::DATE AS statement_month,
        this_month AS last_month
    FROM present
),
pairs AS (SELECT * FROM present FULL JOIN past USING (account_id, statement_month)),
calendar AS (
    SELECT unnest(generate_series(min(statement_month), max(statement_month),
        INTERVAL 1 MONTH))::DATE AS statement_month
    FROM latest_statements
)
SELECT statement_month,
    coalesce(sum(last_month), 0) AS opening_cad,
    coalesce(sum(this_month) FILTER (last_month IS NULL), 0) AS entered_cad,
    coalesce(sum(this_month - last_month), 0) AS remeasured_cad,
    coalesce(sum(last_month) FILTER (dpd_bucket <> 'charge_off'), 0) AS cured_cad,
    coalesce(sum(last_month) FILTER (dpd_bucket IS NULL), 0) AS removed_cad,
    coalesce(sum(this_month), 0) AS closing_cad
FROM calendar LEFT JOIN pairs USING (statement_month)
GROUP BY statement_month
