-- The three traits by which accounts with six or more complete statements are segmented.
SELECT account_id,
    avg(least(greatest(utilization_rate, 0), 1)) AS mean_utilization,
    avg((amount_paid_cad >= statement_balance_cad)::INT) AS paid_full_share,
    avg((days_past_due > 0)::INT) AS delinquent_share
FROM latest_statements
WHERE COLUMNS('utilization_rate|statement_balance_cad|amount_paid_cad|days_past_due') IS NOT NULL
GROUP BY account_id
HAVING count(*) >= 6
