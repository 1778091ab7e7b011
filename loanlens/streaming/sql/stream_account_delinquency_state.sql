-- Each account's newest statement and the unbroken run of late months that ends with it.
WITH s AS (
    SELECT *, row_number() OVER w AS n,
        count(*) FILTER (days_past_due > 0) OVER w
            = 1 + date_diff('month', statement_month, max(statement_month) OVER w) AS in_streak
    FROM latest_statements
    WINDOW w AS (PARTITION BY account_id ORDER BY statement_month DESC)
)
SELECT account_id, max(statement_month) AS statement_month,
    max(statement_balance_cad) FILTER (n = 1) AS statement_balance_cad,
    max(days_past_due) FILTER (n = 1) AS days_past_due,
    max(s.dpd_bucket) FILTER (n = 1) AS dpd_bucket,
    max(s.dpd_bucket) FILTER (n = 2) AS prev_dpd_bucket,
    count(*)::INT AS months_reported,
    (count(*) FILTER (in_streak))::INT AS delinquent_streak
FROM s
GROUP BY account_id
