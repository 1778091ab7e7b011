-- Runs of consecutive past-due months and what followed them.
WITH late AS (
    SELECT *, year(statement_month) * 12 + month(statement_month)
        - row_number() OVER (PARTITION BY account_id ORDER BY statement_month) AS island
    FROM latest_statements
    WHERE days_past_due > 0
),
e AS (
    SELECT account_id, min(statement_month) AS start_month, max(statement_month) AS end_month,
        count(*)::INT AS month_count, max(days_past_due) AS peak_days_past_due
    FROM late
    GROUP BY account_id, island
)
SELECT e.account_id, start_month, end_month, (row_number() OVER w)::INT AS episode_no,
    month_count, peak_days_past_due,
    date_diff('month', lag(end_month) OVER w, start_month)::INT AS months_since_previous,
    CASE
        WHEN peak_days_past_due > 180 THEN 'charged_off'
        WHEN date_diff('month', end_month, statement_month) = 1 AND days_past_due = 0 THEN 'cured'
        WHEN statement_month IS NULL THEN 'open'
        ELSE 'interrupted'
    END AS outcome
FROM e
ASOF LEFT JOIN latest_statements s ON s.account_id = e.account_id AND end_month < statement_month
WINDOW w AS (PARTITION BY e.account_id ORDER BY start_month)
