-- Four figures per snapshot in the merged table and in a rebuilt one, where any of them differs.
WITH figures AS (
    SELECT is_stored, snapshot_id, account_id, snapshot_month, count(*) AS n,
        sum(statement_balance_cad) AS balance, sum(monthly_settled_amount) AS settled,
        max(days_past_due) AS days
    FROM (
        SELECT *, true AS is_stored FROM credit_reporting_incremental
        UNION ALL
        SELECT *, false FROM credit_reporting_full_refresh
    )
    GROUP BY ALL
)
SELECT snapshot_id, account_id, snapshot_month,
    if(s.n IS NULL, 'missing', if(r.n IS NULL, 'obsolete', 'changed')) AS change_type,
    coalesce(s.n, 0) AS stored_rows, coalesce(r.n, 0) AS rebuilt_rows,
    s.balance AS stored_balance_cad, r.balance AS rebuilt_balance_cad,
    s.settled AS stored_settled_cad, r.settled AS rebuilt_settled_cad,
    s.days AS stored_days_past_due, r.days AS rebuilt_days_past_due
FROM (SELECT * FROM figures WHERE is_stored) s
FULL JOIN (SELECT * FROM figures WHERE NOT is_stored) r
    USING (snapshot_id, account_id, snapshot_month)
WHERE [s.n, s.balance, s.settled, s.days] IS DISTINCT FROM [r.n, r.balance, r.settled, r.days]
