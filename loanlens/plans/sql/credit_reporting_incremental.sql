-- September's rows, overlaid by the corrected rows from three months before their newest.
WITH stored AS (
    SELECT * EXCLUDE (is_corrected) FROM reporting_by_run WHERE run_as_of = DATE '2025-09-30'
),
fresh AS (
    SELECT * FROM credit_reporting_full_refresh
    WHERE (snapshot_month < (SELECT max(snapshot_month) - INTERVAL 3 MONTH FROM stored)) IS NOT TRUE
)
SELECT * FROM stored ANTI JOIN fresh USING (snapshot_id)
UNION ALL
SELECT * FROM fresh
