-- Each snapshot as it was written by the last of the four month-end runs that reached it.
WITH computed AS (SELECT * EXCLUDE (is_corrected) FROM reporting_by_run WHERE NOT is_corrected),
reach AS (
    SELECT run_as_of, max(max(snapshot_month)) OVER earlier_runs - INTERVAL 3 MONTH AS cut_off
    FROM computed
    GROUP BY run_as_of
    WINDOW earlier_runs AS (ORDER BY run_as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT computed.*
FROM computed JOIN reach USING (run_as_of)
WHERE cut_off IS NULL OR snapshot_month >= cut_off
QUALIFY run_as_of = max(run_as_of) OVER (PARTITION BY snapshot_id)
