-- The summary of the merged table, each date stamped with the last run that wrote a row for it.
WITH credit_reporting_monthly AS (SELECT * FROM credit_reporting_incremental),
summary AS ($portfolio_risk_summary),
stamps AS (
    SELECT snapshot_month, max(run_as_of) AS refreshed_as_of
    FROM credit_reporting_incremental
    GROUP BY ALL
)
SELECT * FROM summary JOIN stamps USING (snapshot_month)
