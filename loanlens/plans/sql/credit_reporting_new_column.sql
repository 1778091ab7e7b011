-- The merged table, with the two new columns empty on the rows left from September.
SELECT * REPLACE (
    if(run_as_of = DATE '2025-12-31', utilization_delta_mom, NULL) AS utilization_delta_mom,
    if(run_as_of = DATE '2025-12-31', is_high_nsf_risk, NULL) AS is_high_nsf_risk
)
FROM credit_reporting_incremental
