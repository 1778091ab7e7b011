-- Reporting rows by opening quarter and months on book.
SELECT date_trunc('quarter', account_opened_at)::DATE AS vintage_quarter,
    date_diff('month', account_opened_at, snapshot_month)::INT AS mob,
    count(DISTINCT account_id) AS accounts_in_cohort,
    count(*) FILTER (dpd_bucket = 'charge_off') AS charged_off_count,
    sum(estimated_loss_exposure_cad) AS cumulative_loss_cad,
    sum(statement_balance_cad) AS cohort_balance_cad,
    if(cohort_balance_cad <> 0, cumulative_loss_cad / cohort_balance_cad, 0) AS cumulative_co_rate
FROM credit_reporting_monthly
WHERE mob BETWEEN 0 AND 24
GROUP BY vintage_quarter, mob
