-- The manifest: control totals of the reporting table by year and province.
SELECT year(snapshot_month)::INT AS report_year, province_code,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(statement_balance_cad), 0) AS total_balance_cad,
    coalesce(sum(payment_shortfall_cad), 0) AS total_shortfall_cad,
    coalesce(sum(estimated_loss_exposure_cad), 0) AS total_loss_exposure_cad,
    min(snapshot_id) AS first_snapshot_id,
    max(snapshot_id) AS last_snapshot_id
FROM credit_reporting_monthly
GROUP BY ALL
