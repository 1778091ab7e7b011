-- Reporting rows that contradict themselves.
WITH evidence AS (
    SELECT snapshot_id, account_id, snapshot_month, dpd_bucket, payment_shortfall_cad,
        estimated_loss_exposure_cad
    FROM credit_reporting_monthly
)
SELECT 'no_negative_shortfall' AS check_name, * FROM evidence WHERE payment_shortfall_cad < 0
UNION ALL
SELECT 'chargeoff_exposure', * FROM evidence
WHERE dpd_bucket = 'charge_off' AND estimated_loss_exposure_cad <= 0
