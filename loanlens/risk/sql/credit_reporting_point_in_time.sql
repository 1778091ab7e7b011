-- Reporting rows with the borrower version that held on the last day of their month.
SELECT snapshot_id, account_id, r.borrower_id, snapshot_month, credit_score_risk_label, valid_from,
    credit_score_band AS band_then, is_active AS is_active_then, risk_label AS risk_label_then
FROM credit_reporting_monthly r
LEFT JOIN borrower_profile_history h ON h.borrower_id = r.borrower_id
    AND valid_from <= last_day(snapshot_month)
        AND (is_current OR last_day(snapshot_month) < valid_to)
LEFT JOIN risk_bands ON band_name = credit_score_band
