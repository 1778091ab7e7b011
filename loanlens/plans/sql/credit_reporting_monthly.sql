-- Feature rows, once per row of their borrower, with the regulatory measures.
SELECT md5(concat(account_id, '|', strftime(snapshot_month, '%Y-%m-%d'))) AS snapshot_id,
    account_id, borrower_id, province_code, product_type, snapshot_month, snapshot_month_key,
    opened_at AS account_opened_at, account_age_months, account_status, statement_balance_cad,
    credit_limit_cad, utilization_rate, utilization_delta_mom, days_past_due, dpd_bucket,
    prev_dpd_bucket, roll_direction, paid_at_least_minimum, paid_in_full, made_no_payment,
    monthly_settled_amount, monthly_return_count, nsf_trailing_3m,
    risk_label AS credit_score_risk_label, is_thin_file,
    nsf_trailing_3m >= 2 AS is_high_nsf_risk,
    if(minimum_payment_cad > monthly_settled_amount,
        minimum_payment_cad - monthly_settled_amount, 0) AS payment_shortfall_cad,
    if(dpd_bucket = 'charge_off', 0.85 * statement_balance_cad, 0)::DECIMAL(14, 2)
        AS estimated_loss_exposure_cad
FROM account_monthly_risk_features
JOIN stg_borrowers USING (borrower_id)
LEFT JOIN risk_bands ON band_name = credit_score_band
