-- Typed borrowers with their tenure on the as-of date.
SELECT borrower_id, province_code, onboarded_at, credit_score_band, is_active,
    (DATE '2025-12-31' - onboarded_at)::INT AS days_since_onboarding,
    (days_since_onboarding < 90) IS TRUE AS is_thin_file,
    received_at
FROM typed_borrower_rows
WHERE extract_date IS NULL
