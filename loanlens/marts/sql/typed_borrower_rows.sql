-- The borrower feed and the borrower extracts, typed by the same rules.
SELECT borrower_id,
    upper(r.province_code) AS province_code,
    TRY_CAST(regexp_extract(r.onboarded_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS onboarded_at,
    lower(r.credit_score_band) AS credit_score_band,
    CASE
        WHEN lower(trim(r.is_active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(r.is_active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS is_active,
    received_at, extract_date
FROM (SELECT * FROM raw_borrowers UNION ALL BY NAME SELECT * FROM raw_borrower_extracts) r
WHERE borrower_id IS NOT NULL
