-- A version is a run of consecutive extracts with the same band and active flag.
WITH runs AS (
    SELECT extract_date,
        row_number() OVER (ORDER BY extract_date) AS run_no,
        lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM raw_borrower_extracts)
),
seen AS (
    SELECT * FROM typed_borrower_rows JOIN runs USING (extract_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY borrower_id, extract_date
        ORDER BY credit_score_band DESC, is_active DESC, province_code DESC, onboarded_at DESC
    )
),
islands AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY borrower_id, credit_score_band, is_active ORDER BY run_no
    ) AS island
    FROM seen
)
SELECT borrower_id,
    first(province_code ORDER BY run_no) AS province_code,
    credit_score_band, is_active,
    first((extract_date - onboarded_at < 90) IS TRUE ORDER BY run_no) AS is_thin_file,
    first(onboarded_at ORDER BY run_no) AS onboarded_at,
    min(extract_date) AS valid_from,
    last(next_date ORDER BY run_no) AS valid_to,
    valid_to IS NULL AS is_current
FROM islands
GROUP BY borrower_id, credit_score_band, is_active, island
