-- A version is a series of consecutive runs that saw the same band and active flag.
WITH seen AS (
    SELECT * FROM scheduled_borrowers JOIN scheduled_runs USING (run_at)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY borrower_id, run_at
        ORDER BY received_at DESC, credit_score_band DESC, is_active DESC, province_code DESC,
            onboarded_at DESC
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
    first(is_thin_file ORDER BY run_no) AS is_thin_file,
    first(onboarded_at ORDER BY run_no) AS onboarded_at,
    min(run_at) AS valid_from,
    last(next_run_at ORDER BY run_no) AS valid_to,
    valid_to IS NULL AS is_current
FROM islands
GROUP BY borrower_id, credit_score_band, is_active, island
