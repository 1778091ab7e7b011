-- The borrower feed that each of the three scheduled runs sees, staged as of the run's date.
SELECT run_at, typed.*, (run_at::DATE - onboarded_at < 90) IS TRUE AS is_thin_file
FROM scheduled_runs
JOIN typed_borrower_rows typed
    ON extract_date IS NOT DISTINCT FROM (CASE WHEN run_no < 3 THEN run_at::DATE END)
