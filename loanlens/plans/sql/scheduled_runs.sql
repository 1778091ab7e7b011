-- The start of each scheduled run, and of the one after it.
SELECT *, lead(run_at) OVER (ORDER BY run_no) AS next_run_at
FROM (
    VALUES (1, TIMESTAMP '2025-09-30 23:45:00'), (2, TIMESTAMP '2025-12-31 08:00:00'),
        (3, TIMESTAMP '2025-12-31 23:45:00')
) starts(run_no, run_at)
