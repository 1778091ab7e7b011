-- Only the rows of the corrected run.
SELECT * EXCLUDE (is_corrected) FROM reporting_by_run WHERE is_corrected
