-- Typed statements with payment flags and bucket.
SELECT * EXCLUDE (is_correction) FROM typed_statement_rows WHERE NOT is_correction
