-- The statements that the default model scores, with their outcomes.
SELECT account_id, statement_month, defaulted FROM observed_cases WHERE year(statement_month) = 2025
