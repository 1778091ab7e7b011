-- Statements from their account's opening month on, with the months since then.
SELECT s.*, product_type, date_diff('month', opened_at, statement_month)::INT AS age
FROM latest_statements s JOIN account_master USING (account_id)
WHERE age >= 0
