-- Performing statements up to June 2025, and whether a default followed within six months.
SELECT s.*, nsf_3m, EXISTS (
    SELECT 1 FROM latest_statements later
    WHERE later.account_id = s.account_id AND later.days_past_due > 90
        AND date_diff('month', s.statement_month, later.statement_month) BETWEEN 1 AND 6
) AS defaulted
FROM latest_statements s JOIN nsf_trailing_calendar USING (account_id, statement_month)
WHERE statement_month <= DATE '2025-06-01' AND days_past_due BETWEEN 0 AND 90
