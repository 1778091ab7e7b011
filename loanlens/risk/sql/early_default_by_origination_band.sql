-- First-year defaults of the accounts opened up to the end of 2024.
WITH a AS (
    SELECT borrower_id, date_trunc('quarter', opened_at)::DATE AS vintage_quarter,
        (vintage_quarter + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
        (opened_at - onboarded_at < 90) IS TRUE AS thin_at_opening,
        account_id IN (
            SELECT account_id FROM aged_statements WHERE age <= 12 AND days_past_due > 90
        ) AS defaulted
    FROM account_master
    WHERE opened_at <= DATE '2024-12-31'
)
SELECT vintage_quarter, credit_score_band AS origination_band, thin_at_opening,
    count(*) AS account_count,
    count(*) FILTER (defaulted) AS default_count,
    default_count / account_count AS default_rate
FROM a
LEFT JOIN borrower_profile_history h ON h.borrower_id = a.borrower_id
    AND valid_from <= quarter_end AND (is_current OR quarter_end < valid_to)
GROUP BY vintage_quarter, credit_score_band, thin_at_opening
