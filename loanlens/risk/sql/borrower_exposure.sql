-- Statements added up by borrower and month.
SELECT borrower_id, statement_month, count(*) AS account_count,
    coalesce(sum(statement_balance_cad), 0) AS total_balance_cad,
    coalesce(sum(s.credit_limit_cad), 0) AS total_limit_cad,
    coalesce(total_balance_cad / nullif(total_limit_cad, 0), 0) AS utilization,
    max(days_past_due) AS worst_days_past_due,
    if(worst_days_past_due > 90,
        coalesce(sum(statement_balance_cad) FILTER (days_past_due = 0), 0), 0)
        AS cross_default_balance_cad
FROM latest_statements s JOIN account_master USING (account_id)
GROUP BY borrower_id, statement_month
