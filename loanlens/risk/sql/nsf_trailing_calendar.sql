-- Each statement with the payments of its month and the two before.
SELECT s.account_id, statement_month, count(payment_id) AS payments_3m,
    count(*) FILTER (payment_status = 'returned') AS returns_3m,
    count(*) FILTER (is_nsf) AS nsf_3m,
    coalesce(sum(payment_amount_cad) FILTER (payment_status = 'settled'), 0) AS settled_3m_cad,
    nsf_3m >= 2 AS is_high_nsf_risk
FROM latest_statements s
LEFT JOIN latest_payments p ON p.account_id = s.account_id
    AND date_diff('month', payment_date, statement_month) BETWEEN 0 AND 2
GROUP BY s.account_id, statement_month
