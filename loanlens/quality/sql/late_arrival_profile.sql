-- Rows of each feed by the months between their date and their arrival.
WITH arrivals(feed, dated, received_at, amount) AS (
    SELECT if(is_correction, 'corrections', 'balances'), snapshot_month, received_at,
        statement_balance_cad
    FROM typed_statement_rows
    UNION ALL
    SELECT 'payments', payment_date, received_at, payment_amount_cad
    FROM stg_payments WHERE payment_date IS NOT NULL
)
SELECT feed, date_diff('month', dated, received_at::DATE)::INT AS months_late,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount_cad,
    sum(row_count) OVER (PARTITION BY feed ORDER BY months_late)
        / sum(row_count) OVER (PARTITION BY feed) AS cumulative_share,
    months_late > 3 AS beyond_period
FROM arrivals
GROUP BY feed, months_late
