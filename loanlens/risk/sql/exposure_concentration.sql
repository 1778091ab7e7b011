-- Concentration measures from each month's borrowers in order of balance.
WITH ranked AS (
    SELECT statement_month, total_balance_cad AS x,
        row_number() OVER (PARTITION BY statement_month ORDER BY total_balance_cad) AS i,
        count(*) OVER (PARTITION BY statement_month) AS n
    FROM borrower_exposure
    WHERE total_balance_cad > 0
)
SELECT statement_month, n AS borrower_count, sum(x) AS total_balance_cad,
    max(x) FILTER (i = (n + 1) // 2) AS median_balance_cad,
    sum(x) FILTER (i > n - (n + 99) // 100) / sum(x) AS top_1pct_share,
    sum(x) FILTER (i > n - (n + 9) // 10) / sum(x) AS top_10pct_share,
    sum(pow(x, 2)) / pow(sum(x), 2) AS herfindahl,
    sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM ranked
GROUP BY statement_month, n
