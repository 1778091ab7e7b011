-- Pairs of statements in consecutive months, by the buckets they go from and to.
SELECT later.statement_month, product_type,
    earlier.dpd_bucket AS from_bucket, later.dpd_bucket AS to_bucket,
    count(*) AS account_count,
    coalesce(sum(earlier.statement_balance_cad), 0) AS from_balance_cad,
    account_count / sum(account_count) OVER origin AS roll_rate,
    coalesce(from_balance_cad / nullif(sum(from_balance_cad) OVER origin, 0), 0)
        AS balance_roll_rate
FROM latest_statements earlier
JOIN latest_statements later ON later.account_id = earlier.account_id
    AND later.statement_month = earlier.statement_month + INTERVAL 1 MONTH
LEFT JOIN account_master a ON a.account_id = earlier.account_id
GROUP BY later.statement_month, product_type, earlier.dpd_bucket, later.dpd_bucket
WINDOW origin AS (PARTITION BY later.statement_month, product_type, earlier.dpd_bucket)
