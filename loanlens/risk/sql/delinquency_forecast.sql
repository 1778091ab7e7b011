-- December's accounts redistributed twelve times by the roll probabilities.
WITH RECURSIVE spread(product_type, months_ahead, dpd_bucket, accounts) AS (
    SELECT product_type, 0, dpd_bucket, count(*)::DOUBLE
    FROM latest_statements JOIN account_master USING (account_id)
    WHERE statement_month = DATE '2025-12-01' AND product_type IS NOT NULL
        AND dpd_bucket <> 'unknown'
    GROUP BY product_type, dpd_bucket
    UNION ALL
    SELECT s.product_type, months_ahead + 1, coalesce(to_bucket, dpd_bucket),
        sum(accounts * coalesce(p, 1))
    FROM spread s
    LEFT JOIN roll_probabilities r
        ON r.product_type = s.product_type AND from_bucket = dpd_bucket
            AND from_bucket <> 'charge_off'
    WHERE months_ahead < 12
    GROUP BY ALL
),
grid AS (
    SELECT product_type, months_ahead,
        unnest(['current', 'dpd_1_30', 'dpd_31_60', 'dpd_61_90', 'dpd_91_180', 'charge_off'])
            AS dpd_bucket
    FROM (SELECT DISTINCT product_type, months_ahead FROM spread)
)
SELECT grid.*, coalesce(accounts, 0) AS expected_accounts
FROM grid LEFT JOIN spread USING (product_type, months_ahead, dpd_bucket)
