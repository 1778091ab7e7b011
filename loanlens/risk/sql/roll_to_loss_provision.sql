-- A unit of each past-due bucket is rolled forward until next to nothing of it is still past due.
WITH RECURSIVE starts AS (
    SELECT product_type, unnest(['dpd_1_30', 'dpd_31_60', 'dpd_61_90', 'dpd_91_180']) AS dpd_bucket
    FROM (SELECT DISTINCT product_type FROM roll_rate_matrix WHERE product_type IS NOT NULL)
),
walk(product_type, dpd_bucket, step, now_in, mass) AS (
    SELECT product_type, dpd_bucket, 0, dpd_bucket, 1::DOUBLE FROM starts
    UNION ALL
    SELECT w.product_type, dpd_bucket, step + 1, to_bucket, sum(mass * p)
    FROM walk w
    JOIN roll_probabilities r ON r.product_type = w.product_type AND from_bucket = now_in
    WHERE starts_with(now_in, 'dpd') AND mass > 1e-18 AND step < 1000
    GROUP BY ALL
),
chances AS (
    SELECT product_type, dpd_bucket,
        coalesce(sum(mass) FILTER (now_in = 'charge_off'), 0) AS loss_probability
    FROM walk
    GROUP BY ALL
),
december AS (
    SELECT product_type, dpd_bucket, sum(statement_balance_cad) AS owed
    FROM latest_statements JOIN account_master USING (account_id)
    WHERE statement_month = DATE '2025-12-01' AND statement_balance_cad > 0
    GROUP BY ALL
)
SELECT chances.*, coalesce(owed, 0) AS balance_cad,
    balance_cad * loss_probability * 0.85 AS provision_cad
FROM chances LEFT JOIN december USING (product_type, dpd_bucket)
