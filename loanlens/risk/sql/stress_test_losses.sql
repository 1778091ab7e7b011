-- December's balances rolled forward twelve months, with worsening moves made likelier.
WITH RECURSIVE scenarios(scenario, stress_factor) AS (
    VALUES ('baseline', 1::DOUBLE), ('adverse', 1.5), ('severe', 2.5)
),
odds AS (
    SELECT *,
        ['current', 'dpd_1_30', 'dpd_31_60', 'dpd_61_90', 'dpd_91_180', 'charge_off'] AS ladder,
        p * if(list_position(ladder, to_bucket) > list_position(ladder, from_bucket), factor, 1)
            AS weight
    FROM (SELECT *, unnest((SELECT list(stress_factor) FROM scenarios)) AS factor
        FROM roll_probabilities WHERE from_bucket <> 'charge_off')
),
stressed AS (
    SELECT product_type, factor, from_bucket, to_bucket,
        weight / sum(weight) OVER (PARTITION BY product_type, factor, from_bucket) AS p
    FROM odds
),
spread(product_type, factor, step, from_bucket, dollars) AS (
    SELECT product_type, unnest((SELECT list(stress_factor) FROM scenarios)), 0, dpd_bucket,
        statement_balance_cad::DOUBLE
    FROM latest_statements JOIN account_master USING (account_id)
    WHERE statement_month = DATE '2025-12-01' AND statement_balance_cad > 0
        AND product_type IS NOT NULL AND days_past_due BETWEEN 0 AND 180
    UNION ALL
    SELECT product_type, factor, step + 1, coalesce(to_bucket, from_bucket),
        sum(dollars * coalesce(p, 1))
    FROM spread LEFT JOIN stressed USING (product_type, factor, from_bucket)
    WHERE step < 12
    GROUP BY ALL
)
SELECT product_type, scenario, stress_factor,
    sum(dollars) AS exposed_cad,
    coalesce(sum(dollars) FILTER (from_bucket = 'charge_off'), 0) AS charged_off_cad,
    0.85 * charged_off_cad AS loss_cad
FROM spread JOIN scenarios ON stress_factor = factor
WHERE step = 12
GROUP BY product_type, scenario, stress_factor
