-- Kaplan-Meier estimates by product.
WITH accounts AS (
    SELECT product_type,
        min(age) FILTER (dpd_bucket = 'charge_off') AS lost_at,
        coalesce(lost_at, max(age)) AS mob
    FROM aged_statements
    GROUP BY account_id, product_type
),
steps AS (
    SELECT product_type, mob,
        (sum(count(*)) OVER (PARTITION BY product_type ORDER BY mob DESC))::BIGINT AS at_risk,
        count(lost_at) AS charged_off,
        count(*) - count(lost_at) AS censored
    FROM accounts
    GROUP BY product_type, mob
)
SELECT *, charged_off / at_risk AS hazard,
    product(1 - charged_off / at_risk) OVER (PARTITION BY product_type ORDER BY mob) AS survival
FROM steps
