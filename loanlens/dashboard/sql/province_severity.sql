-- The province breakdown, graded and ordered.
WITH points AS (SELECT *, (100 * delinquency_rate_pct)::BIGINT AS bp FROM dash_province_breakdown)
SELECT * EXCLUDE (bp),
    CASE WHEN bp >= 3000 THEN 'high' WHEN bp >= 2200 THEN 'medium' ELSE 'low' END AS severity,
    0.1 * ((2000 * bp + max(bp) OVER ()) // nullif(2 * max(bp) OVER (), 0)) AS pct_of_highest,
    (row_number() OVER (ORDER BY account_count DESC, province_code NULLS LAST))::INT AS display_no
FROM points
