-- The newest month of the delinquency trend as five bars.
WITH bars AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS bucket_no,
        unnest(['Current', 'DPD 1-30', 'DPD 31-60', 'DPD 61-90', '90+ / C-O']) AS label,
        unnest([current_count, dpd_30_count, dpd_60_count, dpd_90_count, serious_delinq_count])
            AS account_count
    FROM (SELECT * FROM dash_delinquency_trend ORDER BY month DESC LIMIT 1)
)
SELECT *,
    0.1 * ((2000 * account_count + max(account_count) OVER ())
        // nullif(2 * max(account_count) OVER (), 0)) AS pct_of_largest
FROM bars
