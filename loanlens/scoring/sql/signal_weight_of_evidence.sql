-- Smoothed weight of evidence of each class of each signal.
WITH binned AS (
    SELECT defaulted,
        unnest(['dpd_bucket', 'utilization', 'nsf']) AS signal_name,
        unnest([
            dpd_bucket,
            CASE
                WHEN utilization_rate >= 1 THEN 'full'
                WHEN utilization_rate >= 0.7 THEN 'high'
                WHEN utilization_rate >= 0.3 THEN 'medium'
                WHEN utilization_rate < 0.3 THEN 'low'
                ELSE 'missing'
            END,
            CASE nsf_3m WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'repeated' END
        ]) AS bin
    FROM observed_cases
),
shares AS (
    SELECT signal_name, bin,
        count(*) FILTER (NOT defaulted) AS good_count,
        count(*) FILTER (defaulted) AS bad_count,
        (good_count + 0.5) / sum(good_count + 0.5) OVER (PARTITION BY signal_name) AS g,
        (bad_count + 0.5) / sum(bad_count + 0.5) OVER (PARTITION BY signal_name) AS b
    FROM binned
    GROUP BY signal_name, bin
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY signal_name) AS information_value
FROM shares
