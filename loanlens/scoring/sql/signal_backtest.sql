-- The area under the curve by the rank-sum formula, and the Kolmogorov-Smirnov distance.
WITH signals AS (
    SELECT defaulted, date_trunc('quarter', statement_month)::DATE AS statement_quarter,
        unnest(['days_past_due', 'utilization_rate', 'nsf_3m']) AS signal_name,
        unnest([days_past_due, utilization_rate, nsf_3m]) AS x
    FROM observed_cases
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank,
        count(*) FILTER (defaulted) OVER w / nullif(count(*) FILTER (defaulted) OVER g, 0) AS bads,
        count(*) FILTER (NOT defaulted) OVER w / nullif(count(*) FILTER (NOT defaulted) OVER g, 0)
            AS goods
    FROM signals
    WHERE x IS NOT NULL
    WINDOW g AS (PARTITION BY signal_name, statement_quarter),
        w AS (PARTITION BY signal_name, statement_quarter ORDER BY x)
)
SELECT signal_name, statement_quarter,
    count(*) FILTER (NOT defaulted) AS good_count,
    count(*) FILTER (defaulted) AS bad_count,
    (sum(mid_rank) FILTER (defaulted) - bad_count * (bad_count + 1) / 2)
        / nullif(good_count * bad_count, 0) AS auc,
    max(abs(bads - goods)) AS ks
FROM ranked
GROUP BY signal_name, statement_quarter
