-- Each month since 2024 against the deciles of 2023.
WITH v AS (
    SELECT statement_month,
        unnest(['utilization_rate', 'statement_balance_cad']) AS measure,
        unnest([utilization_rate, statement_balance_cad]) AS x
    FROM latest_statements
),
baseline AS (
    SELECT measure, list(x ORDER BY x) AS xs FROM v
    WHERE year(statement_month) = 2023 AND x IS NOT NULL
    GROUP BY measure
),
deciles AS (
    SELECT measure, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baseline
),
binned AS (
    SELECT measure, if(year(statement_month) > 2023, statement_month, NULL) AS period,
        len([e FOR e IN edges IF e < x]) AS own_bin, unnest(range(10)) AS bin
    FROM v JOIN deciles USING (measure)
    WHERE year(statement_month) >= 2023 AND x IS NOT NULL
),
shares AS (
    SELECT measure, period, bin, count(*) AS n, (count(*) FILTER (own_bin = bin) + 0.5) / (n + 5)
        AS p
    FROM binned
    GROUP BY measure, period, bin
)
SELECT measure, m.period AS statement_month, m.n AS value_count,
    sum((m.p - base.p) * ln(m.p / base.p)) AS psi
FROM shares m JOIN shares base USING (measure, bin)
WHERE m.period IS NOT NULL AND base.period IS NULL
GROUP BY ALL
