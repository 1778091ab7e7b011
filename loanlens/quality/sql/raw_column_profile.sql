-- Every text column of the four feeds, as delivered. A row of weight 0 keeps empty feeds listed.
WITH cells AS (
    SELECT 'raw_borrowers' AS table_name, column_name, x, weight
    FROM (SELECT *, 1 AS weight FROM raw_borrowers UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (received_at, weight))))
    UNION ALL
    SELECT 'raw_accounts', column_name, x, weight
    FROM (SELECT *, 1 AS weight FROM raw_accounts UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (received_at, weight))))
    UNION ALL
    SELECT 'raw_monthly_balances', column_name, x, weight
    FROM (SELECT *, 1 AS weight FROM raw_monthly_balances UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (received_at, weight))))
    UNION ALL
    SELECT 'raw_payments', column_name, x, weight
    FROM (SELECT *, 1 AS weight FROM raw_payments UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (received_at, weight))))
)
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count,
    row_count - count(x) AS null_count,
    count(*) FILTER (x = '') AS empty_count,
    count(*) FILTER (x <> trim(x, ' ')) AS padded_count,
    count(DISTINCT x) AS distinct_count,
    max(length(x))::INT AS max_length
FROM cells
GROUP BY table_name, column_name
