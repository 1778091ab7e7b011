-- Runs of expected months without a statement.
WITH expected AS (
    SELECT account_id, unnest(generate_series(
        date_trunc('month', opened_at), least(closed_at, DATE '2025-12-31'), INTERVAL 1 MONTH
    ))::DATE AS statement_month
    FROM account_master
),
missing AS (
    SELECT *, year(statement_month) * 12 + month(statement_month)
        - row_number() OVER (PARTITION BY account_id ORDER BY statement_month) AS island
    FROM expected ANTI JOIN latest_statements USING (account_id, statement_month)
)
SELECT account_id, min(statement_month) AS gap_start, max(statement_month) AS gap_end,
    count(*)::INT AS months_missing
FROM missing
GROUP BY account_id, island
