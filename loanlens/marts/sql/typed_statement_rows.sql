-- Statements and corrections, staged by the same rules.
WITH delivered AS (
    SELECT *, false AS is_correction FROM raw_monthly_balances
    UNION ALL
    SELECT *, true FROM raw_balance_corrections
),
shaped AS (
    SELECT balance_id, account_id, received_at, is_correction,
        regexp_extract(snapshot_month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS snapshot_month,
        regexp_extract(COLUMNS('.*_(cad|rate)$'), '^ *([+-]?\d+(\.\d+)?) *$', 1),
        regexp_extract(days_past_due, '^ *([+-]?\d+) *$', 1) AS days_past_due
    FROM delivered
),
s AS (
    SELECT balance_id, account_id,
        TRY_CAST(snapshot_month AS DATE) AS snapshot_month,
        TRY_CAST(COLUMNS('statement_balance_cad|credit_limit_cad') AS DECIMAL(12, 2)),
        TRY_CAST(utilization_rate AS DECIMAL(6, 4)) AS utilization_rate,
        TRY_CAST(COLUMNS('minimum_payment_cad|amount_paid_cad') AS DECIMAL(12, 2)),
        TRY_CAST(days_past_due AS INT) AS days_past_due,
        received_at, is_correction
    FROM shaped
)
SELECT * EXCLUDE (received_at, is_correction),
    minimum_payment_cad <= amount_paid_cad AS paid_at_least_minimum,
    statement_balance_cad <= amount_paid_cad AS paid_in_full,
    amount_paid_cad = 0 AS made_no_payment,
    CASE
        WHEN days_past_due > 180 THEN 'charge_off'
        WHEN days_past_due > 90 THEN 'dpd_91_180'
        WHEN days_past_due > 60 THEN 'dpd_61_90'
        WHEN days_past_due > 30 THEN 'dpd_31_60'
        WHEN days_past_due > 0 THEN 'dpd_1_30'
        WHEN days_past_due = 0 THEN 'current'
        ELSE 'unknown'
    END AS dpd_bucket,
    (year(snapshot_month) * 100 + month(snapshot_month))::INT AS snapshot_month_key,
    received_at, is_correction
FROM s
WHERE COLUMNS('balance_id|account_id|snapshot_month') IS NOT NULL
