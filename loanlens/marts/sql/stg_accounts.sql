-- Typed accounts with age and tier.
WITH a AS (
    SELECT account_id, borrower_id,
        upper(r.product_type) AS product_type,
        TRY_CAST(regexp_extract(r.opened_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS opened_at,
        nullif(r.closed_at, '') AS closed_at_raw,
        TRY_CAST(regexp_extract(r.credit_limit_cad, '^ *([+-]?\d+(\.\d+)?) *$', 1)
            AS DECIMAL(12, 2)) AS credit_limit_cad,
        lower(r.account_status) AS account_status,
        TRY_CAST(regexp_extract(r.cycle_due_day, '^ *([+-]?\d+) *$', 1) AS INT) AS cycle_due_day,
        TRY_CAST(regexp_extract(r.closed_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS closed_at,
        received_at
    FROM raw_accounts r
    WHERE account_id IS NOT NULL AND borrower_id IS NOT NULL
)
SELECT * EXCLUDE (received_at),
    date_diff('month', opened_at, coalesce(closed_at, DATE '2025-12-31'))::INT
        AS account_age_months,
    coalesce(list_position(
        ['closed', 'current', 'delinquent_30', 'delinquent_60', 'delinquent_90', 'charged_off'],
        account_status
    ) - 2, -99) AS delinquency_bucket,
    if(account_status IS NULL, NULL, delinquency_bucket > 0) AS is_delinquent,
    if(account_status IS NULL, NULL, delinquency_bucket = 4) AS is_charged_off,
    received_at
FROM a
