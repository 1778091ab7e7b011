-- December's trade lines with 24 months of history, newest first.
WITH lines AS (
    SELECT account_id, borrower_id, province_code, product_type, opened_at, closed_at,
        account_status, statement_balance_cad, s.credit_limit_cad, days_past_due,
        max(statement_balance_cad) OVER (PARTITION BY account_id ORDER BY statement_month)
            AS high_balance_cad
    FROM latest_statements s JOIN account_master USING (account_id)
    WHERE borrower_known
    QUALIFY statement_month = DATE '2025-12-01'
),
months AS (
    SELECT account_id,
        (DATE '2025-12-01' - to_months(unnest(range(24))::INT))::DATE AS statement_month
    FROM lines
),
histories AS (
    SELECT account_id, string_agg(
        CASE dpd_bucket
            WHEN 'current' THEN '0' WHEN 'dpd_1_30' THEN '1' WHEN 'dpd_31_60' THEN '2'
            WHEN 'dpd_61_90' THEN '3' WHEN 'dpd_91_180' THEN '4' WHEN 'charge_off' THEN '5'
            WHEN 'unknown' THEN 'U' ELSE '-'
        END, '' ORDER BY statement_month DESC
    ) AS payment_history
    FROM months LEFT JOIN latest_statements USING (account_id, statement_month)
    GROUP BY account_id
)
SELECT * FROM lines JOIN histories USING (account_id)
