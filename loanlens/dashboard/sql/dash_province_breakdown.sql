-- Account rows, once per row of their borrower, by province.
SELECT province_code, count(DISTINCT account_id) AS account_count,
    0.01 * ((20000 * count(*) FILTER (is_delinquent) + count(*)) // (2 * count(*)))
        AS delinquency_rate_pct
FROM stg_accounts JOIN stg_borrowers USING (borrower_id)
GROUP BY province_code
