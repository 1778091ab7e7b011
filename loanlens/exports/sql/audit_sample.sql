-- The fifty least snapshot ids of each year and bucket.
WITH units AS (
    SELECT DISTINCT year(snapshot_month)::INT AS report_year, dpd_bucket, snapshot_id, account_id,
        snapshot_month
    FROM credit_reporting_monthly
)
SELECT *, (row_number() OVER (stratum ORDER BY snapshot_id))::INT AS draw_no,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 50) AS weight
FROM units
WINDOW stratum AS (PARTITION BY report_year, dpd_bucket)
QUALIFY draw_no <= 50
