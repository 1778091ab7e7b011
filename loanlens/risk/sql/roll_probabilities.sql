-- Each product's chance of each observed move between known buckets, over all months.
SELECT product_type, from_bucket, to_bucket,
    sum(account_count) / sum(sum(account_count)) OVER (PARTITION BY product_type, from_bucket) AS p
FROM roll_rate_matrix
WHERE product_type IS NOT NULL AND 'unknown' NOT IN (from_bucket, to_bucket)
GROUP BY product_type, from_bucket, to_bucket
