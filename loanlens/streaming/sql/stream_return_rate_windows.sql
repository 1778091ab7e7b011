-- Each row in the seven periods that hold its arrival.
WITH spread AS (
    SELECT *, received_at::DATE - unnest(range(7))::INT AS period_start FROM stg_payments
)
SELECT period_start, payment_method, count(*) AS delivery_count,
    count(*) FILTER (is_returned) AS returned_count,
    coalesce(sum(payment_amount_cad) FILTER (is_returned), 0) AS returned_cad,
    returned_count / delivery_count AS return_rate
FROM spread
GROUP BY period_start, payment_method
