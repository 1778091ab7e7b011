-- Each day with an NSF return, against the account's returns of the 90 days up to it.
WITH nsf AS (SELECT * FROM latest_payments WHERE is_nsf),
days AS (SELECT DISTINCT account_id, payment_date AS alert_date FROM nsf)
SELECT account_id, alert_date,
    count(*) FILTER (payment_date = alert_date) AS nsf_on_day,
    count(*) AS nsf_in_period,
    coalesce(sum(payment_amount_cad), 0) AS nsf_amount_cad,
    min(payment_date) AS first_nsf_date
FROM days JOIN nsf USING (account_id)
WHERE alert_date - payment_date BETWEEN 0 AND 90
GROUP BY ALL
HAVING nsf_in_period >= 2
