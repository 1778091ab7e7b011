-- Reporting rows by month, product and bucket, set against the product's whole book.
WITH rows_with_book AS (
    SELECT *,
        count(DISTINCT account_id) OVER book AS book_accounts,
        sum(statement_balance_cad) OVER book AS book_balance
    FROM credit_reporting_monthly
    WHERE product_type IS NOT NULL
    WINDOW book AS (PARTITION BY snapshot_month, product_type)
)
SELECT snapshot_month, product_type, dpd_bucket,
    count(DISTINCT account_id) AS account_count,
    sum(statement_balance_cad) AS total_balance_cad,
    avg(utilization_rate) AS avg_utilization_rate,
    count(*) FILTER (roll_direction = 'roll_worse') AS accounts_rolled_worse,
    count(*) FILTER (roll_direction = 'roll_better') AS accounts_rolled_better,
    count(*) FILTER (roll_direction = 'stable') AS accounts_stable,
    avg(if(paid_at_least_minimum, 1, 0)) AS pct_paid_minimum,
    avg(if(paid_in_full, 1, 0)) AS pct_paid_full,
    avg(if(made_no_payment, 1, 0)) AS pct_no_payment,
    avg(monthly_return_count) AS avg_nsf_per_account,
    count(*) FILTER (is_high_nsf_risk) AS high_nsf_risk_accounts,
    sum(estimated_loss_exposure_cad) AS total_estimated_loss_cad,
    sum(payment_shortfall_cad) AS total_payment_shortfall_cad,
    count(*) FILTER (is_thin_file) AS thin_file_account_count,
    book_accounts AS total_accounts,
    book_balance AS portfolio_total_balance_cad,
    account_count / book_accounts AS pct_of_portfolio_by_count,
    if(book_balance <> 0, total_balance_cad / book_balance, 0) AS pct_of_portfolio_by_balance,
    accounts_rolled_worse / account_count AS roll_worse_rate,
    if(total_balance_cad <> 0, total_estimated_loss_cad / total_balance_cad, 0) AS ecl_rate
FROM rows_with_book
GROUP BY snapshot_month, product_type, dpd_bucket, book_accounts, book_balance
