"""Public table names used by builds, data quality checks and SQL users."""

BORROWERS = "stg_borrowers"
ACCOUNTS = "stg_accounts"
STATEMENTS = "stg_monthly_balances"
PAYMENTS = "stg_payments"
REPORTING = "credit_reporting_monthly"
SUMMARY = "portfolio_risk_summary"
HISTORY = "borrower_profile_history"
SNAPSHOTS = "borrower_snapshots"
RISK_BANDS = "risk_bands"
