"""Six-month probability of default (PD) model for performing accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loanlens.functions.dates import calendar_months_between
from loanlens.marts.portfolio import Portfolio
from loanlens.marts.warehouse import Warehouse
from loanlens.scoring.cases import HORIZON_MONTHS, default_cases
from loanlens.scoring.scorecard import ScorecardJob, BinnedFeature
from loanlens.storage.scratch import materialize

DEFAULT_MODEL = ScorecardJob(
    name="default",
    key=("account_id", "statement_month"),
    outcome="defaulted",
    probability="default_probability",
    signals=(
        BinnedFeature("days_past_due", edges=(1, 31, 61)),
        BinnedFeature("utilization_rate", edges=(0.3, 0.5, 0.7, 0.9)),
        BinnedFeature("repayment", codes=("none", "short", "minimum", "full")),
        BinnedFeature("returns_3m", edges=(1, 2)),
        BinnedFeature("worst_days_before", edges=(1, 31)),
        BinnedFeature("late_months_before", edges=(2, 4)),
        BinnedFeature("paid_full_share_before", edges=(0.1, 0.5)),
        BinnedFeature("age_months", edges=(6, 18)),
        BinnedFeature(
            "product_type", codes=("CREDIT_BUILDING", "CREDIT_LINE", "PREPAID_SECURED")
        ),
    ),
)


def default_features(cases: DataFrame, account_master: DataFrame) -> DataFrame:
    """Build the model's features for the labelled cases.

    Only product and opening date come from the account master. Its status, closing date and
    score band are current values and would cause target leakage.
    """
    paid = col("amount_paid_cad")
    repayment = (
        when(paid >= col("statement_balance_cad"), "full")
        .when(paid >= col("minimum_payment_cad"), "minimum")
        .when(paid > 0, "short")
        .when(paid <= 0, "none")
    )
    return (
        cases.join(
            account_master.select("account_id", "product_type", "opened_at"),
            "account_id",
            "left",
        )
        .withColumn("repayment", repayment)
        .withColumn(
            "age_months", calendar_months_between("opened_at", "statement_month")
        )
        .select(DEFAULT_MODEL.columns)
    )


def score_defaults(portfolio: Portfolio, warehouse: Warehouse) -> DataFrame:
    """Train on earlier data and score the latest six months with known outcomes (out-of-time).

    A full horizon separates the last training month from the first scored month. This prevents
    leakage from training labels that were still unresolved when the scoring period began.
    """
    cases = default_cases(
        portfolio.latest_statements, portfolio.latest_payments, portfolio.settings
    )
    features = materialize(default_features(cases, portfolio.account_master))
    month = col("statement_month")
    training = features.filter(
        month <= portfolio.settings.month_start(3 * HORIZON_MONTHS)
    )
    holdout = features.filter(
        month > portfolio.settings.month_start(2 * HORIZON_MONTHS)
    )
    return DEFAULT_MODEL.run(warehouse, training, holdout)
