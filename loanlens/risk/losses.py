"""Credit loss reports for provisioning: impairment stages, exposure roll-forward and recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from loanlens.functions.credit import (
    DEFAULT_AFTER_DAYS,
    DELINQUENT_AFTER_DAYS,
    UNKNOWN,
    expected_loss,
    is_charged_off,
)
from loanlens.functions.dates import month_start, calendar_months_between, quarter_start
from loanlens.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    coalesce_zero,
    safe_divide,
)
from loanlens.marts.latest import adjacent_month_value
from loanlens.settings import DEFAULTS, Settings

RECOVERY_MONTHS = 12


def impairment_stages(reporting: DataFrame) -> DataFrame:
    """Aggregate balances by month, product and stage (1 performing, 2 increased risk, 3 default)."""
    days_past_due = col("days_past_due")
    has_risk_flag = (col("dpd_bucket") == UNKNOWN) | col("is_high_nsf_risk")
    stage = (
        when(days_past_due > DEFAULT_AFTER_DAYS, 3)
        .when((days_past_due > DELINQUENT_AFTER_DAYS) | has_risk_flag, 2)
        .otherwise(1)
    )
    group_keys = ["snapshot_month_key", "product_type"]
    stage_totals = reporting.groupBy(*group_keys, stage.alias("stage")).agg(
        count_distinct("account_id").alias("account_count"),
        money_total("statement_balance_cad").alias("balance_cad"),
        money_total("estimated_loss_exposure_cad").alias("loss_exposure_cad"),
    )
    product_balance = F.sum("balance_cad").over(Window.partitionBy(*group_keys))
    return stage_totals.withColumns(
        {
            "balance_share": safe_divide("balance_cad", product_balance),
            "coverage_rate": safe_divide("loss_exposure_cad", "balance_cad"),
        }
    )


def exposure_rollforward(
    latest_statements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll loss exposure forward from opening to closing each month, filling in missing months."""
    loss = coalesce_zero(expected_loss("statement_balance_cad", settings))
    current_exposure = col("now")
    previous_exposure = col("before")
    movements = {
        "entered_cad": when(previous_exposure.isNull(), current_exposure),
        "remeasured_cad": current_exposure - previous_exposure,
        "cured_cad": when(current_exposure.isNull(), previous_exposure),
        "closing_cad": current_exposure,
        "vanishing": when(col("next_month").isNull(), current_exposure),
    }
    monthly_totals = (
        latest_statements.withColumn("now", when(is_charged_off(), loss))
        .withColumns(
            {
                "before": adjacent_month_value("now", -1),
                "next_month": adjacent_month_value("statement_month", +1),
            }
        )
        .groupBy("statement_month")
        .agg(*[F.sum(amount).alias(name) for name, amount in movements.items()])
    )

    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy("statement_month")
    months_to_next = calendar_months_between(
        "statement_month", lead("statement_month").over(month_window)
    )
    gap_filled_df = (
        monthly_totals.withColumn("silent_months", coalesce_zero(months_to_next - 1))
        .withColumn("later", explode(sequence(lit(0), "silent_months")))
        .select(
            add_months("statement_month", col("later")).alias("statement_month"),
            *[when(col("later") == 0, col(name)).alias(name) for name in movements],
        )
    )
    line_items = {
        "opening_cad": lag("closing_cad").over(month_window),
        "entered_cad": "entered_cad",
        "remeasured_cad": "remeasured_cad",
        "cured_cad": "cured_cad",
        "removed_cad": lag("vanishing").over(month_window),
        "closing_cad": "closing_cad",
    }
    amounts = [
        coalesce_zero(amount).cast(MONEY_TOTAL).alias(name)
        for name, amount in line_items.items()
    ]
    return gap_filled_df.select("statement_month", *amounts)


def recovery_rates(
    latest_statements: DataFrame,
    latest_payments: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare recoveries in the year after charge-off with the assumed recovery rate."""
    has_full_recovery_period = col("statement_month") <= settings.month_start(
        RECOVERY_MONTHS
    )
    charge_offs = (
        latest_statements.filter(is_charged_off() & has_full_recovery_period)
        .groupBy("account_id")
        .agg(F.min(struct("statement_month", "statement_balance_cad")).alias("first"))
        .select("account_id", "first.*")
        .join(account_master.select("account_id", "product_type"), "account_id", "left")
    )
    monthly_payments = (
        latest_payments.filter(col("payment_status") == "settled")
        .groupBy("account_id", month_start("payment_date").alias("payment_month"))
        .agg(F.sum("payment_amount_cad").alias("amount"))
    )
    in_recovery_period = calendar_months_between(
        "statement_month", "payment_month"
    ).between(1, RECOVERY_MONTHS)
    cohorts = (
        charge_offs.join(monthly_payments, "account_id", "left")
        .groupBy(*charge_offs.columns)
        .agg(money_total("amount", where=in_recovery_period).alias("recovered"))
        .groupBy(
            quarter_start("statement_month").alias("charge_off_quarter"), "product_type"
        )
        .agg(
            count("*").alias("account_count"),
            money_total("statement_balance_cad").alias("charged_off_balance_cad"),
            money_total("recovered").alias("recovered_cad"),
        )
    )
    assumed_recovery = col("charged_off_balance_cad") * lit(1 - settings.loss_rate)
    return cohorts.withColumns(
        {
            "recovery_rate": safe_divide("recovered_cad", "charged_off_balance_cad"),
            "below_assumption": col("recovered_cad") < assumed_recovery,
        }
    )
