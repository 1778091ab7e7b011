"""Vintage analysis: account performance by months on book and origination cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    last_day,
    lit,
    product,
    sequence,
    struct,
    when,
)

from loanlens.functions.credit import DEFAULT_AFTER_DAYS, expected_loss, is_charged_off
from loanlens.functions.dates import calendar_months_between, quarter_start
from loanlens.functions.numbers import money_total, coalesce_zero
from loanlens.marts.history import valid_on
from loanlens.marts.summary import VINTAGE_MONTHS
from loanlens.operators.joins import lookup_join
from loanlens.settings import DEFAULTS, Settings

EARLY_DEFAULT_MONTHS = 12


def _months_on_book() -> Column:
    return calendar_months_between("opened_at", "statement_month")


def _vintage_end() -> Column:
    return last_day(add_months("vintage_quarter", 2))


def cumulative_charge_off(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
    max_months: int = VINTAGE_MONTHS,
) -> DataFrame:
    """Compute the cumulative charge-off rate by vintage quarter and months on book.

    An account counts from its first charge-off, regardless of later status. Each curve stops at
    the age of its vintage's youngest accounts, so every point is fully observed.
    """
    accounts = account_master.select("account_id", "opened_at").dropna()
    loss = expected_loss("statement_balance_cad", settings)
    event = when(
        _months_on_book() >= 0,
        struct(_months_on_book().alias("age"), loss.alias("loss")),
    )
    by_age = (
        accounts.join(latest_statements.filter(is_charged_off()), "account_id", "left")
        .groupBy("account_id", quarter_start("opened_at").alias("vintage_quarter"))
        .agg(F.min(event).alias("event"))
        .groupBy("vintage_quarter", col("event.age").alias("age"))
        .agg(count("*").alias("accounts"), F.sum("event.loss").alias("loss"))
    )

    charged_off_by_mob = col("age") <= col("mob")
    charged_off_count = coalesce_zero(F.sum(when(charged_off_by_mob, col("accounts"))))
    return (
        by_age.withColumn("mob", explode(sequence(lit(0), lit(max_months))))
        .filter(
            col("mob") <= calendar_months_between(_vintage_end(), lit(settings.as_of))
        )
        .groupBy("vintage_quarter", "mob")
        .agg(
            F.sum("accounts").alias("cohort_accounts"),
            charged_off_count.alias("charged_off_accounts"),
            money_total("loss", where=charged_off_by_mob).alias("cumulative_loss_cad"),
            (charged_off_count / F.sum("accounts")).alias("cumulative_rate"),
        )
    )


def charge_off_survival(
    latest_statements: DataFrame, account_master: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier curves of the time to charge-off, by product.

    An account without a charge-off is censored at its last statement, so new and closed
    accounts stay in the risk set only while they are observed.
    """
    accounts = account_master.select("account_id", "product_type", "opened_at")
    charge_off_mob = F.min(when(is_charged_off(), _months_on_book()))
    event_counts = (
        latest_statements.join(accounts, "account_id")
        .filter(_months_on_book() >= 0)
        .groupBy("account_id", "product_type")
        .agg(
            coalesce(charge_off_mob, F.max(_months_on_book())).alias("mob"),
            charge_off_mob.isNotNull().alias("lost"),
        )
        .groupBy("product_type", "mob")
        .agg(
            count_if("lost").alias("charged_off"),
            count_if(~col("lost")).alias("censored"),
        )
    )

    window = Window.partitionBy("product_type")
    at_risk = F.sum(col("charged_off") + col("censored")).over(
        window.orderBy(desc("mob"))
    )
    return (
        event_counts.select(
            "product_type", "mob", at_risk.alias("at_risk"), "charged_off", "censored"
        )
        .withColumn("hazard", col("charged_off") / col("at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(window.orderBy("mob")))
    )


def early_default_rates(
    latest_statements: DataFrame,
    account_master: DataFrame,
    borrower_history: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute first-year default rates by vintage, origination score band and thin-file status.

    Only accounts with a full year on book are included.
    """
    tenure = datediff("opened_at", "onboarded_at")
    seasoned = account_master.filter(
        col("opened_at") <= settings.month_end(EARLY_DEFAULT_MONTHS)
    ).select(
        "account_id",
        "borrower_id",
        "opened_at",
        quarter_start("opened_at").alias("vintage_quarter"),
        (tenure < settings.lookback_days).eqNullSafe(True).alias("thin_at_opening"),
    )
    band = col("credit_score_band").alias("origination_band")
    bands = borrower_history.select("borrower_id", "valid_from", "valid_to", band)
    with_band = lookup_join(
        seasoned, bands, ["borrower_id"], "left", where=valid_on(_vintage_end())
    )

    cohort_keys = ["vintage_quarter", "origination_band", "thin_at_opening"]
    defaults = latest_statements.filter(col("days_past_due") > DEFAULT_AFTER_DAYS)
    return (
        with_band.join(defaults, "account_id", "left")
        .groupBy("account_id", *cohort_keys)
        .agg(
            bool_or(_months_on_book().between(0, EARLY_DEFAULT_MONTHS)).alias(
                "defaulted"
            )
        )
        .groupBy(*cohort_keys)
        .agg(
            count("*").alias("account_count"),
            count_if("defaulted").alias("default_count"),
        )
        .withColumn("default_rate", col("default_count") / col("account_count"))
    )
