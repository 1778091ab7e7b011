"""Delinquency episodes, cure curves and account arrears over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    size,
    sort_array,
    struct,
    when,
)

from loanlens.functions.credit import is_charged_off
from loanlens.functions.dates import calendar_months_between
from loanlens.functions.numbers import CENT, safe_divide
from loanlens.marts.latest import account_timeline_window, adjacent_month_value


def find_episodes(latest_statements: DataFrame) -> DataFrame:
    """Group consecutive past-due months into delinquency episodes, numbered per account.

    The `outcome` is charged_off, cured (zero days past due the next month), open (no later
    statement exists) or interrupted (a statement is missing or unparseable).
    """
    account_window = account_timeline_window()
    past_due_months = latest_statements.select(
        "account_id",
        "statement_month",
        "days_past_due",
        "dpd_bucket",
        (~(adjacent_month_value("days_past_due", -1) > 0).eqNullSafe(True)).alias(
            "begins"
        ),
        (adjacent_month_value("days_past_due", +1) == 0).alias("cures"),
        lead("statement_month").over(account_window).isNull().alias("is_newest"),
    ).filter(col("days_past_due") > 0)

    charge_off_month = F.min(when(is_charged_off(), col("statement_month")))
    outcome = (
        when(charge_off_month.isNotNull(), "charged_off")
        .when(bool_or("cures"), "cured")
        .when(bool_or("is_newest"), "open")
        .otherwise("interrupted")
    )
    episodes = (
        past_due_months.withColumn(
            "episode_no", count_if("begins").over(account_window).cast("int")
        )
        .groupBy("account_id", "episode_no")
        .agg(
            F.min("statement_month").alias("start_month"),
            F.max("statement_month").alias("end_month"),
            count("*").cast("int").alias("month_count"),
            F.max("days_past_due").alias("peak_days_past_due"),
            charge_off_month.alias("charge_off_month"),
            outcome.alias("outcome"),
        )
    )
    previous_end = lag("end_month").over(
        Window.partitionBy("account_id").orderBy("episode_no")
    )
    return episodes.select(
        "account_id",
        "start_month",
        "end_month",
        "episode_no",
        "month_count",
        "peak_days_past_due",
        calendar_months_between(previous_end, "start_month").alias(
            "months_since_previous"
        ),
        "outcome",
        (calendar_months_between("start_month", "charge_off_month") + 1).alias(
            "months_to_charge_off"
        ),
    )


def cure_curves(episodes: DataFrame) -> DataFrame:
    """Estimate cumulative cure and charge-off rates by months past due from `find_episodes` output.

    First episodes and relapses get separate curves. Cure and charge-off are competing risks, so
    this uses the Aalen-Johansen estimator. A charge-off ends the episode and is observed on the
    same month's statement, so all episodes reaching that month are `at_risk`. A cure is observed
    only on the next statement, so its denominator is the episodes `followed` that far. Episodes
    that are open or interrupted after the month are censored, not counted as failures to cure.
    """
    outcome = col("outcome")
    event_counts = episodes.groupBy(
        (col("episode_no") > 1).alias("is_relapse"),
        coalesce("months_to_charge_off", "month_count").alias("months_past_due"),
    ).agg(
        count("*").alias("ended"),
        count_if(outcome == "cured").alias("cured"),
        count_if(outcome == "charged_off").alias("charged_off"),
    )

    curve_window = Window.partitionBy("is_relapse")
    cumulative_window = curve_window.orderBy("months_past_due")
    at_risk = F.sum("ended").over(curve_window.orderBy(desc("months_past_due")))
    charge_off_hazard = col("charged_off") / col("at_risk")
    cure_hazard = (1 - charge_off_hazard) * safe_divide("cured", "followed")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    survival_probability = product(1 - charge_off_hazard - cure_hazard).over(
        preceding_window
    )

    def cumulative_incidence(hazard: Column) -> Column:
        return F.sum(col("unresolved") * hazard).over(cumulative_window)

    return (
        event_counts.withColumn("at_risk", at_risk)
        .withColumn("followed", col("at_risk") - col("ended") + col("cured"))
        .withColumn("unresolved", coalesce(survival_probability, lit(1.0)))
        .select(
            "is_relapse",
            "months_past_due",
            "at_risk",
            "followed",
            "cured",
            "charged_off",
            cumulative_incidence(cure_hazard).alias("cumulative_cure_rate"),
            cumulative_incidence(charge_off_hazard).alias("cumulative_charge_off_rate"),
        )
    )


def _to_cents(amount_col: str) -> Column:
    return (greatest(amount_col, lit(0)) * 100).cast("long")


def _ledger_entry(
    opening: Column, due: Column, closing: Column, streak: Column
) -> Column:
    return struct(
        opening.alias("opening"),
        due.alias("due"),
        closing.alias("closing"),
        streak.alias("streak"),
    )


def _append_ledger_entry(ledger: Column, statement: Column) -> Column:
    """Return `ledger` with the arrears entry for `statement` appended."""
    previous_entry = element_at(ledger, -1)
    due = least(previous_entry.closing + statement.minimum, statement.balance)
    closing = greatest(due - statement.paid, lit(0))
    streak = when(due > statement.paid, previous_entry.streak + 1).otherwise(0)
    return array_append(
        ledger, _ledger_entry(previous_entry.closing, due, closing, streak)
    )


def compute_arrears(latest_statements: DataFrame) -> DataFrame:
    """Compute arrears by carrying unpaid minimum payments forward to each account's next statement.

    Arrears are capped at the balance and floored at zero, so overpayments do not carry forward.
    These bounds rule out a running sum, so each account's statements are folded in month order.
    The collected array stays small because an account has at most one statement per calendar month.
    """
    statement = struct(
        "statement_month",
        _to_cents("statement_balance_cad").alias("balance"),
        _to_cents("minimum_payment_cad").alias("minimum"),
        _to_cents("amount_paid_cad").alias("paid"),
    )
    histories = latest_statements.groupBy("account_id").agg(
        sort_array(collect_list(statement)).alias("statement")
    )
    zero = lit(0).cast("long")
    initial_ledger = array(_ledger_entry(zero, zero, zero, lit(0)))
    ledger = F.slice(
        aggregate("statement", initial_ledger, _append_ledger_entry),
        2,
        size("statement"),
    )

    def to_dollars(field: str) -> Column:
        return (col("entry")[field].cast("decimal(14,0)") * CENT).cast("decimal(12,2)")

    return (
        histories.withColumn("entry", ledger)
        .select("account_id", inline(arrays_zip("statement", "entry")))
        .select(
            "account_id",
            "statement.statement_month",
            to_dollars("opening").alias("opening_arrears_cad"),
            to_dollars("due").alias("amount_due_cad"),
            to_dollars("closing").alias("closing_arrears_cad"),
            col("entry.streak").alias("statements_in_arrears"),
        )
    )
