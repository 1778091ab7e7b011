"""Reconciliation reports that find discrepancies between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from loanlens.functions.columns import alias_columns
from loanlens.functions.credit import DELINQUENT_AFTER_DAYS, is_charged_off
from loanlens.functions.dates import month_from_index, month_index, month_start
from loanlens.functions.numbers import MONEY_TOTAL, money_total, coalesce_zero
from loanlens.operators.joins import lookup_join
from loanlens.operators.ranking import max_row_per_key
from loanlens.settings import DEFAULTS, Settings


def find_statement_gaps(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ranges of months with no statement between each account's opening and closing.

    Gaps are derived from adjacent statements, which avoids generating a row per expected month.
    """
    first_month = col("first")
    last_month = col("last")
    month = col("month")
    lifetimes = account_master.select(
        "account_id",
        month_index("opened_at").alias("first"),
        month_index(least("closed_at", lit(settings.as_of))).alias("last"),
    ).filter(first_month <= last_month)
    statement_months = latest_statements.select(
        col("account_id").alias("reported_for"),
        month_index("statement_month").alias("month"),
    )
    join_condition = (col("account_id") == col("reported_for")) & month.between(
        first_month, last_month
    )

    account_window = Window.partitionBy("account_id").orderBy("month")
    adjacent_months = lifetimes.join(
        statement_months, join_condition, "left"
    ).withColumns(
        {
            "before": lag(month).over(account_window),
            "after": lead(month).over(account_window),
        }
    )
    preceding_gap = struct(
        coalesce(col("before") + 1, first_month).alias("start"),
        (month - 1).alias("end"),
    )
    trailing_gap = struct(
        coalesce(month + 1, first_month).alias("start"),
        when(col("after").isNull(), last_month).alias("end"),
    )
    start, end = col("start"), col("end")
    return (
        adjacent_months.select("account_id", inline(array(preceding_gap, trailing_gap)))
        .filter(start <= end)
        .select(
            "account_id",
            month_from_index(start).alias("gap_start"),
            month_from_index(end).alias("gap_end"),
            (end - start + 1).alias("months_missing"),
        )
    )


def find_payment_breaks(
    latest_statements: DataFrame, latest_payments: DataFrame
) -> DataFrame:
    """Return account-months where the statement's amount paid does not match settled payments."""
    join_keys = ["account_id", "statement_month"]
    statement_amounts = latest_statements.select(
        *join_keys, "amount_paid_cad", lit(True).alias("has_statement")
    )
    settled_totals = (
        latest_payments.filter(col("payment_status") == "settled")
        .dropna(subset=["account_id", "payment_date"])
        .groupBy("account_id", month_start("payment_date").alias("statement_month"))
        .agg(
            F.count("*").alias("payments"), F.sum("payment_amount_cad").alias("amount")
        )
    )
    difference = coalesce_zero("amount") - coalesce_zero("amount_paid_cad")
    break_type = (
        when(col("has_statement").isNull(), "no_statement")
        .when(col("amount_paid_cad").isNull(), "unknown_amount")
        .when((difference != 0) & col("payments").isNull(), "no_payments")
        .when(difference != 0, "amount_differs")
    )
    account_months = statement_amounts.join(settled_totals, join_keys, "full").select(
        *join_keys,
        col("amount_paid_cad").alias("stated_paid_cad"),
        coalesce_zero("payments").alias("settled_count"),
        coalesce_zero("amount").cast(MONEY_TOTAL).alias("settled_cad"),
        difference.cast(MONEY_TOTAL).alias("difference_cad"),
        break_type.alias("break_type"),
    )
    return account_months.dropna(subset="break_type")


def reporting_tie_out(
    statements: DataFrame, accounts: DataFrame, borrowers: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts and balances from staged statements to the reporting table.

    Statements with an unknown account or borrower are excluded from reporting, and duplicate
    account or borrower rows cause join fan-out. In every month,
    staged - unknown_account - unknown_borrower + repeated = reported.
    Duplicates are counted as weights, so the joins here do not fan out.
    """
    borrower_counts = borrowers.groupBy("borrower_id").agg(F.count("*").alias("copies"))
    weights = (
        lookup_join(accounts, borrower_counts, ["borrower_id"], "left")
        .groupBy("account_id")
        .agg(coalesce_zero(F.sum("copies")).alias("copies"))
    )
    copies = col("copies")
    step_weights = {
        "staged": lit(1),
        "unknown_account": copies.isNull().cast("int"),
        "unknown_borrower": (copies == 0).cast("int"),
        "repeated": greatest(copies - 1, lit(0)),
        "reported": copies,
    }
    metrics = {}
    for step, weight in step_weights.items():
        metrics[f"{step}_rows"] = coalesce_zero(F.sum(weight))
        metrics[f"{step}_cad"] = money_total(col("statement_balance_cad") * weight)
    weighted_df = lookup_join(statements, weights, ["account_id"], "left")
    return weighted_df.groupBy("snapshot_month_key").agg(*alias_columns(metrics))


def find_status_conflicts(
    latest_statements: DataFrame,
    account_master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return accounts whose status conflicts with their latest statement as of the report month.

    Headline metrics use the status while trends use statements, so these accounts explain the
    discrepancies between them. Differences in severity, such as 30 vs. 60 days, are not conflicts.
    """
    latest_per_account = max_row_per_key(
        latest_statements.filter(col("statement_month") <= settings.report_month),
        ["account_id"],
        ["statement_month", "statement_balance_cad", "days_past_due", "dpd_bucket"],
    )
    status = col("account_status")
    days_past_due = col("days_past_due")
    conflict = (
        when(
            is_charged_off() & ~status.eqNullSafe("charged_off"),
            "charge_off_not_booked",
        )
        .when(
            (status == "current") & (days_past_due > DELINQUENT_AFTER_DAYS),
            "arrears_not_shown",
        )
        .when(status.startswith("delinquent") & (days_past_due == 0), "cure_not_shown")
        .when(
            (status == "charged_off") & (days_past_due == 0), "charged_off_but_current"
        )
        .when(
            (status == "closed") & (col("statement_balance_cad") > 0),
            "closed_with_balance",
        )
    )
    return (
        account_master.select("account_id", "account_status")
        .join(latest_per_account, "account_id")
        .withColumn("conflict", conflict)
        .filter(col("conflict").isNotNull())
    )


def find_duplicate_payments(latest_payments: DataFrame) -> DataFrame:
    """Find settled payments with the same account, date, method and amount but different IDs.

    These duplicates are often a single payment entered or debited twice. `excess_cad` is the
    amount to refund if only one of them was intended.
    """
    match_keys = ["account_id", "payment_date", "payment_method", "payment_amount_cad"]
    amount = col("payment_amount_cad")
    count = F.count("*")
    return (
        latest_payments.filter((col("payment_status") == "settled") & (amount > 0))
        .dropna(subset=match_keys)
        .groupBy(match_keys)
        .agg(
            count.alias("payment_count"),
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
            (amount * (count - 1)).cast(MONEY_TOTAL).alias("excess_cad"),
        )
        .filter(col("payment_count") > 1)
    )
