"""Returned payment frequency and recovery metrics.

A pooled collection account can hold a large share of all payments. To limit this skew, payments
are pre-aggregated by account and day or month before any per-account window is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    least,
    lit,
    log2,
    struct,
    unix_date,
    when,
)

from loanlens.functions.dates import month_index, month_start
from loanlens.functions.numbers import MONEY_TOTAL, coalesce_zero
from loanlens.operators.joins import lookup_join, union_by_name
from loanlens.settings import DEFAULTS, Settings
from loanlens.storage.scratch import materialize

TRAILING_MONTHS = 3
TRAILING_COLUMNS = ("payments_3m", "returns_3m", "nsf_3m", "settled_3m_cad")
RECOVERY_DAYS = 30

_BANDS_PER_DOUBLING = 32


def _drop_incomplete_payments(latest_payments: DataFrame) -> DataFrame:
    return latest_payments.dropna(subset=["account_id", "payment_date"])


def calendar_month_window(start: int, end: int) -> WindowSpec:
    """Return a per-account range window from `start` to `end` months relative to `month_no`."""
    return Window.partitionBy("account_id").orderBy("month_no").rangeBetween(start, end)


def with_trailing_payments(
    latest_statements: DataFrame, latest_payments: DataFrame
) -> DataFrame:
    """Add `month_no` and `TRAILING_COLUMNS`, covering the statement month and the two before it.

    Monthly payment totals are unioned with the statements, so a single window handles months
    that have only a statement, only payments or both.
    """
    status = col("payment_status")
    agg_exprs = (
        count("*"),
        count_if(status == "returned"),
        count_if("is_nsf"),
        F.sum(when(status == "settled", col("payment_amount_cad"))),
    )
    monthly_totals = (
        _drop_incomplete_payments(latest_payments)
        .groupBy("account_id", month_start("payment_date").alias("statement_month"))
        .agg(*[expr.alias(name) for name, expr in zip(TRAILING_COLUMNS, agg_exprs)])
    )
    window = calendar_month_window(1 - TRAILING_MONTHS, 0)
    return (
        union_by_name(
            [latest_statements.withColumn("is_statement", lit(True)), monthly_totals]
        )
        .withColumn("month_no", month_index("statement_month"))
        .withColumns(
            {name: coalesce_zero(F.sum(name).over(window)) for name in TRAILING_COLUMNS}
        )
        .withColumn("settled_3m_cad", col("settled_3m_cad").cast(MONEY_TOTAL))
        .filter("is_statement")
        .drop("is_statement")
    )


def trailing_payment_metrics(
    latest_statements: DataFrame,
    latest_payments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each statement's three-calendar-month payment metrics and high NSF risk flag."""
    return with_trailing_payments(latest_statements, latest_payments).select(
        "account_id",
        "statement_month",
        *TRAILING_COLUMNS,
        (col("nsf_3m") >= settings.high_nsf_count).alias("is_high_nsf_risk"),
    )


def repeat_nsf_alerts(
    latest_payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's NSF dates with more than one NSF return in the lookback window."""
    daily_nsf = (
        _drop_incomplete_payments(latest_payments)
        .filter("is_nsf")
        .groupBy("account_id", col("payment_date").alias("alert_date"))
        .agg(
            count("*").alias("nsf_on_day"), F.sum("payment_amount_cad").alias("amount")
        )
        .withColumn("day", unix_date("alert_date"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    lookback = account_window.rangeBetween(-settings.lookback_days, 0)
    return daily_nsf.select(
        "account_id",
        "alert_date",
        "nsf_on_day",
        F.sum("nsf_on_day").over(lookback).alias("nsf_in_period"),
        coalesce_zero(F.sum("amount").over(lookback))
        .cast(MONEY_TOTAL)
        .alias("nsf_amount_cad"),
        F.min("alert_date").over(lookback).alias("first_nsf_date"),
    ).filter(col("nsf_in_period") > 1)


def _recovery_days(payments: DataFrame, within_days: int) -> DataFrame:
    """Find the first day a settled payment covers each returned (account, day, amount)."""
    is_settled = ~col("is_returned")
    daily = payments.groupBy("account_id", "day").agg(
        F.max(when(is_settled, col("amount"))).alias("peak"),
        bool_or("is_returned").alias("has_return"),
    )
    lookahead = (
        Window.partitionBy("account_id").orderBy("day").rangeBetween(0, within_days)
    )
    candidate_days = (
        daily.withColumn("outlook", collect_list(struct("day", "peak")).over(lookahead))
        .filter("has_return")
        .select("account_id", "day", "outlook")
    )
    return_keys = (
        payments.filter("is_returned").select("account_id", "day", "amount").distinct()
    )
    eligible = F.filter("outlook", lambda candidate: candidate.peak >= col("amount"))
    return (
        return_keys.join(candidate_days, ["account_id", "day"])
        .select(
            "account_id",
            "day",
            "amount",
            array_min(eligible["day"]).alias("recovery_day"),
        )
        .dropna()
    )


def _recovery_payments(payments: DataFrame, recovery_days: DataFrame) -> DataFrame:
    """Find the settled payment with the lowest ID covering each (account, recovery day, amount).

    The match is the running minimum ID over a day's distinct amounts in descending order. Amounts
    are partitioned into narrow bands that are scanned in parallel, and each band's running minimum
    is combined with the minimum of all higher bands.
    """
    keys = ["account_id", "recovery_day"]
    targets = recovery_days.select(*keys, "amount", lit(True).alias("is_claimed"))
    settled = payments.filter(~col("is_returned")).withColumnRenamed(
        "day", "recovery_day"
    )
    candidates = lookup_join(
        settled, targets.select(keys).distinct(), keys, "left_semi"
    )
    min_id = F.min("payment_id").alias("payment_id")
    best_candidate = when(count("payment_id") > 0, struct(min_id, "amount"))
    by_amount = (
        union_by_name([candidates, targets])
        .groupBy(*keys, "amount")
        .agg(best_candidate.alias("offer"), bool_or("is_claimed").alias("is_claimed"))
        .withColumn("band", floor(_BANDS_PER_DOUBLING * log2("amount")))
    )
    band_window = Window.partitionBy(*keys).orderBy(desc("band"))
    higher_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_mins = by_amount.groupBy(*keys, "band").agg(
        F.min(F.min("offer")).over(higher_bands).alias("above")
    )
    running_min = F.min("offer").over(
        Window.partitionBy(*keys, "band").orderBy(desc("amount"))
    )
    return (
        by_amount.withColumn("within", running_min)
        .filter("is_claimed")
        .join(prefix_mins, [*keys, "band"])
        .select(*keys, "amount", least("within", "above").alias("winner"))
    )


def match_recoveries(
    latest_payments: DataFrame, within_days: int = RECOVERY_DAYS
) -> DataFrame:
    """Match each return to the first settled payment at least as large in the recovery window.

    Joining returns to all their candidates would be quadratic for a high-volume account. Matching
    takes two steps instead: daily maximum amounts identify the day, then one scan of that day's
    amounts identifies the payment.
    """
    status = col("payment_status")
    payments = materialize(
        _drop_incomplete_payments(latest_payments)
        .filter(status.isin("settled", "returned") & (col("payment_amount_cad") > 0))
        .select(
            "payment_id",
            "account_id",
            unix_date("payment_date").alias("day"),
            col("payment_amount_cad").alias("amount"),
            (status == "returned").alias("is_returned"),
        )
    )
    recovery_days = materialize(_recovery_days(payments, within_days))
    matches = recovery_days.join(
        _recovery_payments(payments, recovery_days),
        ["account_id", "recovery_day", "amount"],
    )
    returned = payments.filter("is_returned")
    return lookup_join(
        returned, matches, ["account_id", "day", "amount"], "left"
    ).select(
        "payment_id",
        "account_id",
        date_from_unix_date("day").alias("payment_date"),
        col("amount").alias("payment_amount_cad"),
        col("winner.payment_id").alias("recovery_payment_id"),
        col("winner.amount").alias("recovery_amount_cad"),
        (col("recovery_day") - col("day")).alias("days_to_recover"),
    )
