"""Approximate portfolio metrics computed in a single scan, shuffling only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from loanlens.functions.dates import month_index, quarter_start

PERCENTILES = (10, 50, 90, 99)

# 2^15 HyperLogLog registers: about 32 KiB per month, with a standard error of 0.6%.
_HLL_BITS = 15
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Keeps the count error for frequent accounts well under 0.1% of all rows.
_MAX_TRACKED_ACCOUNTS = 10_000


def monthly_payer_sketches(payments: DataFrame) -> DataFrame:
    """Aggregate settled staged payments into a monthly count and HLL sketch of account IDs."""
    return (
        payments.filter("is_settled")
        .dropna(subset=["account_id", "payment_month"])
        .groupBy("payment_month")
        .agg(
            count("*").alias("settled_rows"),
            hll_sketch_agg(xxhash64("account_id"), _HLL_BITS).alias("payers"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of an HLL sketch.

    The self-union forces a register-only estimate, which is independent of row order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_paying_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct payers from the monthly sketches."""
    window = Window.orderBy("month_no")
    merged = hll_union_agg("payers")
    period_sketches = {
        "accounts_month": col("payers"),
        "accounts_12m": merged.over(window.rangeBetween(-11, 0)),
        "accounts_to_date": merged.over(window),
    }
    estimates = [
        _estimate_distinct_count(col(name)).alias(name) for name in period_sketches
    ]
    indexed = sketches.withColumn("month_no", month_index("payment_month"))
    return indexed.withColumns(period_sketches).select(
        "payment_month", "settled_rows", *estimates
    )


def statement_quantiles(statements: DataFrame) -> DataFrame:
    """Estimate utilization and balance percentiles by month and bucket, without interpolation."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    measures = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, _PERCENTILE_ACCURACY)
            .cast("array<decimal(14,4)>")
            .alias("estimates"),
        )
        for name in ("utilization_rate", "statement_balance_cad")
    ]
    group_keys = ["snapshot_month_key", "dpd_bucket"]
    percentile = lit(list(PERCENTILES))[col("position")].alias("percentile")
    return (
        statements.groupBy(*group_keys)
        .agg(array(measures).alias("measures"))
        .select(*group_keys, inline("measures"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(*group_keys, "measure", percentile, "value_count", "estimate")
    )


def find_heavy_payers(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts with at least `min_share` of a quarter's staged payments or of its returns.

    The threshold is 75% of `min_share`, leaving a margin well above the sketch error on both sides:
    every account that reaches `min_share` is included, and none below half of it is.
    """
    threshold = min_share * 0.75
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_ACCOUNTS, 20 * k)
    top_k = call_function("approx_top_k", "account_id", lit(k), lit(max_tracked))
    scopes = when(col("is_returned"), lit(["all", "returned"])).otherwise(lit(["all"]))
    return (
        payments.dropna(subset=["account_id", "payment_date"])
        .withColumn("scope", explode(scopes))
        .groupBy("scope", quarter_start("payment_date").alias("payment_quarter"))
        .agg(count("*").alias("total_rows"), top_k.alias("frequent"))
        .select("*", inline("frequent").alias("account_id", "estimated_rows"))
        .filter(col("estimated_rows") >= col("total_rows") * threshold)
        .select(
            "scope", "payment_quarter", "account_id", "total_rows", "estimated_rows"
        )
    )
