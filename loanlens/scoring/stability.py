"""Portfolio drift monitoring against the baseline population used to build the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, log, when, zip_with

from loanlens.functions.numbers import array_sum, ceil_divide, coalesce_zero
from loanlens.operators.running import cumulative_counts
from loanlens.scoring.validation import PSEUDOCOUNT
from loanlens.storage.scratch import materialize

BASELINE_YEAR = 2023
MEASURES = ("utilization_rate", "statement_balance_cad")

_BINS = 10


def _decile_edges(baseline_df: DataFrame) -> DataFrame:
    """Compute each measure's exact deciles from baseline value counts, as an `edges` array."""
    cumulative_df = cumulative_counts(
        baseline_df, ["measure"], "value", rows=F.sum("rows")
    )

    def decile_edge(decile: int) -> Column:
        rank = ceil_divide(col("rows_total") * decile, _BINS)
        return F.max(when(col("rows_below") < rank, col("value")))

    edges = array([decile_edge(decile) for decile in range(1, _BINS)])
    return cumulative_df.groupBy("measure").agg(edges.alias("edges"))


def _bin_share(bin_index: int) -> Column:
    row_count = coalesce_zero(F.sum(when(col("bin") == bin_index, col("rows"))))
    return (row_count + PSEUDOCOUNT) / (F.sum("rows") + PSEUDOCOUNT * _BINS)


def population_stability(
    latest_statements: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of `MEASURES` after the baseline year.

    Bins are the baseline deciles. By convention, a PSI above 0.1 warrants investigation and one
    above 0.25 means that models fitted on the baseline no longer represent the portfolio.
    """
    year = F.year("statement_month")
    month = col("statement_month")
    value_counts_df = materialize(
        latest_statements.filter(year >= baseline_year)
        .withColumn("statement_month", when(year > baseline_year, month))
        .unpivot("statement_month", list(MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("measure", "statement_month", "value")
        .agg(count("*").alias("rows"))
    )
    is_baseline = month.isNull()
    edges_df = broadcast(_decile_edges(value_counts_df.filter(is_baseline)))
    bin_index = sum(
        (col("edges")[i] < col("value")).cast("int") for i in range(_BINS - 1)
    )
    histograms_df = (
        value_counts_df.join(edges_df, "measure")
        .withColumn("bin", bin_index)
        .groupBy("measure", "statement_month")
        .agg(
            F.sum("rows").alias("value_count"),
            array([_bin_share(i) for i in range(_BINS)]).alias("shares"),
        )
    )
    baseline_shares = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("measure")
    )
    psi_terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        histograms_df.withColumn("expected", baseline_shares)
        .filter(~is_baseline)
        .select(
            "measure",
            "statement_month",
            "value_count",
            array_sum(psi_terms).alias("psi"),
        )
    )
