"""Per-product linear regression of next month's balance on the current month's statement."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, udf

from loanlens.marts.latest import adjacent_month_value

MIN_CASES = 100

_PREDICTORS = {
    "balance_coef": "statement_balance_cad",
    "paid_coef": "amount_paid_cad",
    "limit_coef": "credit_limit_cad",
}


def _least_squares(moments: Column) -> Column:
    """Return the coefficients followed by the RMSE from a Gram matrix, or null if not unique.

    The first variable must be the intercept and the last the target. Gauss-Jordan elimination uses
    fractions, so collinear predictors are detected exactly rather than with a tolerance. The UDF
    runs once per fit and is defined locally so that executors need not import the package.
    """

    def solve(sums):
        matrix = [[Fraction(value) for value in row] for row in sums]
        case_count = matrix[0][0]
        for i in range(len(matrix) - 1):
            if matrix[i][i] == 0:
                return None
            pivot_row = [value / matrix[i][i] for value in matrix[i]]
            matrix = [
                [v - row[i] * p for v, p in zip(row, pivot_row)] for row in matrix
            ]
            matrix[i] = pivot_row
        *coefficients, squared_error = (row[-1] for row in matrix)
        return [*map(float, coefficients), sqrt(squared_error / case_count)]

    return udf(solve, "array<double>", useArrow=True)(moments)


def fit_next_balance(
    latest_statements: DataFrame, account_master: DataFrame, min_cases: int = MIN_CASES
) -> DataFrame:
    """Fit ordinary least squares for each product with at least `min_cases` month pairs.

    The fit needs only sums of cross products. These are computed exactly, as decimals, in a single
    aggregation over all product types, regardless of skew between them.
    """
    variables = [*_PREDICTORS.values(), "next_balance"]
    training_df = (
        latest_statements.withColumn(
            "next_balance", adjacent_month_value("statement_balance_cad", +1)
        )
        .join(account_master.select("account_id", "product_type"), "account_id")
        .select("product_type", *variables)
        .dropna()
    )
    terms = [lit(1), *map(col, variables)]
    indices = range(len(terms))
    sums = {
        (i, j): F.sum(terms[i] * terms[j]).cast("decimal(38,4)")
        for i, j in combinations_with_replacement(indices, 2)
    }
    moments = array(
        [array([sums[min(i, j), max(i, j)] for j in indices]) for i in indices]
    )
    output_columns = ["intercept", *_PREDICTORS, "rmse"]
    return (
        training_df.groupBy("product_type")
        .agg(count("*").alias("case_count"), moments.alias("moments"))
        .filter(col("case_count") >= min_cases)
        .withColumn("fit", _least_squares(col("moments")))
        .select(
            "product_type",
            "case_count",
            *[col("fit")[i].alias(name) for i, name in enumerate(output_columns)],
        )
    )
