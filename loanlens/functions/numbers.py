"""Ratios, percentages and monetary totals with explicit zero and null handling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    lit,
    pmod,
    try_divide,
    when,
)

from loanlens.functions.columns import as_column

MONEY_TOTAL = "decimal(22,2)"
CENT = Decimal("0.01")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Divide as doubles, returning `default` when the denominator is zero or null."""
    divisor = as_column(denominator).cast("double")
    return when(divisor != 0, as_column(numerator).cast("double") / divisor).otherwise(
        default
    )


def percent(part: Column | str, total: Column | str, data_type: str) -> Column:
    """Return `part` as a percentage of `total`, rounded half away from zero to decimal `data_type`.

    Uses decimal division because a double just below a tie would round the wrong way. Returns
    null when `total` is zero.
    """
    scaled_part = (as_column(part).cast("decimal(22,4)") * 100).cast("decimal(22,2)")
    return try_divide(scaled_part, as_column(total).cast("decimal(18,2)")).cast(
        data_type
    )


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by `where`, returning 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return coalesce_zero(F.sum(filtered_amount)).cast(MONEY_TOTAL)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide an integer by `divisor` and round down, using exact integer arithmetic."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_divide(value: Column, divisor: int) -> Column:
    """Divide an integer by `divisor` and round up, using exact integer arithmetic."""
    return floor_divide(value + (divisor - 1), divisor)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
