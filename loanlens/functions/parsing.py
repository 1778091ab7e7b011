"""Strict parsers for string columns in the source feeds.

Spark's casts are lenient: they accept `2024` as a date and `1e3` as an amount. That is unsafe for
regulatory tables, so each parser validates the format first. Leading and trailing spaces are
ignored; malformed or out-of-range values become null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim, when

# Accepted formats for dates, integers and decimals.
_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_NUMBER = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

# Accepted boolean strings (case-insensitive).
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    raw_value = col(column)
    return when(raw_value.rlike(pattern), raw_value.try_cast(data_type))


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _cast_if_matches(column, _DATE, "date")


def min_date_prefilter(column: str, min_date: date) -> Column:
    """Build a pushdown predicate on the raw string that keeps at least all dates >= `min_date`."""
    raw_value = col(column)
    return (raw_value >= min_date.isoformat()) | raw_value.startswith(" ")


def parse_int(column: str) -> Column:
    """Parse an integer with an optional sign."""
    return _cast_if_matches(column, _WHOLE_NUMBER, "int")


def parse_money(column: str) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents."""
    return _cast_if_matches(column, _DECIMAL_NUMBER, "decimal(12,2)")


def parse_rate(column: str) -> Column:
    """Parse a rate, rounding half away from zero to four decimal places."""
    return _cast_if_matches(column, _DECIMAL_NUMBER, "decimal(6,4)")


def parse_flag(column: str) -> Column:
    """Parse a boolean string such as true/false or yes/no."""
    normalized = lower(trim(column))
    return when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )
