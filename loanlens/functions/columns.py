"""Helpers for column aliases, surrogate keys and code mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def surrogate_key(first_col: Column | str, *other_cols: Column | str) -> Column:
    """Return the MD5 of the columns cast to string and joined by `|`, or null if any is null."""
    parts = [as_column(first_col).cast("string")]
    for column in other_cols:
        parts += [lit("|"), as_column(column).cast("string")]
    return md5(concat(*parts))


def translate_code(code: Column | str, mapping: Mapping, default: object) -> Column:
    """Look up a code in a small static `mapping`, using `default` for null or unmapped codes."""
    value = as_column(code)
    result = when(value.isNull(), default)
    for source_code, mapped_value in mapping.items():
        result = result.when(value == source_code, mapped_value)
    return result.otherwise(default)
