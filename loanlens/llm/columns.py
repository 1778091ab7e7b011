"""Text and array column expressions, and aliasing to avoid collisions with input column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlens.functions.columns import as_column

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def row_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ID but different text."""
    content_hash = when(as_column(text).isNotNull(), xxhash64(text))
    return struct(as_column(doc_id).alias("id"), content_hash.alias("content"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if reused in nested lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan with an associative `combine`, in log2(n) doubling steps."""

    def step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return aggregate(
            transform(exponents, lambda e: F.pow(2, e).cast("int")), array, step
        )

    return let(values, scan)


class AliasedFrame:
    """A DataFrame wrapper that aliases input columns to avoid collisions with temporary columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = df.columns
        self._private = [f"given_{i}" for i in range(len(self._names))]
        self.rows = df.toDF(*self._private)

    def name(self, column: str) -> str:
        """Return the internal alias of an input column."""
        if column not in self._names:
            raise ValueError(f"the table has no column {column}")
        return self._private[self._names.index(column)]

    def __getitem__(self, column: str) -> Column:
        return col(self.name(column))

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input column names and append `result_cols`, replacing same-named inputs."""
        input_cols = [
            col(alias).alias(name)
            for name, alias in zip(self._names, self._private)
            if name.lower() not in result_cols
        ]
        return df.select(*input_cols, *result_cols)
