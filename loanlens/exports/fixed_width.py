"""Fixed-width ASCII records, encoded and decoded by Spark from a list of fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    lit,
    lpad,
    nullif,
    rpad,
    rtrim,
    substring,
    to_date,
    when,
)

from loanlens.functions.numbers import CENT, MONEY_TOTAL


@dataclass(frozen=True)
class Field:
    """A field in a fixed-width record. Nulls are encoded as spaces.

    `text` is space-padded printable ASCII, `date` is YYYYMMDD, and `count` and `money` (in cents)
    are a sign followed by zero-padded digits.
    """

    column: str
    width: int
    kind: str = "text"

    def encoded(self) -> Column:
        """Encode the value as exactly `width` characters, or null if it would not round-trip."""
        value = col(self.column)
        if self.kind == "text":
            is_encodable = value.rlike(rf"\A[ -~]{{0,{self.width - 1}}}[!-~]\z")
            text = when(is_encodable, rpad(value, self.width, " "))
        elif self.kind == "date":
            text = date_format(value, "yyyyMMdd")
        else:
            units = value * 100 if self.kind == "money" else value
            digits = F.abs(units.cast("decimal(30,0)")).cast("string")
            sign = when(value < 0, "-").otherwise("+")
            signed = concat(sign, lpad(digits, self.width - 1, "0"))
            text = when(F.length(digits) < self.width, signed)
        return when(value.isNull(), " " * self.width).otherwise(text)

    def decoded(self, raw_value: Column) -> Column:
        """Parse a string produced by `encoded` back into its typed value."""
        text = nullif(rtrim(raw_value), lit(""))
        if self.kind == "date":
            return to_date(text, "yyyyMMdd")
        if self.kind == "money":
            return (text.cast("decimal(22,0)") * CENT).cast(MONEY_TOTAL)
        return text.cast("long") if self.kind == "count" else text


@dataclass(frozen=True)
class RecordLayout:
    """A record layout: a one-letter `record_type`, then `fields`, space-padded to `length`."""

    record_type: str
    length: int
    fields: Sequence[Field]

    def __post_init__(self) -> None:
        if 1 + sum(field.width for field in self.fields) > self.length:
            raise ValueError(
                f"the fields of record type {self.record_type} exceed its length"
            )

    def encode(self) -> Column:
        """Encode the row as a record, or null if any value cannot be encoded. Never truncates."""
        record = concat(
            lit(self.record_type), *[field.encoded() for field in self.fields]
        )
        return rpad(record, self.length, " ")

    def decode(self, record_col: str) -> list[Column]:
        """Parse `record_col` into one typed column per field."""
        columns, position = [], 2
        for field in self.fields:
            raw_value = substring(record_col, position, field.width)
            columns.append(field.decoded(raw_value).alias(field.column))
            position += field.width
        return columns
