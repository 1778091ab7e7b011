"""Data quality check types and a runner that evaluates them in a single pass per table."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    unhex,
    when,
)

from loanlens.operators.joins import lookup_join, union_by_name

TableSource = Callable[[str], DataFrame]

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    {
        "check_name": pa.string(),
        "table_name": pa.string(),
        "column_name": pa.string(),
        "failures": pa.int64(),
        "passed": pa.bool_(),
    }
)


class Probe(NamedTuple):
    """An expression that a check evaluates on each row of a table; null results are ignored."""

    table: str
    value: Column
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """An expectation about one column of one table.

    `tally` selects the metric used as the failure count: `repeated_values`, `distinct_values` or
    `unmatched_rows` (rows whose probe value has no match in a parent probe).
    """

    table: str
    column: str
    tally: ClassVar[str] = "unmatched_rows"

    @property
    @abstractmethod
    def name(self) -> str:
        """The check name shown in reports."""

    @property
    def tables(self) -> set[str]:
        """The tables that the check reads."""
        return {self.table}

    @abstractmethod
    def probes(self) -> list[Probe]:
        """Return the expressions that the runner aggregates for this check."""

    @abstractmethod
    def failing(self, get_table: TableSource) -> DataFrame:
        """Return one row per failure, for debugging."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def probes(self) -> list[Probe]:
        return [Probe(self.table, when(self.fails(), ""))]

    def failing(self, get_table: TableSource) -> DataFrame:
        return get_table(self.table).filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Assertion(RowCheck):
    """Check that no row matches the SQL condition `violated_when`."""

    title: str
    violated_when: str

    @property
    def name(self) -> str:
        return self.title

    def fails(self) -> Column:
        return expr(self.violated_when)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that non-null values are within the optional inclusive bounds `lowest` and `highest`."""

    lowest: object = None
    highest: object = None
    name = "accepted_range"

    def too_low(self) -> Column:
        """Return a predicate that is true for values below the lower bound."""
        return col(self.column) < lit(self.lowest)

    def too_high(self) -> Column:
        """Return a predicate that is true for values above the upper bound."""
        return col(self.column) > lit(self.highest)

    def fails(self) -> Column:
        return self.too_low() | self.too_high()


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that reports failures per distinct value, each with its `row_count`."""

    @abstractmethod
    def suspect(self) -> Column:
        """Return the row's value if it could fail the check, otherwise null."""

    def probes(self) -> list[Probe]:
        return [Probe(self.table, self.suspect())]

    def failing(self, get_table: TableSource) -> DataFrame:
        values = get_table(self.table).select(
            self.suspect().cast("string").alias("failing_value")
        )
        return (
            values.dropna()
            .groupBy("failing_value")
            .agg(F.count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that non-null values are unique."""

    name = "unique"
    tally = "repeated_values"

    def suspect(self) -> Column:
        return col(self.column)

    def failing(self, get_table: TableSource) -> DataFrame:
        return super().failing(get_table).filter(col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that every non-null value is one of `values`."""

    values: tuple
    name = "accepted_values"
    tally = "distinct_values"

    def suspect(self) -> Column:
        return when(~col(self.column).isin(*self.values), col(self.column))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in the `parent` table.

    `parent_column` defaults to the name of the child column.
    """

    parent: str
    parent_column: str | None = None
    name = "relationships"

    @property
    def tables(self) -> set[str]:
        return {self.table, self.parent}

    def _parent_key(self) -> Column:
        return col(self.parent_column or self.column)

    def probes(self) -> list[Probe]:
        return [
            Probe(self.table, col(self.column)),
            Probe(self.parent, self._parent_key(), True),
        ]

    def failing(self, get_table: TableSource) -> DataFrame:
        child_df = get_table(self.table).filter(col(self.column).isNotNull())
        parent_keys = (
            get_table(self.parent)
            .select(self._parent_key().alias(self.column))
            .distinct()
        )
        return lookup_join(child_df, parent_keys, [self.column], "left_anti")


@dataclass(frozen=True)
class CheckResult:
    """The failure count and status of a single check."""

    check_name: str
    table_name: str
    column_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class CheckReport:
    """The results of a list of checks, in input order."""

    results: tuple[CheckResult, ...]

    @property
    def failed(self) -> list[CheckResult]:
        """The results of the failed checks."""
        return [result for result in self.results if not result.passed]

    @property
    def all_passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def log_verdict(self) -> None:
        """Log how many checks failed, as a warning if any did."""
        level = logging.INFO if self.all_passed else logging.WARNING
        _log.log(
            level, "%d of %d data checks failed", len(self.failed), len(self.results)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        records = [asdict(result) for result in self.results]
        return spark.createDataFrame(pa.Table.from_pylist(records, _REPORT_SCHEMA))


def _encode_key(key: Column) -> Column:
    """Encode a string key as collision-free binary, packing hex MD5 digests to about half size."""
    is_digest = (octet_length(key) == 32) & key.rlike(r"\A[0-9a-f]+\z")
    packed = concat(lit(b"\1"), unhex(key))
    return when(is_digest, packed).otherwise(concat(lit(b"\0"), key.cast("binary")))


def evaluate(checks: Sequence[Check], get_table: TableSource) -> CheckReport:
    """Run all `checks`, resolving table names with `get_table`. Failed checks do not raise.

    Regardless of the number of checks, each table is scanned once and the probe values share a
    single shuffle after map-side aggregation. At most one row per check is collected to the driver.
    """
    if not checks:
        return CheckReport(())
    probes_by_table = defaultdict(list)
    for check_index, check in enumerate(checks):
        for probe in check.probes():
            probes_by_table[probe.table].append(
                struct(
                    lit(check_index).alias("check_no"),
                    lit(probe.is_parent).alias("is_parent"),
                    probe.value.cast("string").alias("value"),
                )
            )
    probe_values = union_by_name(
        get_table(name).select(inline(array(exprs)))
        for name, exprs in probes_by_table.items()
    )
    row_count = col("rows")
    metrics = (
        probe_values.filter(col("value").isNotNull())
        .groupBy("check_no", _encode_key(col("value")))
        .agg(F.count("*").alias("rows"), bool_or("is_parent").alias("has_parent"))
        .groupBy("check_no")
        .agg(
            F.count("*").alias("distinct_values"),
            count_if(row_count > 1).alias("repeated_values"),
            F.sum(when(col("has_parent"), 0).otherwise(row_count)).alias(
                "unmatched_rows"
            ),
        )
    )
    failure_counts = [0] * len(checks)
    for row in metrics.collect():
        failure_counts[row.check_no] = row[checks[row.check_no].tally]
    return CheckReport(
        tuple(
            CheckResult(check.name, check.table, check.column, count, passed=count == 0)
            for check, count in zip(checks, failure_counts)
        )
    )
