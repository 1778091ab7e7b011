"""Read and write the JSON document used to render the dashboard.

The document holds aggregates by month, product, bucket and province. Its size does not grow with
the portfolio, so it is safe to write from a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    concat,
    flatten,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from loanlens.dashboard import datasets
from loanlens.marts.portfolio import Portfolio
from loanlens.operators.joins import union_by_name
from loanlens.storage.files import Folder
from loanlens.storage.scratch import scratch_folder

DOCUMENT_NAME = "data.json"


class DocumentSection(NamedTuple):
    """A top-level JSON field: an array of `rows` sorted by `order`, or one object if unordered."""

    name: str
    rows: DataFrame
    order: Sequence[Column] = ()


def build_dashboard_sections(portfolio: Portfolio) -> list[DocumentSection]:
    """Build the five dashboard sections, each with the sort order that the page expects."""
    by_month = [asc("month")]
    trend_input, rollup_input = map(
        portfolio.statements_from,
        (datasets.TRENDS_START_DATE, datasets.ROLLUP_START_DATE),
    )
    return [
        DocumentSection(
            "kpis", datasets.kpis(portfolio.accounts, portfolio.statements)
        ),
        DocumentSection(
            "delinquency_trend", datasets.delinquency_trend(trend_input), by_month
        ),
        DocumentSection(
            "portfolio_summary",
            datasets.portfolio_summary(
                rollup_input, portfolio.accounts, portfolio.settings
            ),
            [*by_month, asc_nulls_last("product_type"), asc("dpd_bucket")],
        ),
        DocumentSection(
            "nsf_trend",
            datasets.nsf_trend(portfolio.payments_from(datasets.TRENDS_START_DATE)),
            by_month,
        ),
        DocumentSection(
            "province_breakdown",
            datasets.province_breakdown(portfolio.accounts, portfolio.borrowers),
            datasets.province_order(),
        ),
    ]


def _serialize_records(section_index: int, section: DocumentSection) -> DataFrame:
    line_no = (
        row_number().over(Window.orderBy(*section.order)) if section.order else lit(1)
    )
    record = to_json(struct(*section.rows.columns), {"ignoreNullFields": "false"})
    prefix = when(line_no > 1, "  , ").otherwise("    ")
    return section.rows.select(
        lit(section_index).alias("member_no"),
        line_no.alias("line_no"),
        concat(prefix, record).alias("line"),
    )


def _json_delimiters(sections: Sequence[DocumentSection]) -> list[str]:
    """Return the opening JSON text of each section, followed by the document's closing text."""
    lines, delimiter = [], "{"
    for section in sections:
        lines.append(f'{delimiter} "{section.name}": {"[" if section.order else ""}')
        delimiter = "]," if section.order else ","
    return [*lines, delimiter.rstrip(",") + "}"]


def write_document(
    spark: SparkSession, sections: Sequence[DocumentSection], folder: str
) -> str:
    """Write `data.json` to `folder`, atomically replacing any existing file; return its path."""
    delimiters = spark.range(1, numPartitions=1).select(
        posexplode(lit(_json_delimiters(sections))).alias("member_no", "line"),
        lit(0).alias("line_no"),
    )
    lines = union_by_name(
        [
            delimiters,
            *(_serialize_records(i, section) for i, section in enumerate(sections)),
        ]
    )
    staging = Folder(spark, scratch_folder(spark, "dashboard"))
    sorted_lines = lines.repartition(1).sortWithinPartitions("member_no", "line_no")
    sorted_lines.select("line").write.option("maxRecordsPerFile", 0).text(
        staging.path, "none"
    )

    (part_file,) = staging.names()
    target = Folder(spark, folder)
    target.publish(staging.child(part_file), DOCUMENT_NAME)
    return target.child(DOCUMENT_NAME)


def _record_schema(section: DocumentSection) -> StructType:
    return StructType(
        [
            StructField(name, StringType() if dtype == "string" else DoubleType())
            for name, dtype in section.rows.dtypes
        ]
    )


def _flatten_section(section: DocumentSection) -> Column:
    """Flatten the section's column into an array with one struct per field value."""

    def unpivot_record(record: Column, index: Column) -> Column:
        null = lit(None)
        return array(
            [
                struct(
                    lit(section.name).alias("dataset"),
                    (index + 1).alias("record_no"),
                    lit(name).alias("field_name"),
                    (record[name] if is_text else null)
                    .cast("string")
                    .alias("text_value"),
                    (null if is_text else record[name])
                    .cast("double")
                    .alias("number_value"),
                )
                for name, is_text in is_text_by_field.items()
            ]
        )

    is_text_by_field = {name: dtype == "string" for name, dtype in section.rows.dtypes}
    records = col(section.name) if section.order else array(section.name)
    return flatten(transform(records, unpivot_record))


def read_document(
    spark: SparkSession, sections: Sequence[DocumentSection], path: str
) -> DataFrame:
    """Read a document in long format, one row per value, so documents are easy to compare."""
    schema = StructType()
    for section in sections:
        record_schema = _record_schema(section)
        schema.add(
            section.name, ArrayType(record_schema) if section.order else record_schema
        )
    document = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    return document.select(
        inline(concat(*[_flatten_section(section) for section in sections]))
    )
