"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import io
import math
import re
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb

from loanlens import catalog
from loanlens.sources.schemas import SCHEMAS

_TYPE_ALIASES = {
    **dict.fromkeys(["int", "bigint", "hugeint"], "integer"),
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_reference_query(data_dir, query_name, *columns):
    """Run the named reference query and return its rows, optionally selecting only `columns`."""
    relation = connect(data_dir).sql(catalog.standalone_sql(query_name))
    return (relation.select(*columns) if columns else relation).fetchall()


def _sort_key(row):
    """Build a sort key with non-float values first, so rounding error cannot reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _sort_rows(rows):
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def fill_null_floats(row):
        return [
            math.inf if i in float_indices and value is None else value
            for i, value in enumerate(row)
        ]

    return sorted(rows, key=lambda row: _sort_key(fill_null_floats(row)))


def _values_equal(left, right):
    numeric_types = (int, float, Decimal)
    if float in (type(left), type(right)) and all(
        isinstance(v, numeric_types) for v in (left, right)
    ):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and (
            actual_row == expected_row
            or all(map(_values_equal, actual_row, expected_row))
        )
        assert rows_match, f"\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_type(data_type):
    """Normalize a type name, ignoring width: the engines widen sums differently but keep scale."""
    name = re.sub(r"decimal\(\d+,", "decimal(", str(data_type).lower())
    return _TYPE_ALIASES.get(name, name)


def assert_matches_sql(df, connection, sql):
    """Assert that `df` has the same column names, normalized types and rows as the SQL result."""
    expected = connection.sql(sql)
    expected_schema = list(zip(expected.columns, map(_normalize_type, expected.types)))
    assert [
        (name, _normalize_type(data_type)) for name, data_type in df.dtypes
    ] == expected_schema
    assert_same_rows(df.collect(), expected.fetchall())


def column(df, name, order_by=None):
    """Collect a column into a list, sorted by `order_by` or, by default, the column itself."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]


def get_final_plan(df):
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]
