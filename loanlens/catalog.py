"""Registry of the library's queries and their reference SQL.

A package's queries are the public functions in its `queries` module. Its `sql` directory defines
their expected results under default settings in DuckDB SQL, written for readability rather than
scale. The tests validate the Spark implementations against this SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

PACKAGES = (
    "marts",
    "plans",
    "quality",
    "dashboard",
    "risk",
    "scoring",
    "exports",
    "streaming",
)

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a raw table directory."""
    registry = {}
    for package in PACKAGES:
        module = import_module(f"{__package__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name.

    A definition can select from another, or inline its SQL with `$name` to run it on other inputs.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (resources.files(__package__) / package / "sql").iterdir()
    }
    return {
        name: Template(sql).safe_substitute(templates)
        for name, sql in templates.items()
    }


@cache
def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    dependencies = []
    for table in _TABLE_NAME.findall(definitions()[name]):
        if table in definitions():
            dependencies += [*_resolve_dependencies(table), table]
    return list(dict.fromkeys(dependencies))


def standalone_sql(name: str) -> str:
    """Return a definition as one statement over the raw tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte} AS (\n{definitions()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
