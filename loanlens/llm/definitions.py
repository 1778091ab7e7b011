"""Reference SQL (DuckDB dialect) for the corpus queries that can be expressed in SQL."""

from importlib import resources


def _read_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


LINE_DEDUP_SQL = _read_sql("line_dedup")
SUBSTRING_DEDUP_SQL = _read_sql("substring_dedup")
