"""Catalog views over stored tables, so SQL and BI users can query by name instead of by path."""

from __future__ import annotations

import hashlib

from pyspark.sql.types import StructType

from loanlens.storage.table import StoredTable

# Catalog schema for the external tables backing the views. These also contain superseded rows.
FILES_SCHEMA = "stored_files"


def _name(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{_name(key)} = {_sql_string_literal(value)}' for key, value in pairs)})"


def publish_view(table: StoredTable, schema: str, name: str) -> None:
    """Create or replace the persistent view `schema.name` over the table's current snapshot.

    Replacing a view is atomic, so its readers see consistent snapshots, as `StoredTable` readers
    do. Partition pruning still applies, and no data is copied.
    """
    spark = table.spark
    head = table.head()
    columns = table.read().schema
    partition_cols = ", ".join(
        map(_name, ["write", head.partition_by] if head.partition_by else ["write"])
    )
    table_ddl = (
        f"({StructType(list(columns)).add('write', 'string').toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_cols}) LOCATION {_sql_string_literal(table.folder.uri('data'))}"
    )
    digest = hashlib.sha256(table_ddl.encode()).hexdigest()[:16]
    external_table = f"{FILES_SCHEMA}.{_name(f'{name}_{digest}')}"
    for schema_name in (schema, FILES_SCHEMA):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_name(schema_name)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
    if head.folders:
        partition_specs = " ".join(map(_partition_spec, head.folders))
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")
    values = (
        "/".join(segment.partition("=")[2] for segment in f.split("/"))
        for f in head.folders
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(schema)}.{_name(name)} AS "
        f"SELECT {', '.join(map(_name, columns.names))} FROM {external_table} "
        f"WHERE concat_ws('/', {partition_cols}) IN ({', '.join(map(_sql_string_literal, values)) or 'NULL'})"
    )
