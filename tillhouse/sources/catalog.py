"""Helpers for registering Parquet folders as tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if missing. Raise if it exists at another location, as it belongs to another warehouse."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
    )
    actual_location = spark.catalog.getDatabase(name).locationUri.rstrip("/")
    if location not in (actual_location, unquote(actual_location)):
        raise ValueError(
            f"The namespace {name} belongs to {actual_location}; give this warehouse a prefix of its own."
        )


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Create an external table over ``location`` if missing and recover its partitions. It does not own the files."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY (`{'`, `'.join(partition_by)}`)" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {quote_sql_string(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def set_table_location(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> DataFrame:
    """Point an unpartitioned external table at ``location``. The switch is atomic unless the schema changes."""
    if spark.catalog.tableExists(name):
        has_same_schema = (
            spark.table(name).schema.simpleString() == schema.simpleString()
        )
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}"
            if has_same_schema
            else f"DROP TABLE {name}"
        )
    register_external_table(spark, name, location, schema, [])
    return spark.table(name)
