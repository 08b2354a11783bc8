"""Helpers that derive test datasets from the sample tables."""

from __future__ import annotations

from pathlib import Path

import duckdb

from tillhouse.sources.schemas import TABLES, TIMESTAMP_TYPE, TableSpec

# Maps each column to the table whose most frequent value for that column is used as the hot key.
_HOT_KEY_SOURCE_TABLES = {
    "user_id": "shop_orders",
    "session_id": "shop_orders",
    "order_id": "order_items",
    "product_id": "order_items",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    connection = connect(source_dir)
    for name in TABLES:
        connection.execute(
            f"COPY (FROM {name} WHERE false) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)


def _skewed_column_sql(spec: TableSpec, column: str) -> str:
    if column == spec.key:
        return column
    expr = column
    if source_table := _HOT_KEY_SOURCE_TABLES.get(column):
        hot_key = f"(SELECT {column} FROM {source_table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
        expr = f"if(hash({spec.key} || 'hot {column}') % 3 = 0, {hot_key}, {column})"
    elif spec.columns[column] == TIMESTAMP_TYPE:
        expr = f"if(hash({spec.key} || 'tied') % 4 = 0, date_trunc('week', {column})::TIMESTAMP, {column})"
    return f"if(hash({spec.key} || 'null {column}') % 40 = 0, NULL, {expr}) AS {column}"


def write_skewed_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a skewed copy of every table.

    A third of the rows share a hot key, a quarter of the timestamps are truncated to the week to create ties, and
    extra nulls are injected.
    """
    connection = connect(source_dir)
    for name, spec in TABLES.items():
        columns = ", ".join(_skewed_column_sql(spec, column) for column in spec.columns)
        connection.execute(
            f"COPY (SELECT {columns} FROM {name}) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)
