"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.skew import MIN_SLICE_ROWS_KEY, SMALL_INPUT_BYTES_KEY
from tillhouse.sources.schemas import TABLES

LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_KEY: 10,
    SMALL_INPUT_BYTES_KEY: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
"""Forces large-input code paths on small data: disables broadcasts and lowers the hot-key threshold to a few dozen rows."""


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _convert(value, dtype: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return parse_timestamp(value)
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, dict | list) and pa.types.is_string(dtype):
        return json.dumps(value)
    return value


def _arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    converted = [
        {
            name: _convert(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(converted, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts.

    Omitted values are null. Timestamps and decimals may be given as strings, and JSON payloads as dicts or lists.
    """
    return spark.createDataFrame(_arrow_table(schema, rows), StructType.fromDDL(schema))


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Rows use the ``make_df`` format; omitted tables are empty."""
    for name, spec in TABLES.items():
        pq.write_table(
            _arrow_table(spec.schema, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def table(spark: SparkSession, name: str, *rows: tuple | Mapping) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return make_df(spark, TABLES[name].schema, rows)


def values(df: DataFrame, *columns) -> list:
    """Collect rows as sorted tuples, nulls last. Return scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, json_columns: Iterable[str] = ()
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floating-point columns are compared with a tolerance, and ``json_columns`` are normalized before comparison.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def normalize_rows(arrow_table: pa.Table) -> list[tuple[str, list]]:
        result = []
        for row in arrow_table.to_pylist():
            for name in json_columns:
                row[name] = row[name] and json.dumps(
                    json.loads(row[name], parse_int=float), sort_keys=True
                )
            floats = [row.pop(name) for name in float_columns]
            result.append((repr(row), floats))
        return sorted(result, key=lambda pair: pair[0])

    for (actual_repr, actual_floats), (expected_repr, expected_floats) in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        assert actual_repr == expected_repr
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9
        ), actual_repr


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, error: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Simulate a crash on the ``call``-th call to ``owner.method`` and assert that the block raises ``error``."""
    original, calls = getattr(owner, method), []

    def failing_method(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(owner, method, failing_method)
        yield
