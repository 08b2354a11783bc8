"""Table path resolution and Parquet readers.

In a data folder, the table ``name`` is the Parquet file or folder ``name.parquet``. A warehouse folder contains a
marker file pointing to the data folder that seeded it, and one folder per subsequent load under ``raw/name``. Both
loads and history can be partitioned by date, in folders named ``row_date=YYYY-MM-DD``.
"""

from collections.abc import Collection
from datetime import date
from functools import cache, reduce
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import to_calendar_date
from tillhouse.sources import folders
from tillhouse.sources.schemas import RAW_TABLES, TABLES, TableSpec

RAW_NAMESPACE = "raw"
HISTORY_MARKER_FILE = "_HISTORY"
ROW_DATE_COLUMN = "row_date"

DateRange = tuple[date, date]
"""Start and end dates, both inclusive."""

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
"""The placeholder that Spark uses in folder names for a null partition value."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def find_table_path(spark: SparkSession, data_dir: str | None, name: str) -> str | None:
    """Return the path of the table ``name``, or None if ``data_dir`` is unset or does not contain it."""
    return (
        path
        if data_dir and folders.exists(spark, path := get_table_path(data_dir, name))
        else None
    )


@cache
def _parse_column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _parse_column_types(schema).items()
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read zero or more Parquet paths, dropping any partition columns that are not in ``schema``."""
    if not paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(*paths)
    schema_columns = list(_parse_column_types(schema))
    return df if df.columns == schema_columns else df.select(schema_columns)


def read_loads(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read zero or more loads, whether or not they are partitioned by date."""
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_df(spark, schema)
    )


def _list_partition_paths(
    spark: SparkSession, load_path: str, days: DateRange, with_undated: bool
) -> list[str]:
    """List a load's partitions within ``days``, its unpartitioned files and, optionally, its null partition."""
    start_date, end_date = map(date.isoformat, days)
    patterns = [
        f"{ROW_DATE_COLUMN}={commonprefix([start_date, end_date])}*",
        "*.parquet",
        *[f"{ROW_DATE_COLUMN}={_NULL_PARTITION_VALUE}"] * with_undated,
    ]
    dates_by_path = {
        path: path.rpartition("=")[2]
        for path in folders.glob_paths(spark, f"{load_path}/{{{','.join(patterns)}}}")
    }
    return [
        path
        for path, row_date in dates_by_path.items()
        if path.endswith((".parquet", _NULL_PARTITION_VALUE))
        or start_date <= row_date <= end_date
    ]


def read_with_history(
    spark: SparkSession,
    spec: TableSpec,
    history_path: str | None,
    load_paths: Collection[str],
    days: DateRange | None = None,
) -> DataFrame:
    """Read the union of a table's history and loads. If ``days`` is given, filter to it and prune other partitions.

    Tables without a time column can only be filtered on ``row_date``, so all rows with an unknown date are included.
    """
    dfs = [spark.read.schema(spec.schema).parquet(history_path)] if history_path else []
    if days:
        paths = [
            path
            for load_path in load_paths
            for path in _list_partition_paths(
                spark, load_path, days, with_undated=not spec.time
            )
        ]
        is_in_range = to_calendar_date(ROW_DATE_COLUMN).between(*days)
        is_undated = F.isnull(ROW_DATE_COLUMN)
        history_filter = is_in_range if spec.time else is_in_range | is_undated
        dfs = [
            df.filter(history_filter) if ROW_DATE_COLUMN in df.columns else df
            for df in dfs
        ]
        if paths or not history_path:
            dfs.append(
                read_loads(
                    spark, f"{spec.schema}, {ROW_DATE_COLUMN} date", *paths
                ).filter(is_in_range | is_undated)
            )
    elif load_paths or not history_path:
        dfs.append(read_loads(spark, spec.schema, *load_paths))
    schema_columns = list(spec.columns)
    combined_df = reduce(
        DataFrame.union,
        [
            df if df.columns == schema_columns else df.select(schema_columns)
            for df in dfs
        ],
    )
    return (
        combined_df.filter(to_calendar_date(spec.time).between(*days))
        if days and spec.time
        else combined_df
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: DateRange | None = None
) -> DataFrame:
    """Read one table, optionally filtered to ``days``. If ``data_dir`` is a warehouse, read from its raw layer."""
    history_dir = folders.read_line(spark, f"{data_dir}/{HISTORY_MARKER_FILE}")
    if history_dir is None:
        return read_with_history(
            spark, TABLES[name], get_table_path(data_dir, name), [], days
        )
    load_paths = folders.completed(spark, f"{data_dir}/{RAW_NAMESPACE}/{name}")
    return read_with_history(
        spark, TABLES[name], find_table_path(spark, history_dir, name), load_paths, days
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all eight raw tables into a dict keyed by table name."""
    return {spec.name: read_table(spark, data_dir, spec.name) for spec in RAW_TABLES}
