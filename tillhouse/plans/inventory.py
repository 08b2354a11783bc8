"""Post-load profiling reports for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordered import running_count, scan_groups
from tillhouse.sources.files import read_raw_tables, read_table
from tillhouse.sources.scratch import pin

EVENT_TYPE_COLUMNS = {
    "session_events": "event_type",
    "order_status_events": "status",
    "refund_return_events": "event_type",
}
"""The event type column of each event table."""


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its exact ``row_count``."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def count_event_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count events by table and raw event type. Each table's most frequent type has ``size_rank`` 1."""
    type_dfs = [
        df.select(
            F.lit(name).alias("source_table"),
            F.col(EVENT_TYPE_COLUMNS[name]).alias("event_kind"),
        )
        for name, df in tables.items()
    ]
    counts = pin(
        reduce(DataFrame.union, type_dfs)
        .groupBy("source_table", "event_kind")
        .agg(F.count("*").alias("events"))
    )
    sortable = counts.withColumns(
        {"rarity": -F.col("events"), "is_unnamed": F.col("event_kind").isNull()}
    )
    ranked = scan_groups(
        sortable,
        ["source_table"],
        ["rarity", "is_unnamed", "event_kind"],
        size_rank=running_count(),
    )
    return ranked.select(*counts.columns, F.col("size_rank").cast("int")).orderBy(
        "source_table", "size_rank"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each raw table."""
    return count_rows(read_raw_tables(spark, data_dir))


def event_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event counts by clickstream type, order status and payout type, most frequent first."""
    return count_event_types(
        {name: read_table(spark, data_dir, name) for name in EVENT_TYPE_COLUMNS}
    )
