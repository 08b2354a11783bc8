"""Import historical raw data into a warehouse, partitioned by day."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_calendar_date
from tillhouse.jobs.parallel import run_in_parallel
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import ROW_DATE_COLUMN, read_raw_tables
from tillhouse.sources.schemas import ORDER_ITEMS, RAW_TABLES, TableSpec
from tillhouse.sources.warehouse import Warehouse

IMPORT_LOAD_ID = "imported"


def import_history(warehouse: Warehouse, data_dir: str) -> None:
    """Import each raw table in ``data_dir`` as the initial load of a warehouse that has no history.

    A table is committed only after its written row count is verified against the source. Tables that are already
    imported are skipped, so an interrupted import can be resumed by rerunning it.
    """
    if warehouse.history_dir or any(
        set(warehouse.raw(spec.name).part_ids()) - {IMPORT_LOAD_ID}
        for spec in RAW_TABLES
    ):
        raise ValueError(
            f"History can only be imported into an empty warehouse, and {warehouse.root} is none."
        )
    source_tables = read_raw_tables(warehouse.spark, data_dir)

    def copy_table(spec: TableSpec) -> None:
        df = source_tables[spec.name]
        if spec is ORDER_ITEMS:
            order_dates_df = source_tables["shop_orders"].select(
                "order_id", to_calendar_date("order_date").alias(ROW_DATE_COLUMN)
            )
            df = lookup_join(df, order_dates_df, "order_id")
        warehouse.raw(spec.name).append(
            df,
            IMPORT_LOAD_ID,
            expected_rows=source_tables[spec.name].count(),
            in_day_folders=True,
        )

    run_in_parallel(
        warehouse.spark, *[partial(copy_table, spec) for spec in RAW_TABLES]
    )


def summarize_imported_days(warehouse: Warehouse) -> DataFrame:
    """Return the imported row count and key range per table and day. Null dates form their own group."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        key_bounds = {"first_key": F.min(spec.key), "last_key": F.max(spec.key)}
        return (
            warehouse.raw(spec.name)
            .read_with_days(IMPORT_LOAD_ID)
            .groupBy(F.lit(spec.name).alias("table_name"), ROW_DATE_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                *[
                    bound.cast("string").alias(name)
                    for name, bound in key_bounds.items()
                ],
            )
        )

    return reduce(DataFrame.union, map(summarize_table, RAW_TABLES))


def import_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all raw tables and return a summary per table and day."""
    warehouse = Warehouse.sandbox(spark)
    import_history(warehouse, data_dir)
    return summarize_imported_days(warehouse)
