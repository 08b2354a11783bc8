"""Orchestrate the nightly jobs that update the raw layer and the product snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.jobs.booking import book_purchases
from tillhouse.jobs.feeds import load_feed
from tillhouse.jobs.parallel import run_in_parallel
from tillhouse.jobs.product_snapshot import backfill_snapshots, snapshot_table
from tillhouse.jobs.refunds import (
    find_unpaid_refunds,
    refund_cancellations,
    refund_returns,
)
from tillhouse.jobs.status import run_both_passes
from tillhouse.plans.inventory import count_rows
from tillhouse.sources.files import read_tables
from tillhouse.sources.schemas import PRODUCTS, RAW_TABLES
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse


def read_output_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current contents of the eight tables that the nightly run writes."""
    tables = {
        spec.name: warehouse.raw(spec.name).read()
        for spec in RAW_TABLES
        if spec is not PRODUCTS
    }
    return tables | {"dim_product": snapshot_table(warehouse).read()}


def run_nightly(
    warehouse: Warehouse,
    input_dir: str,
    run_time: datetime,
    snapshots_from: date = defaults.HISTORY_START,
) -> DataFrame:
    """Run the nightly jobs on the data in ``input_dir`` and return each table's row count before and after.

    Each job sees its upstream jobs' writes: a user's first login and signup can load in the same run, and a purchase
    is booked, placed and priced in the run that loads it. Jobs that share no table run in parallel. A failed job
    stops its downstream jobs and fails the run. Retrying with the same ``run_time`` produces the same tables as an
    uninterrupted run.

    Purchases can arrive months late, so the entire product snapshot history is refreshed by default.
    """
    spark = warehouse.spark
    inbound, checkout_terms, return_requests = read_tables(
        spark, input_dir, "inbound_records", "checkout_terms", "return_requests"
    )
    counts_before = dict(count_rows(read_output_tables(warehouse)).collect())

    def load_accounts() -> None:
        load_feed(warehouse, inbound, "login", run_time)
        load_feed(warehouse, inbound, "signup", run_time)

    def fulfil_orders() -> None:
        run_both_passes(warehouse, inbound, run_time)
        unpaid = pin(find_unpaid_refunds(warehouse))
        refund_cancellations(warehouse, unpaid)
        refund_returns(warehouse, return_requests, unpaid)

    def process_sales() -> None:
        load_feed(warehouse, inbound, "session", run_time)
        book_purchases(warehouse, checkout_terms)
        run_in_parallel(
            spark,
            fulfil_orders,
            lambda: backfill_snapshots(warehouse, snapshots_from, run_time.date()),
        )

    run_in_parallel(spark, load_accounts, process_sales)

    rows_before = F.create_map(
        *[F.lit(value) for entry in counts_before.items() for value in entry]
    )[F.col("table_name")]
    return count_rows(read_output_tables(warehouse)).select(
        "table_name",
        rows_before.cast("bigint").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline once and return the output tables' row counts before and after."""
    return run_nightly(Warehouse.sandbox(spark, data_dir), data_dir, defaults.RUN_TIME)
