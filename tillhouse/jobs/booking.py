"""Create orders from clickstream purchase events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import to_calendar_date
from tillhouse.jobs.inserts import append_with_serial_keys
from tillhouse.plans.purchases import (
    build_order_headers,
    extract_purchase_events,
    explode_purchase_lines,
    find_unprocessed_purchases,
)
from tillhouse.sources.append_table import SOURCE_RECORD_COLUMN
from tillhouse.sources.files import RAW_NAMESPACE, ROW_DATE_COLUMN, read_table
from tillhouse.sources.schemas import TIMESTAMP_TYPE, TableSpec
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse

PURCHASE_LOG = TableSpec(
    "purchase_log",
    {
        "event_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "user_id": "string",
        "session_id": "string",
        "order_id": "string",
        "order_contents": "string",
    },
)


def get_pending_purchases(warehouse: Warehouse) -> DataFrame:
    """Return the purchases in the warehouse that have no order header yet.

    The clickstream is by far the largest table and purchases are a small fraction of it. Each load is therefore scanned
    once and its purchases are appended to a purchase log, so a nightly run reads only the new events.
    """
    events_table = warehouse.raw("session_events")
    purchase_log = warehouse.append_table(RAW_NAMESPACE, PURCHASE_LOG)
    processed_part_ids = set(purchase_log.part_ids())
    for part_id in events_table.part_ids():
        if f"from-{part_id}" not in processed_part_ids:
            purchase_log.append(
                extract_purchase_events(events_table.read_part(part_id)).hint(
                    "rebalance", "event_id"
                ),
                f"from-{part_id}",
            )
    return find_unprocessed_purchases(
        purchase_log.read(), warehouse.raw("shop_orders").read()
    )


def append_order_headers(
    warehouse: Warehouse, purchases_df: DataFrame, terms_df: DataFrame
) -> DataFrame:
    """Append a priced header for each purchase from ``get_pending_purchases``, and return the new headers."""
    return (
        warehouse.raw("shop_orders")
        .append(build_order_headers(purchases_df, terms_df))
        .drop(SOURCE_RECORD_COLUMN)
    )


def append_order_lines(warehouse: Warehouse, purchases_df: DataFrame) -> DataFrame:
    """Append order lines for purchases from ``get_pending_purchases`` that have none yet, and return the new lines."""
    items_table = warehouse.raw("order_items")
    without_lines_df = purchases_df.join(
        items_table.read().select("order_id").distinct(), "order_id", "left_anti"
    )
    lines_df = explode_purchase_lines(without_lines_df).withColumn(
        ROW_DATE_COLUMN, to_calendar_date("event_time")
    )
    return append_with_serial_keys(
        items_table, pin(lines_df), ["event_id", "position"]
    ).drop(SOURCE_RECORD_COLUMN)


def book_purchases(warehouse: Warehouse, terms_df: DataFrame) -> DataFrame:
    """Write the order lines and headers for all pending purchases, and return the new headers.

    A header marks its purchase as processed, so lines are written first: if a run fails in between, the next completes it.
    """
    purchases_df = pin(get_pending_purchases(warehouse))
    append_order_lines(warehouse, purchases_df)
    return append_order_headers(warehouse, purchases_df, terms_df)


def book_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and store the purchases that have no order yet, and return the new headers."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return append_order_headers(
        warehouse,
        get_pending_purchases(warehouse),
        read_table(spark, data_dir, "checkout_terms"),
    )


def book_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines of the purchases that have no order yet, and return the new lines."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return append_order_lines(warehouse, get_pending_purchases(warehouse))
