"""Live tables of order status and sold prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import MONEY
from tillhouse.plans.dimensions import dated_order_lines
from tillhouse.plans.order_state import latest_status
from tillhouse.sources.folded_table import MergeOnReadTable
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.warehouse import LIVE_NAMESPACE, Warehouse
from tillhouse.streaming.runner import create_foreach_batch_writer, replay_job

_PRICE_KEYS = ["sale_date", "product_id", "unit_price"]

_LATEST_EVENTS_SQL = """
    SELECT order_id, newest.status_event_id, newest.status, newest.status_timestamp
    FROM (SELECT order_id, max(struct(status_timestamp, status_event_id, status)) AS newest FROM {changes} GROUP BY ALL)
"""


def get_order_state_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table of the latest status event for each order."""
    schema = "order_id string, status_event_id bigint, status string, status_timestamp timestamp_ntz"
    return warehouse.folded_table(
        LIVE_NAMESPACE, "order_state", schema, _LATEST_EVENTS_SQL
    )


def track_order_state(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains the ``order_state`` table. Out-of-order events never overwrite newer ones."""
    table = get_order_state_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_status(batch), batch_id)

    return create_foreach_batch_writer(events, warehouse, "order_state", process_batch)


def get_sold_prices_table(warehouse: Warehouse) -> CopyOnWriteTable:
    """Return the live table of line and unit counts per day, product and price, partitioned by month.

    ``last_batch`` is the ID of the last micro-batch that updated the row.
    """
    schema = f"sale_date date, product_id string, unit_price {MONEY}, line_count bigint, units bigint, last_batch bigint"
    return warehouse.keyed_table(
        LIVE_NAMESPACE,
        "sold_prices",
        schema,
        _PRICE_KEYS,
        F.trunc("sale_date", "month"),
    )


def _merge_counts_idempotently(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's counts to the stored counts, unless a row's ``last_batch`` shows they were already applied."""
    previous_counts = stored.select(
        *_PRICE_KEYS, F.struct("line_count", "units", "last_batch").alias("before")
    )
    is_already_applied = F.col("before.last_batch") >= F.col("last_batch")
    totals = {
        name: F.when(is_already_applied, 0).otherwise(F.col(name))
        + F.coalesce(F.col("before")[name], F.lit(0))
        for name in ("line_count", "units")
    }
    return batch.join(previous_counts, _PRICE_KEYS, "left").withColumns(totals)


def track_sold_prices(
    items: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that maintains the ``sold_prices`` table. Late order lines count toward their order date."""
    table = get_sold_prices_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            dated_order_lines(batch, orders, "unit_price", "quantity")
            .groupBy(_PRICE_KEYS)
            .agg(
                F.count("*").alias("line_count"), sum_or_zero("quantity").alias("units")
            )
        )
        table.merge(
            counts.withColumn("last_batch", F.lit(batch_id)), _merge_counts_idempotently
        )

    priced_items = items.filter(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
    )
    return create_foreach_batch_writer(
        priced_items.drop("product_name", "product_category"),
        warehouse,
        "sold_prices",
        process_batch,
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order status events and return the latest status of each order."""
    return get_order_state_table(
        replay_job(spark, data_dir, track_order_state, ["order_status_events"])
    ).read()


def stream_sold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order lines and return the live table of sold prices per product and day."""
    warehouse = replay_job(
        spark, data_dir, track_sold_prices, ["order_items"], ["shop_orders"]
    )
    return get_sold_prices_table(warehouse).read().drop("last_batch")
