"""Maintain ``dim_product``, the daily snapshot of the product catalog with actual selling prices."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.functions.money import MONEY
from tillhouse.plans.dimensions import product_snapshots
from tillhouse.plans.staging import STG_ORDER_ITEMS, STG_ORDERS, STG_PRODUCTS
from tillhouse.sources.files import read_table
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse

log = logging.getLogger(__name__)

RESTATED_DAYS = 8

_SCHEMA = (
    "product_id string, product_category string, product_brand string, product_name string, "
    f"product_price {MONEY}, date_key date"
)


def snapshot_table(warehouse: Warehouse) -> CopyOnWriteTable:
    """Return the ``dim_product`` table, keyed by product and date and partitioned by date."""
    return warehouse.keyed_table(
        MARTS_NAMESPACE,
        "dim_product",
        _SCHEMA,
        ["product_id", "date_key"],
        partition_by="date_key",
    )


def backfill_snapshots(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    catalog: DataFrame | None = None,
) -> int:
    """Upsert the snapshots from ``start_date`` through ``end_date`` and return the number of days processed.

    The whole range runs as one job with a single merge. Where orders and order lines are partitioned by day, only
    partitions in the range are read. Pass ``catalog`` to restate the range from a revised catalog instead of the
    stored one; products missing from it keep their existing rows.
    """
    products = STG_PRODUCTS.apply(
        warehouse.raw("products").read() if catalog is None else catalog
    )
    items = STG_ORDER_ITEMS.apply(
        warehouse.raw("order_items").read((start_date, end_date))
    )
    orders = STG_ORDERS.apply(warehouse.raw("shop_orders").read((start_date, end_date)))
    snapshot_table(warehouse).merge(
        product_snapshots(products, items, orders, start_date, end_date)
    )
    num_days = max(0, (end_date - start_date).days + 1)
    log.info(
        "dim_product: %d days processed, %s through %s", num_days, start_date, end_date
    )
    return num_days


def write_snapshot(warehouse: Warehouse, run_date: date | None = None) -> DataFrame:
    """Upsert the snapshot for ``run_date`` (default: today) and return the full table."""
    run_date = run_date or date.today()
    backfill_snapshots(warehouse, run_date, run_date)
    return snapshot_table(warehouse).read()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the product snapshot for a single day."""
    return write_snapshot(Warehouse.sandbox(spark, data_dir), defaults.SNAPSHOT_DAY)


def dim_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the product snapshots for the shop's full history."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    backfill_snapshots(warehouse, defaults.HISTORY_START, defaults.RUN_DAY)
    return snapshot_table(warehouse).read()


def dim_product_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through the day before the run date, then restate the eight days ending on it from the revised catalog."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    backfill_snapshots(
        warehouse, defaults.HISTORY_START, defaults.RUN_DAY - timedelta(days=1)
    )
    restatement_start = defaults.RUN_DAY - timedelta(days=RESTATED_DAYS - 1)
    backfill_snapshots(
        warehouse,
        restatement_start,
        defaults.RUN_DAY,
        read_table(spark, data_dir, "products_revised"),
    )
    return snapshot_table(warehouse).read()
