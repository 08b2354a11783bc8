"""Create payouts for refunded orders. Orders that already have a payout are skipped, so the jobs are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inserts import append_with_serial_keys
from tillhouse.plans.payouts import (
    build_cancellation_payouts,
    build_return_payouts,
    unpaid_refunds,
)
from tillhouse.sources.files import read_table
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse


def find_unpaid_refunds(warehouse: Warehouse) -> DataFrame:
    """Return refunded orders with no payout. Each has a single cause, so both refund jobs can share the result."""
    return unpaid_refunds(
        warehouse.raw("order_status_events").read(),
        warehouse.raw("refund_return_events").read(),
    )


def _append_payouts(warehouse: Warehouse, payouts: DataFrame) -> DataFrame:
    materialized_payouts = pin(payouts)
    append_with_serial_keys(
        warehouse.raw("refund_return_events"), materialized_payouts, ["order_id"]
    )
    return materialized_payouts


def refund_cancellations(
    warehouse: Warehouse, unpaid: DataFrame | None = None
) -> DataFrame:
    """Append and return the missing payouts for cancelled orders. Pass ``unpaid`` to avoid recomputing unpaid refunds."""
    return _append_payouts(
        warehouse,
        build_cancellation_payouts(
            unpaid or find_unpaid_refunds(warehouse),
            warehouse.raw("shop_orders").read(),
        ),
    )


def refund_returns(
    warehouse: Warehouse, return_requests: DataFrame, unpaid: DataFrame | None = None
) -> DataFrame:
    """Append and return the missing payouts for returned orders, covering the order lines in ``return_requests``."""
    items = warehouse.raw("order_items").read()
    return _append_payouts(
        warehouse,
        build_return_payouts(
            unpaid or find_unpaid_refunds(warehouse), items, return_requests
        ),
    )


def cancellation_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay out the full order total for every unpaid cancellation refund."""
    return refund_cancellations(Warehouse.sandbox(spark, data_dir))


def return_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay out the value of the returned order lines for every unpaid return refund."""
    return refund_returns(
        Warehouse.sandbox(spark, data_dir),
        read_table(spark, data_dir, "return_requests"),
    )
