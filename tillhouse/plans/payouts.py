"""Build the payouts that the refund jobs append for refunded orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import as_money
from tillhouse.functions.payloads import to_payload
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.order_state import event_sort_key

COMPLETED = "completed"
"""The status of a payout that has been made."""


def filter_completed_payouts(payouts: DataFrame) -> DataFrame:
    """Return completed payouts, which are deducted from revenue."""
    return payouts.filter(F.col("status") == COMPLETED)


def unpaid_refunds(events: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return refunded orders that have no payout yet, with the refund's ``event_date`` and ``cause``.

    Only an order's first ``refunded`` event is used. Its cause is the latest preceding ``cancelled`` or ``returned``
    event, regardless of any other events in between.
    """
    valid_events = events.filter(F.col("event_time").isNotNull()).select(
        "order_id", "status", "event_time", "status_event_id"
    )
    refunds = (
        valid_events.filter(F.col("status") == "refunded")
        .groupBy("order_id")
        .agg(F.min(event_sort_key()).alias("refund"))
        .join(payouts.select("order_id").distinct(), "order_id", "left_anti")
    )
    return (
        lookup_join(
            valid_events.filter(F.col("status").isin("cancelled", "returned")),
            refunds,
            "order_id",
            "inner",
        )
        .filter(event_sort_key() < F.col("refund"))
        .groupBy("order_id", F.col("refund.event_time").alias("event_date"))
        .agg(F.max(event_sort_key("status"))["status"].alias("cause"))
    )


def build_cancellation_payouts(
    pending_refunds: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build payouts for the cancelled orders from ``unpaid_refunds``. A cancellation refunds the full order total."""
    return (
        pending_refunds.filter(F.col("cause") == "cancelled")
        .join(orders, "order_id")
        .select(
            "order_id",
            F.lit("refund").alias("event_type"),
            "event_date",
            F.col("total").alias("refund_amount"),
            F.lit("customer_cancelled").alias("reason"),
            F.lit(COMPLETED).alias("status"),
        )
    )


def build_return_payouts(
    pending_refunds: DataFrame, items: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build payouts for the returned orders from ``unpaid_refunds``, each with a JSON array of its returned lines.

    Each requested line is refunded once, for its full quantity at its unit price. Discount, tax and shipping are
    ignored, so the refund can exceed what the buyer paid. The reason comes from the order's first return request.
    """
    first_requests = requests.groupBy("order_item_id").agg(
        F.min(F.struct("request_id", "reason")).alias("request")
    )
    requested_lines = (
        lookup_join(
            items,
            pending_refunds.filter(F.col("cause") == "returned"),
            "order_id",
            "inner",
        )
        .filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .join(first_requests, "order_item_id")
        .withColumn("refund_amount", F.col("unit_price") * F.col("quantity"))
    )
    line = F.struct(
        "product_id",
        "product_name",
        "product_category",
        "quantity",
        "unit_price",
        "refund_amount",
    )
    # The array is a single value in the payout row, so collect_list only gathers one unpaid order's returned lines.
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("order_item_id", line.alias("line")))
    )["line"]
    return requested_lines.groupBy(
        "order_id", F.lit("return").alias("event_type"), "event_date"
    ).agg(
        F.count("*").alias("line_count"),
        as_money(F.sum("refund_amount")).alias("refund_amount"),
        F.min("request")["reason"].alias("reason"),
        F.lit(COMPLETED).alias("status"),
        to_payload(sorted_lines).alias("returned_items"),
    )
