"""Data quality checks for invariants that the raw tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import any_true, sum_or_zero
from tillhouse.functions.identifiers import (
    ORDER_ID_PATTERN,
    PRODUCT_ID_PATTERN,
    USER_ID_PATTERN,
    matches_pattern,
)
from tillhouse.functions.money import (
    MONEY_TOTAL,
    money_or_zero,
    money_sum,
    calculate_tax,
)
from tillhouse.plans.purchases import deduplicate_purchases, extract_purchase_events
from tillhouse.sources.files import read_raw_tables, read_tables

# check name: (child table, foreign key column, parent table with a column of the same name)
LINK_CHECKS = {
    "login_user": ("login_events", "user_id", "signup_events"),
    "event_session": ("session_events", "session_id", "login_events"),
    "order_session": ("shop_orders", "session_id", "session_events"),
    "item_order": ("order_items", "order_id", "shop_orders"),
    "item_product": ("order_items", "product_id", "products"),
    "status_order": ("order_status_events", "order_id", "shop_orders"),
    "refund_order": ("refund_return_events", "order_id", "shop_orders"),
}

# check name: (table, column, pattern that the entire value must match)
FORMAT_CHECKS = {
    "user_id_format": ("signup_events", "user_id", USER_ID_PATTERN),
    "order_id_format": ("shop_orders", "order_id", ORDER_ID_PATTERN),
    "product_id_format": ("products", "product_id", PRODUCT_ID_PATTERN),
}


def find_amount_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order and pricing rule where the stored amount is null or differs from the expected amount."""
    line_totals = items.groupBy("order_id").agg(
        F.sum("line_total").alias("stored_lines"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("priced_lines"),
    )
    discounted_subtotal = F.col("subtotal") - F.col("discount_amount")
    actual_and_expected = {
        "lines": (money_or_zero("stored_lines"), money_or_zero("priced_lines")),
        "subtotal": (F.col("subtotal"), money_or_zero("stored_lines")),
        "tax": (F.col("tax"), calculate_tax(discounted_subtotal)),
        "total": (
            F.col("total"),
            discounted_subtotal + F.col("tax") + F.col("shipping"),
        ),
    }
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            actual.cast(MONEY_TOTAL).alias("found_amount"),
            expected.cast(MONEY_TOTAL).alias("expected_amount"),
        )
        for name, (actual, expected) in actual_and_expected.items()
    ]
    return (
        orders.join(line_totals, "order_id", "left")
        .select("order_id", F.inline(F.array(*checks)))
        .filter(
            F.coalesce(F.col("found_amount") != F.col("expected_amount"), F.lit(True))
        )
    )


def reconcile_payouts(
    payouts: DataFrame, orders: DataFrame, status_events: DataFrame
) -> DataFrame:
    """Return one row per refunded or paid-out order, with its first discrepancy (or ``ok``) as ``finding``."""
    payout_rows = payouts.select(
        "order_id", "refund_amount", F.lit(True).alias("is_payout")
    )
    refunded_rows = status_events.filter(F.col("status") == "refunded").select(
        "order_id", F.lit(False).alias("is_payout")
    )
    refund_summary = (
        payout_rows.unionByName(refunded_rows, allowMissingColumns=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if("is_payout").alias("payouts"),
            money_sum("refund_amount").alias("paid_back"),
            any_true(~F.col("is_payout")).alias("is_refunded"),
        )
    )
    order_totals = orders.select(
        "order_id", F.col("total").alias("order_total"), F.lit(True).alias("is_known")
    )
    finding = (
        F.when(F.col("is_known").isNull(), "unknown_order")
        .when(F.col("payouts") == 0, "missing_payout")
        .when(~F.col("is_refunded"), "no_refunded_status")
        .when(F.col("payouts") > 1, "several_payouts")
        .when(F.col("paid_back") > F.col("order_total"), "exceeds_total")
        .otherwise("ok")
    )
    return refund_summary.join(order_totals, "order_id", "left").select(
        "order_id", "payouts", "paid_back", "order_total", finding.alias("finding")
    )


def reconcile_purchases(
    events: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per order whose purchase event, header and line items disagree, with the first ``finding``.

    The three tables should be consistent, but they are not written in a single transaction. Purchase events are
    deduplicated by order ID, keeping the first.
    """
    listed_line_count = F.json_array_length("order_contents")
    purchases = deduplicate_purchases(extract_purchase_events(events)).select(
        "order_id", "event_id", listed_line_count.alias("listed_lines")
    )
    headers = orders.select("order_id", F.lit(True).alias("has_header"))
    line_counts = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("stored_lines"))
    )
    finding = (
        F.when(
            F.col("has_header").isNull() & (F.col("stored_lines") > 0),
            "lines_without_header",
        )
        .when(F.col("has_header").isNull(), "not_booked")
        .when(F.col("stored_lines") == 0, "header_without_lines")
        .when(F.col("event_id").isNull(), "no_purchase_event")
        .when(
            ~F.col("listed_lines").eqNullSafe(F.col("stored_lines")),
            "line_count_differs",
        )
    )
    return (
        purchases.join(headers, "order_id", "full")
        .join(line_counts, "order_id", "full")
        .fillna(0, "stored_lines")
        .select(
            "order_id",
            "event_id",
            "listed_lines",
            "stored_lines",
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def check_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the checked, null and failed row counts for each foreign key and format check.

    The child and parent sides of all foreign keys go through a single aggregation by value, so hot keys are partially
    aggregated before the shuffle.
    """

    def select_values(
        check: str, table: str, column: str, is_checked: bool
    ) -> DataFrame:
        return tables[table].select(
            F.lit(check).alias("check_name"),
            F.col(column).alias("value"),
            F.lit(is_checked).alias("is_checked"),
        )

    fk_values = [
        select_values(check, table, column, is_checked)
        for check, (child, column, parent) in LINK_CHECKS.items()
        for table, is_checked in ((child, True), (parent, False))
    ]
    fk_results = (
        reduce(DataFrame.union, fk_values)
        .groupBy("check_name", "value")
        .agg(
            F.count_if("is_checked").alias("rows"),
            any_true(~F.col("is_checked")).alias("passes"),
        )
    )
    format_results = [
        select_values(check, table, column, True).select(
            "check_name", "value", F.lit(1), matches_pattern(F.col("value"), pattern)
        )
        for check, (table, column, pattern) in FORMAT_CHECKS.items()
    ]
    # Add a zero-count row per check so that checks on empty tables still appear in the report.
    placeholders = fk_results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*LINK_CHECKS, *FORMAT_CHECKS])),
        F.lit(None),
        F.lit(0),
        F.lit(True),
    )
    has_value = F.col("value").isNotNull()
    return (
        reduce(DataFrame.union, [fk_results, *format_results, placeholders])
        .groupBy("check_name")
        .agg(
            F.sum("rows").alias("rows_checked"),
            sum_or_zero(F.when(~has_value, F.col("rows"))).alias("null_rows"),
            sum_or_zero(F.when(has_value & ~F.col("passes"), F.col("rows"))).alias(
                "failed_rows"
            ),
        )
    )


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose amounts do not match their line items or the pricing rules."""
    return find_amount_mismatches(
        *read_tables(spark, data_dir, "shop_orders", "order_items")
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit refunds for missing, duplicate, unexpected and excessive payouts."""
    tables = read_tables(
        spark, data_dir, "refund_return_events", "shop_orders", "order_status_events"
    )
    return reconcile_payouts(*tables)


def purchase_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between purchase events, order headers and line items."""
    return reconcile_purchases(
        *read_tables(spark, data_dir, "session_events", "shop_orders", "order_items")
    )


def raw_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of orphaned foreign keys and malformed identifiers in the raw tables."""
    return check_integrity(read_raw_tables(spark, data_dir))
