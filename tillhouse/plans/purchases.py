"""Transform purchase events into the priced orders and order lines that the booking jobs append."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    NUMBER_PATTERN,
    TAX_RATE,
    as_money,
    parse_decimal,
    calculate_tax,
    round_to_cents,
)
from tillhouse.functions.payloads import parse_json_array
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans.clickstream import events_of_type, with_click_fields
from tillhouse.sources.schemas import PURCHASED_LINE_FIELDS

# Compute amounts in wide decimal types and downcast last, so an overflow in one amount does not affect the others.
_WIDE_PRICE_TYPE = "decimal(18,2)"
_WIDE_SUM_TYPE = "decimal(33,2)"


def extract_purchase_events(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-empty ``order_id``, extracting it and ``order_contents`` as strings."""
    purchases = with_click_fields(
        events_of_type(events, "purchase"), "order_id", "order_contents"
    )
    return purchases.filter(F.col("order_id") != "").drop("event_type", "parameters")


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the first event per order from ``extract_purchase_events``; later events are retries."""
    purchase = F.struct(
        "event_id", "event_time", "user_id", "session_id", "order_contents"
    )
    first_events = purchases.groupBy("order_id").agg(
        F.min_by(purchase, "event_id").alias("purchase")
    )
    return first_events.select("order_id", "purchase.*")


def find_unprocessed_purchases(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the valid, unprocessed events from ``extract_purchase_events``, with their parsed ``lines``.

    An order's first event qualifies if the order is not stored yet and the event has at least one line, each with an
    integer quantity and a numeric price. Events are selected by ID alone to avoid shuffling existing orders' lines.
    """
    first_events = purchases.groupBy("order_id").agg(
        F.min("event_id").alias("event_id")
    )
    new_event_ids = first_events.join(
        orders.select("order_id"), "order_id", "left_anti"
    ).select("event_id")
    lines = parse_json_array(
        "order_contents", {**PURCHASED_LINE_FIELDS, "price": "string"}
    )
    # Wrap the parse in a generator (explode_outer) so that it runs once, and only for the selected events.
    unprocessed = filter_by_keys(purchases, new_event_ids).withColumn(
        "lines", F.explode_outer(F.array(lines))
    )
    all_lines_valid = F.forall(
        "lines",
        lambda line: line["quantity"].isNotNull() & line["price"].rlike(NUMBER_PATTERN),
    )
    typed_lines = F.transform(
        "lines",
        lambda line: line.withField(
            "price", parse_decimal(line["price"], _WIDE_PRICE_TYPE)
        ),
    )
    return (
        unprocessed.filter((F.size("lines") > 0) & all_lines_valid)
        .withColumn("lines", typed_lines)
        .drop("order_contents")
    )


def explode_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Explode purchases into order lines, keeping the event time and the ``event_id`` and ``position`` sort keys."""
    lines = purchases.select(
        "event_id",
        "event_time",
        "order_id",
        F.posexplode("lines").alias("position", "line"),
    )
    return lines.select(
        "event_id",
        "event_time",
        "position",
        "order_id",
        "line.product_id",
        "line.product_name",
        "line.product_category",
        "line.quantity",
        as_money(F.col("line.price")).alias("unit_price"),
        as_money(F.col("line.price") * F.col("line.quantity")).alias("line_total"),
    )


def build_order_headers(
    purchases: DataFrame, terms: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Build one order header per purchase, priced with its latest quote. A missing discount or shipping defaults to 0.

    The discount is subtracted from the subtotal, tax is charged on the remainder, and shipping is added untaxed.
    """
    quotes = terms.groupBy("order_id").agg(
        F.max_by(F.struct("discount_rate", "shipping"), "quote_id").alias("quote")
    )
    line_sum = F.aggregate(
        "lines",
        F.lit(0).cast(_WIDE_SUM_TYPE),
        lambda acc, line: (acc + line["price"] * line["quantity"]).try_cast(
            _WIDE_SUM_TYPE
        ),
    )
    subtotal = F.col("subtotal")
    discount = round_to_cents(
        subtotal * F.coalesce("quote.discount_rate", F.lit(Decimal(0)))
    )
    shipping = F.coalesce("quote.shipping", F.lit(Decimal(0)))
    tax = calculate_tax(subtotal - discount, tax_rate)
    return (
        purchases.withColumn("subtotal", line_sum)
        .join(quotes, "order_id", "left")
        .select(
            "order_id",
            F.col("event_time").alias("order_date"),
            "user_id",
            "session_id",
            as_money(subtotal).alias("subtotal"),
            as_money(discount).alias("discount_amount"),
            as_money(tax).alias("tax"),
            as_money(shipping).alias("shipping"),
            as_money(subtotal - discount + tax + shipping).alias("total"),
        )
    )
