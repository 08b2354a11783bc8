"""Live table of open carts: those that are non-empty and have not been purchased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import MONEY, MONEY_TOTAL
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.carts import cart_moves, cart_totals, active_cart_lines
from tillhouse.plans.clickstream import events_of_type
from tillhouse.sources.folded_table import MergeOnReadTable
from tillhouse.sources.schemas import TIMESTAMP_TYPE
from tillhouse.sources.scratch import materialize, create_temp_folder
from tillhouse.sources.warehouse import LIVE_NAMESPACE, Warehouse
from tillhouse.streaming.runner import create_foreach_batch_writer, replay_job

_CART_EVENTS_SCHEMA = (
    f"event_id bigint, session_id string, event_time {TIMESTAMP_TYPE}, user_id string, is_add boolean, product_id string, "
    f"quantity int, unit_price {MONEY}"
)

# An emptied or purchased cart is stored as a tombstone row with null totals.
_LATEST_CARTS_SQL = """
    SELECT session_id, cart.*
    FROM (
        SELECT session_id, max_by(struct(items_count, units, cart_total, last_added_at), version) AS cart
        FROM {changes} GROUP BY session_id
    )
    WHERE cart.items_count IS NOT NULL
"""


def get_open_carts_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table with one row per open cart."""
    schema = f"session_id string, items_count bigint, units bigint, cart_total {MONEY_TOTAL}, last_added_at {TIMESTAMP_TYPE}"
    return warehouse.folded_table(
        LIVE_NAMESPACE, "open_carts", schema, _LATEST_CARTS_SQL
    )


def get_cart_events_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the log of cart add and remove events. Compaction prunes the events of purchased sessions."""
    return warehouse.folded_table(
        LIVE_NAMESPACE,
        "cart_moves",
        _CART_EVENTS_SCHEMA,
        "SELECT * EXCEPT (version) FROM {changes}",
    )


def track_open_carts(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that maintains the ``open_carts`` table, deleting carts that are emptied or purchased.

    A late event can change what every subsequent remove event deleted, so a cart cannot be updated from aggregates
    alone. Each micro-batch appends its cart events to a narrow log exactly once. The log is then scanned once for the
    batch's unpurchased sessions, and only their events are sampled and replayed.
    """
    event_log = get_cart_events_table(warehouse)
    carts_table = get_open_carts_table(warehouse)
    distinct_sessions_sql = "SELECT DISTINCT session_id FROM {changes}"
    purchased_table = warehouse.folded_table(
        LIVE_NAMESPACE, "bought_sessions", "session_id string", distinct_sessions_sql
    )

    def exclude_purchased_sessions(cart_events: DataFrame) -> DataFrame:
        return lookup_join(
            cart_events, purchased_table.read(), "session_id", "left_anti"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        temp_folder = create_temp_folder(warehouse.spark)
        batch_events = materialize(batch, f"{temp_folder.path}/entries")
        purchased_table.merge(batch_events.filter(F.isnull("is_add")), batch_id)
        event_log.merge(
            batch_events.filter(F.isnotnull("is_add")),
            batch_id,
            prune=exclude_purchased_sessions,
        )
        batch_sessions = batch_events.select("session_id").distinct()
        open_sessions = batch_sessions.join(
            purchased_table.read_changes().join(
                batch_sessions, "session_id", "left_semi"
            ),
            "session_id",
            "left_anti",
        )
        cart_events = event_log.read().join(
            materialize(open_sessions, f"{temp_folder.path}/sessions"),
            "session_id",
            "left_semi",
        )
        carts = cart_totals(
            active_cart_lines(materialize(cart_events, f"{temp_folder.path}/moves"))
        )
        carts_table.merge(batch_sessions.join(carts, "session_id", "left"), batch_id)
        temp_folder.remove()

    purchases = events_of_type(events, "purchase").filter(
        F.col("session_id").isNotNull()
    )
    combined_events = cart_moves(events).unionByName(
        purchases.select("event_id", "session_id"), allowMissingColumns=True
    )
    return create_foreach_batch_writer(
        combined_events, warehouse, "open_carts", process_batch
    )


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clickstream and return the live table of open carts."""
    return get_open_carts_table(
        replay_job(spark, data_dir, track_open_carts, ["session_events"])
    ).read()
