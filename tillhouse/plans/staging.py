"""Staging models that derive a date, an hour and a timestamp rounded to the second from each raw table's time column.

Staging never filters or merges rows. Date and hour come from the unrounded timestamp, so 23:59:59.5 keeps its date and
hour 23 even though it rounds up to the next midnight. Models are defined as SQL expressions so that one definition
serves as both a DataFrame transformation and a catalog view.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.payloads import json_object_sql
from tillhouse.functions.times import round_to_second_sql
from tillhouse.sources.schemas import ORDER_ITEMS


@dataclass(frozen=True)
class StagingModel:
    """A projection of a raw table: ``columns``, then ``load_timestamp``, then the optional ``stamp`` timestamp."""

    name: str
    source: str
    columns: tuple[str, ...]
    stamp: str | None = None
    payload_keys: tuple[str, ...] = ()
    """Keys of the ``parameters`` JSON payload that ``columns`` can reference as ``payload.<key>``."""

    def apply(self, raw_df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Apply the model to raw rows. ``load_timestamp`` is the query time unless ``load_time`` is given."""
        return raw_df.selectExpr(*self._inputs()).selectExpr(*self._outputs(load_time))

    def select_sql(self, table: str, load_time: datetime | None = None) -> str:
        """Build the SQL query equivalent to ``apply`` for a catalog table."""
        return f"SELECT {', '.join(self._outputs(load_time))} FROM (SELECT {', '.join(self._inputs())} FROM {table})"

    def _inputs(self) -> list[str]:
        return (
            ["*", f"{json_object_sql('parameters', self.payload_keys)} AS payload"]
            if self.payload_keys
            else ["*"]
        )

    def _outputs(self, load_time: datetime | None) -> list[str]:
        load_time_sql = (
            f"TIMESTAMP_NTZ '{load_time.isoformat(' ')}'"
            if load_time
            else "localtimestamp()"
        )
        return [
            *self.columns,
            f"{round_to_second_sql(load_time_sql)} AS load_timestamp",
            *([self.stamp] if self.stamp else []),
        ]


def _date_and_hour_exprs(time_col: str, prefix: str) -> tuple[str, str]:
    return (
        f"CAST({time_col} AS DATE) AS {prefix}_date",
        f"hour({time_col}) AS {prefix}_hour",
    )


def _rounded_timestamp_expr(time_col: str, alias: str = "event_timestamp") -> str:
    return f"{round_to_second_sql(time_col)} AS {alias}"


STG_LOGIN_EVENTS = StagingModel(
    "stg_login_events",
    "login_events",
    (
        "event_id",
        *_date_and_hour_exprs("event_time", "event"),
        "user_id",
        "session_id",
        "status",
        "ip_address",
        "payload.device_type AS device_type",
        "payload.app_version AS app_version",
        "payload.country AS country",
        "payload.login_method AS login_method",
        "payload.os AS operating_system",
        "payload.mac_address AS mac_address",
    ),
    _rounded_timestamp_expr("event_time"),
    payload_keys=(
        "device_type",
        "app_version",
        "country",
        "login_method",
        "os",
        "mac_address",
    ),
)

STG_SIGNUP_EVENTS = StagingModel(
    "stg_signup_events",
    "signup_events",
    (
        "signup_id",
        "user_id",
        *_date_and_hour_exprs("event_time", "signup"),
        "signup_method",
        "email",
        "first_name",
        "last_name",
        "concat(first_name, ' ', last_name) AS full_name",
        "address",
        "country",
        "city",
        "state",
        "postal_code",
    ),
    _rounded_timestamp_expr("event_time"),
)

STG_SESSION_EVENTS = StagingModel(
    "stg_session_events",
    "session_events",
    (
        "event_id",
        *_date_and_hour_exprs("event_time", "session"),
        "user_id",
        "session_id",
        "event_type",
        "parameters",
    ),
    _rounded_timestamp_expr("event_time"),
)

STG_ORDERS = StagingModel(
    "stg_orders",
    "shop_orders",
    (
        "order_id",
        *_date_and_hour_exprs("order_date", "order"),
        "user_id",
        "session_id",
        "subtotal",
        "discount_amount",
        "tax",
        "shipping",
        "total",
    ),
    _rounded_timestamp_expr("order_date"),
)

STG_ORDER_ITEMS = StagingModel(
    "stg_order_items", "order_items", tuple(ORDER_ITEMS.columns)
)

STG_PRODUCTS = StagingModel(
    "stg_products",
    "products",
    (
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_brand",
    ),
    _rounded_timestamp_expr("created_at", "created_timestamp"),
)

STG_ORDER_STATUS_EVENTS = StagingModel(
    "stg_order_status_events",
    "order_status_events",
    (
        "status_event_id",
        *_date_and_hour_exprs("event_time", "order_status"),
        "order_id",
        "status",
        "tracking_number",
        "carrier",
        "notes",
    ),
    _rounded_timestamp_expr("event_time"),
)

STG_REFUND_RETURN_EVENTS = StagingModel(
    "stg_refund_return_events",
    "refund_return_events",
    (
        "event_id",
        *_date_and_hour_exprs("event_date", "refund_return"),
        "order_id",
        "event_type",
        "refund_amount",
        "returned_items",
        "reason",
        "status",
    ),
    _rounded_timestamp_expr("event_date"),
)

STAGING_MODELS = (
    STG_LOGIN_EVENTS,
    STG_SIGNUP_EVENTS,
    STG_SESSION_EVENTS,
    STG_ORDERS,
    STG_ORDER_ITEMS,
    STG_PRODUCTS,
    STG_ORDER_STATUS_EVENTS,
    STG_REFUND_RETURN_EVENTS,
)
