"""Build the warehouse models: staging views and their downstream marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.jobs.parallel import run_in_parallel
from tillhouse.jobs.product_snapshot import write_snapshot
from tillhouse.jobs.views import publish_staging_view
from tillhouse.plans.clickstream import deduplicate_retries
from tillhouse.plans.dimensions import calendar_dimension, user_dimension
from tillhouse.plans.facts import order_line_facts, user_day_facts
from tillhouse.plans.inventory import count_rows
from tillhouse.plans.staging import STAGING_MODELS
from tillhouse.sources.warehouse import MARTS_NAMESPACE, STAGING_NAMESPACE, Warehouse

VIEWS = {model.name: model for model in STAGING_MODELS}
DIMENSION_INPUTS = {
    "dim_date": (),
    "dim_user": ("stg_signup_events", "stg_login_events", "stg_orders"),
    "dim_product": ("stg_products", "stg_order_items", "stg_orders"),
}
MODELS = (*VIEWS, *DIMENSION_INPUTS)


def build_models(
    warehouse: Warehouse,
    select: Sequence[str] = MODELS,
    clock: datetime | None = None,
    run_date: date | None = None,
) -> dict[str, DataFrame]:
    """Build the selected models and their upstream views, and return each selected view or table by name.

    ``dim_date`` and ``dim_user`` are fully refreshed. The snapshot for ``run_date``, which defaults to the date of
    ``clock``, is upserted into ``dim_product``. Without a ``clock``, the views use the current time at query time.
    """
    if unknown := [name for name in select if name not in MODELS]:
        raise ValueError(f"Unknown models {unknown}; choose from {', '.join(MODELS)}.")
    today = (clock or datetime.now()).date()
    run_date = run_date or today
    dimensions = [name for name in DIMENSION_INPUTS if name in select]
    required_models = set(select).union(
        *[DIMENSION_INPUTS[name] for name in dimensions]
    )
    views = {
        name: publish_staging_view(warehouse, model, clock)
        for name, model in VIEWS.items()
        if name in required_models
    }

    def build_dimension(name: str) -> DataFrame:
        if name == "dim_date":
            return warehouse.replace_table(
                MARTS_NAMESPACE, name, calendar_dimension(warehouse.spark)
            )
        if name == "dim_user":
            inputs = [views[view] for view in DIMENSION_INPUTS[name]]
            return warehouse.replace_table(
                MARTS_NAMESPACE, name, user_dimension(*inputs, today)
            )
        # This applies the staging models to a single day's rows; reading the views would scan the full history.
        return write_snapshot(warehouse, run_date)

    tables = run_in_parallel(
        warehouse.spark, *[partial(build_dimension, name) for name in dimensions]
    )
    built_models = views | dict(zip(dimensions, tables))
    return {name: built_models[name] for name in select}


def describe_models(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model with its layer, materialization and row count."""
    is_view = F.col("table_name").isin(*VIEWS)
    return count_rows(models).select(
        F.col("table_name").alias("model"),
        F.when(is_view, STAGING_NAMESPACE).otherwise(MARTS_NAMESPACE).alias("layer"),
        F.when(is_view, "view").otherwise("table").alias("materialization"),
        "row_count",
    )


def rebuild_order_line_facts(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Fully refresh and return ``fact_order_lines``, using order statuses at ``as_of`` (default: now)."""
    source_tables = (
        "order_items",
        "shop_orders",
        "products",
        "signup_events",
        "order_status_events",
    )
    facts = order_line_facts(
        *[warehouse.raw(name).read() for name in source_tables], as_of or datetime.now()
    )
    return warehouse.replace_table(MARTS_NAMESPACE, "fact_order_lines", facts)


def rebuild_user_day_facts(warehouse: Warehouse) -> DataFrame:
    """Fully refresh and return ``fact_user_days``."""
    source_tables = (
        "login_events",
        "session_events",
        "shop_orders",
        "refund_return_events",
    )
    facts = user_day_facts(*[warehouse.raw(name).read() for name in source_tables])
    return warehouse.replace_table(MARTS_NAMESPACE, "fact_user_days", facts)


def rebuild_clean_clickstream(warehouse: Warehouse) -> DataFrame:
    """Fully refresh and return ``clean_session_events``, the clickstream with retries deduplicated."""
    events = warehouse.raw("session_events").read()
    return warehouse.replace_table(
        MARTS_NAMESPACE, "clean_session_events", deduplicate_retries(events)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight staging views and three dimensions, and return each model's row count."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return describe_models(
        build_models(warehouse, clock=defaults.RUN_TIME, run_date=defaults.SNAPSHOT_DAY)
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the user dimension: signup attributes, login engagement and purchase recency."""
    return build_models(
        Warehouse.sandbox(spark, data_dir), ["dim_user"], defaults.RUN_TIME
    )["dim_user"]


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the sales fact table."""
    return rebuild_order_line_facts(
        Warehouse.sandbox(spark, data_dir), defaults.RUN_TIME
    )


def fact_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the activity fact table: logins, browsing, orders and refunds per user and day."""
    return rebuild_user_day_facts(Warehouse.sandbox(spark, data_dir))


def dedupe_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the clickstream without the duplicates that retries and repeated loads wrote under new IDs."""
    return rebuild_clean_clickstream(Warehouse.sandbox(spark, data_dir))
