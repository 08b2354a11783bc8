"""Publish the staging models as catalog views over the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.plans import staging
from tillhouse.sources.warehouse import STAGING_NAMESPACE, Warehouse


def publish_staging_view(
    warehouse: Warehouse, model: staging.StagingModel, clock: datetime | None = None
) -> DataFrame:
    """Create or replace a model's view and return it. The view reflects later loads without being rebuilt."""
    return warehouse.publish_view(
        STAGING_NAMESPACE,
        model.name,
        model.select_sql(warehouse.raw(model.source).name, clock),
    )


def _publish(
    spark: SparkSession, data_dir: str, model: staging.StagingModel
) -> DataFrame:
    return publish_staging_view(
        Warehouse.sandbox(spark, data_dir), model, defaults.RUN_TIME
    )


def stg_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the login view with date, hour and device attributes parsed from the payload."""
    return _publish(spark, data_dir, staging.STG_LOGIN_EVENTS)


def stg_signup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the signup view with date, hour and full name."""
    return _publish(spark, data_dir, staging.STG_SIGNUP_EVENTS)


def stg_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clickstream view with date and hour, leaving payloads unparsed."""
    return _publish(spark, data_dir, staging.STG_SESSION_EVENTS)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order header view with date and hour."""
    return _publish(spark, data_dir, staging.STG_ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order line view."""
    return _publish(spark, data_dir, staging.STG_ORDER_ITEMS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product catalog view."""
    return _publish(spark, data_dir, staging.STG_PRODUCTS)


def stg_order_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status log view with date and hour."""
    return _publish(spark, data_dir, staging.STG_ORDER_STATUS_EVENTS)


def stg_refund_return_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payout view with date and hour, leaving item lists unparsed."""
    return _publish(spark, data_dir, staging.STG_REFUND_RETURN_EVENTS)
