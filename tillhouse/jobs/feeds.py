"""Load inbound JSON records into the raw tables and quarantine those that fail validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.payloads import extract_nested_json, with_json_object
from tillhouse.jobs.inserts import append_with_serial_keys, fill_defaults, preview
from tillhouse.operators.constraints import (
    first_violation,
    cast_to_declared_type,
    value_violations,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.logins import distinct_users, first_logins
from tillhouse.sources.append_table import SOURCE_RECORD_COLUMN, AppendTable
from tillhouse.sources.files import RAW_NAMESPACE, read_table
from tillhouse.sources.schemas import FEEDS, INBOUND_RECORDS, JSON, TableSpec
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
LOADABLE_FEEDS = ("login", "signup", "session", "product")
"""Status notifications are not loaded directly; the status job applies the valid ones."""

REJECTED_RECORDS = TableSpec(
    "rejected_records", {**INBOUND_RECORDS.columns, "reason": "string"}
)


@dataclass(frozen=True)
class FeedLoadResult:
    """The result of ``load_feed``."""

    counts: dict[str, int]
    """Record count per outcome for this run."""
    outcomes: DataFrame
    """All of the feed's records processed by any run: ``record_id``, ``outcome`` and, if loaded, the stored row."""


def rejected_records(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table shared by all feeds, which holds each rejected record's body and reason."""
    return warehouse.append_table(RAW_NAMESPACE, REJECTED_RECORDS)


def validate_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each record into typed columns and add a rejection ``reason``, which is null for valid records.

    Missing keys become null, extra keys are ignored and strings are left unchanged.
    """
    columns = spec.supplied_columns
    parsed_df = with_json_object(records_df, "body", columns, "fields").select(
        "*", *[f"fields.{name}" for name in columns]
    )
    typed_values = [
        (
            extract_nested_json("body", name, F.col(name))
            if spec.columns[name] == JSON
            else cast_to_declared_type(spec, name)
        )
        for name in columns
    ]
    reason = first_violation(
        {"bad_json": F.col("fields").isNull(), **value_violations(spec)}
    )
    return parsed_df.select(
        *records_df.columns,
        reason.alias("reason"),
        *map(Column.alias, typed_values, columns),
    )


def _get_first_valid_records(validated_df: DataFrame, key: str) -> DataFrame:
    valid_df = validated_df.filter(F.col("reason").isNull() & F.col(key).isNotNull())
    return valid_df.groupBy(key).agg(F.min("record_id").alias("first_record"))


def _add_rejection_reason(
    validated_df: DataFrame, violations: dict[str, Column]
) -> DataFrame:
    return validated_df.withColumn(
        "reason", F.coalesce("reason", first_violation(violations))
    )


def validate_signups(
    validated_df: DataFrame, signups_df: DataFrame, logins_df: DataFrame
) -> DataFrame:
    """Accept only the first valid record for each user who has logged in and has no signup yet."""
    users_df = (
        _get_first_valid_records(validated_df, "user_id")
        .join(
            distinct_users(signups_df).withColumn("is_known", F.lit(True)),
            "user_id",
            "left",
        )
        .join(
            first_logins(logins_df).withColumn(
                "is_undated", F.col("first_login").isNull()
            ),
            "user_id",
            "left",
        )
    )
    violations = {
        "known_user": F.col("is_known"),
        "no_login": F.col("is_undated").isNull(),
        "duplicate": F.col("record_id") > F.col("first_record"),
    }
    return _add_rejection_reason(
        lookup_join(validated_df, users_df, "user_id"), violations
    )


def validate_listings(validated_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Accept only the first valid record for each product ID that is not in the catalog yet."""
    listed_df = products_df.select("product_id", F.lit(True).alias("is_listed"))
    product_ids_df = _get_first_valid_records(validated_df, "product_id").join(
        listed_df, "product_id", "left"
    )
    violations = {
        "null_key": F.col("product_id").isNull(),
        "duplicate_key": F.col("is_listed")
        | (F.col("record_id") > F.col("first_record")),
    }
    return _add_rejection_reason(
        lookup_join(validated_df, product_ids_df, "product_id"), violations
    )


def get_feed_outcomes(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return the outcome of each processed record of a feed, read from the raw and quarantine tables."""
    spec = FEEDS[feed]
    stored_df = (
        warehouse.raw(spec.name)
        .read_loads()
        .filter(F.col(SOURCE_RECORD_COLUMN).isNotNull())
    )
    loaded_df = stored_df.select(
        F.col(SOURCE_RECORD_COLUMN).alias("record_id"),
        F.lit(LOADED).alias("outcome"),
        *spec.columns,
    )
    rejected_df = rejected_records(warehouse).read().filter(F.col("feed") == feed)
    return loaded_df.unionByName(
        rejected_df.select("record_id", F.col("reason").alias("outcome")),
        allowMissingColumns=True,
    )


def get_unprocessed_records(
    warehouse: Warehouse, inbound_df: DataFrame, feed: str
) -> DataFrame:
    """Return the feed's unprocessed records, deduplicated. IDs increase with arrival, so older loads are skipped."""
    feed_df = inbound_df.filter(F.col("feed") == feed)
    min_record_id = feed_df.agg(F.min("record_id")).scalar()
    processed_df = (
        get_feed_outcomes(warehouse, feed)
        .select("record_id")
        .filter(F.col("record_id") >= min_record_id)
    )
    return feed_df.distinct().join(processed_df, "record_id", "left_anti")


def load_feed(
    warehouse: Warehouse,
    inbound_df: DataFrame,
    feed: str,
    run_time: datetime | None = None,
) -> FeedLoadResult:
    """Append each unprocessed record of ``feed`` to its raw table, or quarantine it if invalid.

    Serial keys are assigned in ``record_id`` order, except for signups, which are ordered by the user's first login.
    All records are validated before anything is written, and rejected records are written first: a run that fails in
    between leaves exactly the accepted records for the next run, which assigns them the same keys.
    """
    if feed not in LOADABLE_FEEDS:
        raise ValueError(
            f"The feeds that can be loaded are {', '.join(LOADABLE_FEEDS)}; {feed!r} is not one of them."
        )
    table = warehouse.raw(FEEDS[feed].name)
    records_df = get_unprocessed_records(warehouse, inbound_df, feed)
    validated_df = pin(
        fill_defaults(
            validate_records(records_df, table.spec),
            table.spec,
            run_time or datetime.now(),
        )
    )
    order_by = ["record_id"]
    if feed == "signup":
        validated_df = pin(
            validate_signups(
                validated_df, table.read(), warehouse.raw("login_events").read()
            )
        )
        order_by = ["is_undated", "first_login", "user_id"]
    elif feed == "product":
        validated_df = pin(validate_listings(validated_df, table.read()))

    counts = dict(
        validated_df.groupBy(F.coalesce("reason", F.lit(LOADED))).count().collect()
    )
    if counts.keys() - {LOADED}:
        rejected_records(warehouse).append(
            validated_df.filter(F.col("reason").isNotNull())
        )
    if LOADED in counts:
        accepted_df = validated_df.filter(F.col("reason").isNull())
        append_with_serial_keys(
            table,
            accepted_df.withColumn(SOURCE_RECORD_COLUMN, F.col("record_id")),
            order_by,
        )
    log.info(
        "%s feed: %d new rows in %s; all outcomes: %s",
        feed,
        counts.get(LOADED, 0),
        table.name,
        counts,
    )
    return FeedLoadResult(counts, get_feed_outcomes(warehouse, feed))


def _load(warehouse: Warehouse, data_dir: str, feed: str) -> DataFrame:
    inbound_df = read_table(warehouse.spark, data_dir, "inbound_records")
    return load_feed(warehouse, inbound_df, feed, defaults.RUN_TIME).outcomes


def load_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the login feed and return each record's outcome and stored row."""
    return _load(Warehouse.sandbox(spark, data_dir), data_dir, "login")


def load_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clickstream feed and return each record's outcome and stored row."""
    return _load(Warehouse.sandbox(spark, data_dir), data_dir, "session")


def load_signup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signup feed and return each record's outcome and main stored columns."""
    outcomes_df = _load(Warehouse.sandbox(spark, data_dir), data_dir, "signup")
    return outcomes_df.select(
        "record_id",
        "outcome",
        "signup_id",
        "user_id",
        "event_time",
        "email",
        "signup_method",
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product feed into the catalog and return each record's outcome and stored row."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    outcomes_df = _load(warehouse, data_dir, "product")
    log.info("catalog preview: %s", preview(warehouse.raw("products")).collect())
    return outcomes_df
