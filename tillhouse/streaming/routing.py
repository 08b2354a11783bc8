"""Routing of the multiplexed inbound stream into one partition per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.payloads import is_json_object
from tillhouse.sources.schemas import FEEDS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedupe import deduplicate_stream
from tillhouse.streaming.runner import (
    read_file_sink,
    replay_job,
    create_file_sink_writer,
)


def route_inbound(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that routes each record exactly once to its feed's partition.

    Invalid records are quarantined in the ``unknown_feed`` and ``bad_json`` partitions. Redeliveries are deduplicated
    no matter how late they arrive; the state store keeps only the record IDs.
    """
    destination = (
        F.when(F.col("feed").isNull() | ~F.col("feed").isin(*FEEDS), "unknown_feed")
        .when(~is_json_object("body"), "bad_json")
        .otherwise(F.col("feed"))
    )
    routed_records = (
        deduplicate_stream(records, ["record_id"])
        .withColumn("destination", destination)
        .drop("feed")
    )
    return create_file_sink_writer(routed_records, warehouse, "inbound").partitionBy(
        "destination"
    )


def read_routed_records(warehouse: Warehouse) -> DataFrame:
    """Read the routed records from all destination partitions."""
    schema = (
        "record_id bigint, received_at timestamp_ntz, body string, destination string"
    )
    return read_file_sink(warehouse, "inbound", schema).select(
        "record_id", "destination", "received_at", "body"
    )


def stream_inbound_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbound records and return each one with the destination it was routed to."""
    return read_routed_records(
        replay_job(spark, data_dir, route_inbound, ["inbound_records"])
    )
