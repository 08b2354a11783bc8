"""File sources, sinks and triggers shared by the streaming jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.skew import estimated_bytes
from tillhouse.sources import folders
from tillhouse.sources.files import (
    find_table_path,
    read_parquet,
    read_table,
    read_tables,
)
from tillhouse.sources.schemas import TABLES
from tillhouse.sources.scratch import generate_temp_path
from tillhouse.sources.warehouse import LIVE_NAMESPACE, Warehouse

REPLAY_BATCHES = 3

_BYTES_PER_PARTITION = 8 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SESSION_CONF_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the declared schema of ``table``."""
    if not folders.is_folder(spark, source_dir):
        raise NotADirectoryError(
            f"A stream of {table} needs a folder that files arrive in, and {source_dir} is none."
        )
    reader = spark.readStream.schema(TABLES[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest one, which could drop late-arriving data.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(source_dir)
        .select(*TABLES[table].columns)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` or slightly more micro-batches, to backfill a live table.

    A directory with enough files is streamed in place. Otherwise the rows are first copied into smaller files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = find_table_path(spark, data_dir, table)
    if source_dir is None or _count_files(df) < max(2, num_batches):
        source_dir = generate_temp_path(spark)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = read_parquet(spark, TABLES[table].schema, source_dir)
    return read_file_stream(
        spark, source_dir, table, max(1, _count_files(df) // num_batches)
    )


def _count_files(df: DataFrame) -> int:
    """Count the input files using Spark's existing file listing, without fetching the paths from the JVM."""
    return len(df._jdf.inputFiles())


def _create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create a writer whose checkpoint is stored next to its output, so the two are moved or dropped together."""
    return stream.writeStream.option(
        "checkpointLocation", warehouse.location(LIVE_NAMESPACE, f"{name}_checkpoint")
    )


def create_file_sink_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create a writer that appends each row exactly once to the Parquet file sink ``name`` in the live layer."""
    return (
        _create_checkpointed_writer(stream, warehouse, name)
        .format("parquet")
        .option("path", warehouse.location(LIVE_NAMESPACE, name))
    )


def read_file_sink(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Read the committed output of a ``create_file_sink_writer`` job.

    Files from failed micro-batches are not in the sink's metadata log, so they are ignored.
    """
    return warehouse.spark.read.schema(schema).parquet(
        warehouse.location(LIVE_NAMESPACE, name)
    )


def create_foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each micro-batch and its ID.

    Delivery is at-least-once: a batch is reprocessed after a failure.
    """
    return (
        _create_checkpointed_writer(stream, warehouse, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    streaming_tables: Sequence[str],
    static_tables: Sequence[str] = (),
) -> Warehouse:
    """Run a job over replays of ``streaming_tables`` in a sandbox warehouse, and return that warehouse.

    The number of state store partitions is fixed when a job first starts, and each partition writes files in every
    micro-batch. A replay's input size is known up front, so the shuffle partition count is capped to fit it.
    """
    warehouse = Warehouse.sandbox(spark)
    streams = [replay_table(spark, data_dir, table) for table in streaming_tables]
    writer = job(*streams, *read_tables(spark, data_dir, *static_tables), warehouse)
    input_bytes = sum(
        map(estimated_bytes, read_tables(spark, data_dir, *streaming_tables))
    )
    with _limit_shuffle_partitions(
        spark,
        max(spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_PARTITION),
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return warehouse


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partition count at ``partitions``.

    A streaming query copies the session config when it starts, so the cap is only needed during startup.
    """
    with _SESSION_CONF_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, min(int(original_partitions), partitions)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
