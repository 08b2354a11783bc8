"""Partitioned copy-on-write Parquet tables that support upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources import folders
from tillhouse.sources.catalog import register_external_table
from tillhouse.sources.files import create_empty_df
from tillhouse.sources.scratch import materialize

Combiner = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that takes the existing rows and the batch, and returns the rows to upsert for the batch's keys."""

_PERIOD_COLUMN = "period"
_REPLAYED = "_REPLAYED"


class CopyOnWriteTable:
    """A table whose merges rewrite only the partitions affected by the batch.

    ``partition_by`` is a key column or an expression over the keys, such as the month of a date.

    Plain Parquet has no ``MERGE``, so merged partitions are staged before they overwrite the existing ones, and the
    staged copy is kept until the overwrite succeeds. If the job is interrupted in between, ``read`` serves those
    partitions from the staged copy and the next merge replays the overwrite, so no data is lost. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | Column,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.keys = list(keys)
        self._staging = f"{location}_merges"
        self._partition, self._partition_value = self._partitioning(partition_by)
        self._no_rows = create_empty_df(spark, schema)
        self._stored_schema = self._as_stored(self._no_rows).schema

    def read(self) -> DataFrame:
        """Read the table. The result is empty before the first merge."""
        if not self._is_written():
            return self._no_rows
        df = self._read_stored()
        for merged_df in self._stopped_merges().values():
            df = df.filter(
                ~F.col(self._partition).isin(self._partitions_of(merged_df))
            ).unionByName(merged_df)
        return df.select(self._no_rows.columns)

    def merge(self, batch_df: DataFrame, combiner: Combiner | None = None) -> None:
        """Upsert ``batch_df``, replacing all existing rows with a matching key. Key comparison is null-safe.

        By default the batch is written as is, including duplicate keys. Pass ``combiner`` to compute the replacement
        rows from the existing rows and the batch instead.
        """

        def build_upserts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return self._as_stored(
                combiner(existing_df, updates_df) if combiner else updates_df
            )

        self._finish_stopped_merge()
        if not self._is_written():
            self._overwrite(build_upserts(self._no_rows, batch_df))
            return
        with folders.folder_until_success(self.spark, self._staging) as staging_path:
            batch_df = materialize(batch_df, f"{staging_path}/batch")
            affected_partitions = self._partitions_of(batch_df)
            if not affected_partitions:
                return
            existing_df = self._read_stored().filter(
                F.col(self._partition).isin(affected_partitions)
            )
            unchanged_df = join_null_safe(
                existing_df,
                batch_df.select(self.keys).distinct(),
                self.keys,
                "left_anti",
            )
            merged_df = materialize(
                unchanged_df.unionByName(
                    build_upserts(existing_df.select(self._no_rows.columns), batch_df)
                ),
                f"{staging_path}/merged",
            )
            folders.mark_complete(self.spark, staging_path)
            self._overwrite(merged_df)

    def _partitioning(self, partition_by: str | Column) -> tuple[str, Column]:
        if isinstance(partition_by, Column):
            return _PERIOD_COLUMN, partition_by
        if partition_by not in self.keys:
            raise ValueError(
                f"The partition column {partition_by} must be one of the keys {self.keys}."
            )
        return partition_by, F.col(partition_by)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and add the partition column, which must not be null."""
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self._no_rows.schema]
        )
        null_partition_error = F.raise_error(
            f"{self.name} is partitioned by {self._partition}, which must not be null."
        )
        return typed_df.withColumn(
            self._partition, F.coalesce(self._partition_value, null_partition_error)
        )

    def _partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values of ``df``. The result is small: one value per day or period."""
        return {
            row[0]
            for row in self._as_stored(df).select(self._partition).distinct().collect()
        }

    def _is_written(self) -> bool:
        return folders.exists(self.spark, self.location)

    def _read_stored(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(self.location)

    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and update the catalog."""
        writer = df.hint("rebalance", self._partition).write.partitionBy(
            self._partition
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location
        )
        register_external_table(
            self.spark, self.name, self.location, self._stored_schema, [self._partition]
        )

    def _stopped_merges(self) -> dict[str, DataFrame]:
        """Map the staging path of a merge interrupted after staging to its merged rows. There is at most one."""
        return {
            staging_path: self.spark.read.schema(self._stored_schema).parquet(
                f"{staging_path}/merged"
            )
            for staging_path in folders.completed(self.spark, self._staging)
            if not folders.exists(self.spark, f"{staging_path}/{_REPLAYED}")
        }

    def _finish_stopped_merge(self) -> None:
        for staging_path, merged_df in self._stopped_merges().items():
            self._overwrite(merged_df)
            folders.touch(self.spark, f"{staging_path}/{_REPLAYED}")
