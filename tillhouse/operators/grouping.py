"""Aggregation over high-cardinality keys, where there are almost as many groups as input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.operators.skew import MAX_SLICES, find_hot_keys, estimate_input_bytes

_STORED_BYTES_PER_TASK = 8 << 20
"""Target input size per task. Rows take at least ten times as much space in a hash table as in compressed Parquet."""

_MAX_PARTITION_SIZE_FACTOR = 4
"""Maximum multiple of the target size that a task may receive if that avoids buffering during the shuffle."""


def aggregate_many_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` while bounding the number of groups per task.

    Spark normally runs a partial aggregation before the shuffle. With mostly unique keys, that just copies each task's
    entire input into a hash table, so this function repartitions first, choosing the partition count from the input
    size. Only hot keys are aggregated before the shuffle, which uses little memory and avoids skewed partitions.

    ``df`` is evaluated more than once, so it must be deterministic.
    """
    hot_keys = find_hot_keys(df, keys)
    non_hot_df = df.filter(~hot_keys.matches()) if hot_keys else df
    agg_df = _partition_by_size(non_hot_df, keys).groupBy(*keys).agg(*aggregates)
    return (
        agg_df.union(df.filter(hot_keys.matches()).groupBy(*keys).agg(*aggregates))
        if hot_keys
        else agg_df
    )


def _partition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, raising the partition count above the session default if the input size requires it.

    The count is never lowered: Spark coalesces an aggregation's small partitions but never splits large ones.
    """
    spark = df.sparkSession
    size_bytes = estimate_input_bytes(df)
    is_size_known = size_bytes < spark._jconf.defaultSizeInBytes()
    num_partitions = _choose_partition_count(spark, size_bytes)
    if is_size_known and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def _choose_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Choose a partition count for ``size_bytes``, staying within the bypass merge threshold where practical.

    Above the threshold, tasks buffer all of their shuffle output, which costs more than somewhat larger partitions.
    """
    threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    target_count = math.ceil(size_bytes / _STORED_BYTES_PER_TASK)
    return min(
        target_count,
        (
            threshold
            if target_count <= _MAX_PARTITION_SIZE_FACTOR * threshold
            else MAX_SLICES
        ),
    )
