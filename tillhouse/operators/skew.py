"""Low-cost detection of hot keys, which have too many rows for a single task.

Detection is based on a sample and only affects how work is partitioned. It never changes the rows in a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SLICE_ROWS_KEY = "spark.tillhouse.skew.minSliceRows"
"""Config key for the minimum number of rows per slice when splitting a hot key."""

SMALL_INPUT_BYTES_KEY = "spark.tillhouse.skew.smallInputBytes"
"""Config key for the estimated input size, in bytes, at or below which sampling is skipped."""

MAX_SLICES = 8_192
"""Maximum number of slices per input. This bounds the data that skew handling collects, regardless of input size."""

SAMPLES_PER_SLICE = 20

_DEFAULTS = {MIN_SLICE_ROWS_KEY: 25_000, SMALL_INPUT_BYTES_KEY: 1 << 20}


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total estimated size of the plan's leaf nodes. Unlike ``estimated_bytes``, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size hash of the key columns. Collisions are harmless: those keys get the same skew handling."""
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than two slices' worth of rows, where a slice is the target number of rows per task."""

    keys: tuple[str, ...]
    slice_rows: int
    slices: dict[int, int]
    """Number of slices for each hot key, indexed by ``key_hash``."""

    def matches(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return key_hash(self.keys).isin(list(self.slices))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot values of ``keys`` in ``rows``, or None if there are none. Null is treated as a key value."""
    spark = rows.sparkSession
    if estimated_bytes(rows) <= _get_int_conf(spark, SMALL_INPUT_BYTES_KEY):
        return None
    min_slice_rows = _get_int_conf(spark, MIN_SLICE_ROWS_KEY)
    max_slices = min(
        MAX_SLICES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sample_rate = min(1.0, SAMPLES_PER_SLICE / min_slice_rows)
    # The rollup adds the grand total under a null hash. The limit is safe: fewer than max_slices keys can be hot.
    top_keys_df = (
        rows.select(key_hash(keys).alias("key"))
        .sample(sample_rate, seed=0)
        .rollup("key")
        .agg((F.count("*") / sample_rate).cast("bigint").alias("rows"))
        .filter(F.col("rows") > 2 * min_slice_rows)
        .orderBy(F.desc("rows"), "key")
        .limit(max_slices)
    )
    row_counts = dict(top_keys_df.collect())
    slice_rows = max(min_slice_rows, row_counts.pop(None, 0) // max_slices)
    slices = {
        key: count // slice_rows
        for key, count in row_counts.items()
        if count > 2 * slice_rows
    }
    return HotKeys(tuple(keys), slice_rows, slices) if slices else None
