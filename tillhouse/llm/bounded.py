"""Sampling and broadcast helpers that bound the data size before it leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tasks import sanitize_text
from tillhouse.operators.joins import lookup_join

BROADCAST_BYTES = "spark.tillhouse.llm.broadcastBytes"
"""Config key for the maximum number of bytes to broadcast to avoid shuffling document text."""

_DEFAULT_BROADCAST_BYTES = 32 << 20


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, size_bytes: int
) -> DataFrame:
    """Join a wide ``df`` to a narrow ``lookup_df`` that has one row per ``key`` and a measured ``size_bytes``.

    Within the threshold, the lookup table is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled,
    with hot keys salted. Both strategies give the same result.
    """
    if can_broadcast(df.sparkSession, size_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how)


def sample_rows(df: DataFrame, key: str, max_rows: int, total_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows``, selected and ordered by a hash of their unique ``key``."""
    uniform_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send its own ``max_rows`` rows to the single task that applies the limit.
    return (
        df.filter(uniform_hash * total_rows <= 2 * max_rows + 64)
        .orderBy(uniform_hash, key)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the ``id``, ``text`` and boolean ``label`` of at most ``max_rows`` labelled documents.

    Rows with a null label or id are ignored. Duplicate ids resolve to the maximum label and the minimum text.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("label")
    ).dropna()
    sample_df = sample_rows(
        valid_labels.groupBy("id").agg(F.max("label").alias("label")),
        "id",
        max_rows,
        _approx_count_ids(valid_labels),
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return (
        texts.join(F.broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )


def _approx_count_ids(df: DataFrame) -> int:
    return df.agg(F.approx_count_distinct("id")).first()[0]
