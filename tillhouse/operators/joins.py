"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import (
    estimated_bytes,
    find_hot_keys,
    is_auto_broadcastable,
)
from tillhouse.sources.scratch import pin

_SALT_COLUMN = "__salt"
_MAX_BROADCAST_KEY_BYTES = 8 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, left_semi or left_anti) to ``lookup_df``, which must have one row per join key.

    Spark broadcasts the lookup table if it is within the broadcast threshold. Otherwise, rows with a hot key are salted
    and the matching lookup row is replicated once per salt. Adaptive query execution is not enough on its own: it
    cannot split a skewed join whose other side was just aggregated by the join key, which is the common case here.

    The salt is a hash of the whole row, so it is stable across task retries; ``df`` should include an ID column.
    ``probe`` is an optional DataFrame with the same key distribution as ``df`` that is cheaper to sample.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys = (
        None
        if is_auto_broadcastable(lookup_df)
        else find_hot_keys(df if probe is None else probe, keys)
    )
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    num_salts = F.when(hot_keys.matches(), max(hot_keys.slices.values())).otherwise(1)
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(_row_hash(df), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, escaping their names. Maps and variants are cast to string because Spark cannot hash them."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.hash(*[to_hashable(name, dtype) for name, dtype in df.dtypes])


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large, wide ``df`` to the rows whose unique integer key appears in the single-column ``keys_df``.

    The keys are materialized first so that their size is known. In the expected case they are small enough to
    broadcast, which avoids shuffling ``df``; otherwise this falls back to a regular semi join.
    """
    pinned_keys = pin(keys_df)
    is_small = estimated_bytes(pinned_keys) <= _MAX_BROADCAST_KEY_BYTES
    return df.join(
        F.broadcast(pinned_keys) if is_small else pinned_keys,
        pinned_keys.columns,
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"__right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
