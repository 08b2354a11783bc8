"""Skew-tolerant window functions for groups of any size.

Spark sorts each window partition in a single task, which fails when, for example, one crawler session accounts for a
third of the clickstream. This module range-partitions each hot group into slices by its sort order. Each slice is
windowed independently, and one summary row per slice carries state across slice boundaries. Input without hot keys uses
a regular window.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.skew import SAMPLES_PER_SLICE, HotKeys, find_hot_keys
from tillhouse.sources.scratch import pin

_SLICE_COLUMN = "__slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    """Evaluates the window function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Takes each row's sort key and aggregates a slice into the state that other slices need."""
    across_slices: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the ordered slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local value with the carried value, which may be null."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of ``value`` through the current row, treating nulls as 0."""
    value_or_zero = F.coalesce(value, F.lit(0))
    return Scan(
        lambda window: F.sum(value_or_zero).over(_through_current_row(window)),
        lambda sort_key: F.sum(value_or_zero),
        lambda summary, window: F.sum(summary).over(_before_current_row(window)),
        lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def running_count(condition: Column | None = None) -> Scan:
    """Return a scan that counts rows through the current row, optionally only those matching ``condition``."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_min(value: Column) -> Scan:
    """Return a scan for the minimum non-null ``value`` through the current row."""
    return Scan(
        lambda window: F.min(value).over(_through_current_row(window)),
        lambda sort_key: F.min(value),
        lambda summary, window: F.min(summary).over(_before_current_row(window)),
        F.least,
    )


def last_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` through the current row (forward fill)."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
        F.coalesce,
    )


def previous_row(*columns: Column | str) -> Scan:
    """Return a scan for a struct of ``columns`` from the previous row (lag), or null on a group's first row."""
    row = F.struct(*columns)
    return Scan(
        lambda window: F.lag(row).over(window),
        lambda sort_key: F.max_by(row, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def next_row(*columns: Column | str) -> Scan:
    """Return a scan for a struct of ``columns`` from the next row (lead), or null on a group's last row."""
    row = F.struct(*columns)
    return Scan(
        lambda window: F.lead(row).over(window),
        lambda sort_key: F.min_by(row, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


class OrderedGroups:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``probe`` is sampled once to choose the slice boundaries. Results do not depend on the boundaries, so they can be
    reused for any DataFrame with the same key and sort columns. Rows that tie on ``order_by`` stay in the same slice,
    so its last column should be a unique ID.
    """

    def __init__(self, probe: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self._hot = find_hot_keys(probe, self.keys)
        self._cuts, self._cut_count = (
            self._place_cuts(probe, self._hot) if self._hot else (None, 0)
        )

    @property
    def is_sliced(self) -> bool:
        return self._cut_count > 0

    def scan(
        self, rows: DataFrame, extra_keys: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """Add one column per scan. ``extra_keys`` are additional partition columns that subdivide each group."""
        group_keys = [*self.keys, *extra_keys]
        if not self.is_sliced:
            window = Window.partitionBy(*group_keys).orderBy(*self.order)
            return rows.withColumns(
                {name: scan.within_slice(window) for name, scan in scans.items()}
            )

        sliced_df = self._with_slice(rows)
        slice_window = Window.partitionBy(*group_keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        local_df = sliced_df.withColumns(
            {name: scan.within_slice(slice_window) for name, scan in scans.items()}
        )
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*group_keys).orderBy(_SLICE_COLUMN)
        carry_df = (
            sliced_df.filter(self._hot.matches())
            .groupBy(*group_keys, _SLICE_COLUMN)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
            .select(
                *group_keys,
                _SLICE_COLUMN,
                *[
                    scan.across_slices(F.col(name), summary_window).alias(f"__{name}")
                    for name, scan in scans.items()
                ],
            )
        )
        if not extra_keys:
            # Safe to broadcast: one row per hot-group slice, so at most about MAX_SLICES rows for any input size.
            carry_df = F.broadcast(carry_df)
        result_cols = [
            scan.combine(F.col(name), F.col(f"__{name}")).alias(name)
            for name, scan in scans.items()
        ]
        return join_null_safe(
            local_df, carry_df, [*group_keys, _SLICE_COLUMN], "left"
        ).select(*rows.columns, *result_cols)

    def chain(
        self, transform: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        """Run ``transform(groups, *inputs)``, a multi-scan computation that processes each group independently.

        Hot groups are processed separately, so only their rows incur the cost of slicing and materializing each step.
        """
        if not self.is_sliced:
            return transform(self, *inputs)
        unsliced = copy.copy(self)
        unsliced._cut_count = 0
        is_hot = self._hot.matches()
        non_hot_df = transform(unsliced, *[df.filter(~is_hot) for df in inputs])
        return non_hot_df.unionByName(
            transform(self, *[df.filter(is_hot) for df in inputs])
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Prepare an expensive DataFrame for the next scan in a chain.

        Unsliced groups are repartitioned by key, so the entire chain needs only one shuffle. A sliced scan reads its
        input twice, so in that case ``rows`` is materialized to avoid recomputation.
        """
        return pin(rows) if self.is_sliced else rows.repartition(*self.keys)

    def _place_cuts(self, probe: DataFrame, hot_keys: HotKeys) -> tuple[Column, int]:
        """Return a sorted array of evenly spaced slice boundaries for the hot groups, and its length.

        The sample contains about ``SAMPLES_PER_SLICE`` rows per slice, for at most ``MAX_SLICES`` slices.
        """
        step = min(SAMPLES_PER_SLICE, hot_keys.slice_rows)
        sample_df = probe.filter(hot_keys.matches()).sample(
            step / hot_keys.slice_rows, seed=1
        )
        sort_keys = F.array_sort(F.collect_set(F.struct(*self.keys, *self.order)))
        bounds_df = pin(
            sample_df.agg(
                F.filter(sort_keys, lambda _, index: index % step == step - 1).alias(
                    "cuts"
                )
            )
        )
        return bounds_df.scalar(), bounds_df.select(F.size("cuts")).first()[0]

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each hot row's slice index: the number of boundaries that sort before it.

        The index is found by a binary search unrolled into projections. All other rows start with a null index, so the
        search costs nothing for them.
        """
        sort_key = F.struct(*self.keys, *self.order)
        rows = rows.withColumn(_SLICE_COLUMN, F.when(self._hot.matches(), 0))
        for power in reversed(range(self._cut_count.bit_length())):
            candidate = F.col(_SLICE_COLUMN) + 2**power
            is_past_bound = F.try_element_at(self._cuts, candidate) < sort_key
            rows = rows.withColumn(
                _SLICE_COLUMN,
                F.when(is_past_bound, candidate).otherwise(F.col(_SLICE_COLUMN)),
            )
        return rows


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order_by``. Empty ``keys`` means one group."""
    return OrderedGroups(rows, keys, order_by).scan(rows, **scans)


def assign_serial_ids(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``key`` as consecutive IDs in ``order_by`` order, starting after the largest existing ID (0 if none)."""
    max_id = existing_df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return scan_groups(batch_df, [], order_by, **{key: running_count()}).withColumn(
        key, F.col(key) + max_id
    )
