"""Insert rows into raw tables with database-style serial keys, column defaults and constraint checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import time_literal
from tillhouse.operators.constraints import find_violations
from tillhouse.operators.ordered import assign_serial_ids
from tillhouse.plans.payouts import COMPLETED
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.schemas import PRODUCTS, REFUND_RETURN_EVENTS, TableSpec
from tillhouse.sources.scratch import pin

PREVIEW_ROWS = 5


class ConstraintError(ValueError):
    """Raised when a batch violates its table's constraints. ``violations`` holds the offending rows."""

    def __init__(self, table: str, counts: dict[str, int], violations: DataFrame):
        super().__init__(f"{table} cannot take the batch: {counts}")
        self.counts = counts
        self.violations = violations


def fill_defaults(df: DataFrame, spec: TableSpec, clock: datetime) -> DataFrame:
    """Fill in missing values: ``clock`` for product creation time, ``completed`` for payout status, otherwise null."""
    missing_columns = {
        name: spec.stored_types[name]
        for name in spec.supplied_columns
        if name not in df.columns
    }
    df = df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in missing_columns.items()
        }
    )
    column_defaults = {
        PRODUCTS.name: {"created_at": time_literal(clock)},
        REFUND_RETURN_EVENTS.name: {"status": F.lit(COMPLETED)},
    }
    for name, default in column_defaults.get(spec.name, {}).items():
        df = df.withColumn(
            name, F.coalesce(name, default.cast(df.schema[name].dataType))
        )
    return df


def append_with_serial_keys(
    table: AppendTable,
    df: DataFrame,
    order_by: Sequence[str],
    load_id: str | None = None,
) -> DataFrame:
    """Append ``df`` as one load, assigning serial keys in ``order_by`` order if the table uses them.

    Key assignment evaluates ``df`` more than once, so materialize expensive inputs with ``pin`` first.
    """
    if table.spec.serial:
        df = assign_serial_ids(df, table.read_highest_keys(), table.spec.key, order_by)
    return table.append(df, load_id)


def insert_rows(
    table: AppendTable,
    df: DataFrame,
    order_by: Sequence[str] | None = None,
    clock: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Validate and append ``df``, and return the stored rows. On any violation, raise ``ConstraintError`` and write nothing.

    Serial keys follow ``order_by``, which defaults to all supplied columns. A ``load_id`` makes the insert idempotent.
    """
    if load_id and (existing_load := table.find_load(load_id)) is not None:
        return existing_load
    batch = pin(fill_defaults(df, table.spec, clock or datetime.now()))
    violations = find_violations(batch, table.spec, table.read())
    if counts := dict(violations.groupBy("violation").count().collect()):
        raise ConstraintError(table.name, counts, violations)
    return append_with_serial_keys(
        table, batch, order_by or table.spec.supplied_columns, load_id
    )


def preview(table: AppendTable, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for manual inspection."""
    return table.read().limit(num_rows)
