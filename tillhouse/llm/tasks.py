"""Helpers for applying Python functions to Arrow data in Spark tasks, in size-bounded sub-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse.llm
from tillhouse.llm.arrays import split_by_weight, run_start_mask

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(tillhouse.llm)

Columns = Mapping[str, object]
"""Mapping from column name to an array or list. All columns have the same length."""

SUB_BATCH_BYTES = 1 << 20
"""Target sub-batch size in bytes. Bounds task memory usage, except that a single text is never split."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is longer than any column name in ``rows`` and so cannot collide."""
    return prefix + "_" * max(map(len, rows.columns))


def _sub_batch_slices(values: pa.Array) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return split_by_weight(sizes.fill_null(0).to_numpy(), SUB_BATCH_BYTES)


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    """Convert a DDL ``schema`` to Arrow, and set a small Arrow batch size on the session if none is configured.

    Spark defaults to 64 MB, and several copies of each batch are held off-heap, untracked by any memory manager.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SUB_BATCH_BYTES)
    use_large_types = conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert task results to record batches. Workers outlive tasks, so use the system pool to release freed memory."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    pa.set_memory_pool(pa.system_memory_pool())
    for columns in results:
        yield pa.RecordBatch.from_arrays(
            [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )
    pa.system_memory_pool().release_unused()


def with_arrow_columns(
    rows: DataFrame, input_col: Column, work: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the ``schema`` columns, computed row-wise by ``work``. Only ``input_col`` is sent to Python."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            work(batch[row_slice])
            for batch in batches
            for row_slice in _sub_batch_slices(batch)
        )
        return (
            batch.to_struct_array()
            for batch in _to_record_batches(results, arrow_schema)
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    udf = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    temp_column = temp_column_name(rows, "results")
    output_columns = {name: F.col(temp_column)[name] for name in arrow_schema.names}
    return (
        rows.withColumn(temp_column, udf(input_col))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_portions(
    rows: DataFrame,
    sized_by: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition, split into sub-batches by the size of the ``sized_by`` column."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in _sub_batch_slices(batch[sized_by])
        )
        return _to_record_batches(work(sub_batches), arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to rows grouped by the integer column ``key``. Groups must be bounded in size.

    Unlike ``applyInArrow``, this passes many small groups per call, each one complete and contiguous.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(work, _align_batches_to_groups(batches, key)), arrow_schema
        )

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        for group_slice in split_by_weight(
            np.diff(group_starts), SUB_BATCH_BYTES * len(batch) // batch.nbytes
        ):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [batch[group_starts[-1] :]]
    yield from pending
