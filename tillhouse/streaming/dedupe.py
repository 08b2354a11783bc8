"""Skew-tolerant deduplication for streams in which a row may have many duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first occurrence. Rows with the same keys must be identical.

    Unlike a batch ``distinct``, streaming ``dropDuplicates`` shuffles every duplicate to its key's partition. Each task
    therefore deduplicates its Arrow record batches first, so a hot key shuffles only one row per record batch.
    """

    def deduplicate_record_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            groups = pa.table(record_batch).group_by(
                record_batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_record_batches, stream.schema).dropDuplicates(
        list(keys)
    )
