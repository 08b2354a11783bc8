"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and license notices.

Lines are hashed within their partitions, and two Bloom filters (``bloom``) identify the hashes that may be duplicates.
Only those candidates are shuffled with their full keys, to count them exactly and choose the document that keeps each
one. Duplicate lines are then removed from the texts by line number.

If a filter is too large to broadcast, it is probed on the partitions that hold its shards, and the keys are shuffled
and counted as SHA-256 digests. At any scale, the texts are therefore shuffled at most once, for the join with the line
numbers to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import offsets_to_parent_indices
from tillhouse.llm.bloom import DuplicateBloomFilter
from tillhouse.llm.bounded import join_lookup, can_broadcast
from tillhouse.llm.tasks import Columns, map_portions, temp_column_name, sanitize_text
from tillhouse.llm.words import split_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import pin

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}
_ROW_BYTES = 64


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, and add ``n_lines`` (the count before removal) and ``n_dropped``.

    Lines are compared by key: the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, all matching lines are removed,
    except from the document with the first or last id, according to ``keep``.

    Rows are never dropped. A null or empty text counts as one empty line and is left unchanged; a text whose lines are
    all removed becomes empty. Rows with the same id count as one document. Rows with a null id are neither counted nor
    modified.
    """
    if min_documents < 2 or min_length < 1 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "A shared line needs two documents and one character, and is kept in the first or last."
        )
    rows = documents.filter(F.col(id_column).isNotNull()).select(
        _row_key(id_column, text_column).alias("row"),
        sanitize_text(text_column).alias("text"),
    )
    candidates = pin(_candidate_duplicate_lines(rows, min_length))
    key_aggs = [
        F.count_distinct("row.id").alias("holders"),
        _KEEP_AGGREGATES[keep]("row.id").alias("keeper"),
    ]
    duplicate_keys = pin(
        candidates.groupBy("key")
        .agg(*key_aggs)
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = lookup_join(candidates, duplicate_keys, "key", "inner").filter(
        F.col("row.id") != F.col("keeper")
    )

    key_column = temp_column_name(documents, "row")
    line_numbers_column = temp_column_name(documents, "lines")
    keyed = documents.withColumn(key_column, _row_key(id_column, text_column))
    joined = _with_line_numbers(
        keyed, lines_to_drop, key_column, line_numbers_column, "left"
    )
    output_columns = {
        text_column: F.when(
            F.isnull(line_numbers_column), F.col(text_column)
        ).otherwise(_remove_lines(text_column, line_numbers_column)),
        "n_lines": F.regexp_count(sanitize_text(text_column), F.lit("\n")).cast(
            "bigint"
        )
        + 1,
        "n_dropped": F.coalesce(F.array_size(line_numbers_column), F.lit(0)).cast(
            "bigint"
        ),
    }
    return joined.withColumns(output_columns).drop(key_column, line_numbers_column)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, since rows with the same id may have different line numbering."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")
    )


def _candidate_duplicate_lines(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the ``row``, ``line`` number and ``key`` of each line that meets ``min_length`` and may be a duplicate."""
    bloom_filter = DuplicateBloomFilter(
        pin(_hashed_lines(rows, min_length).select("hash"))
    )
    lines = _hashed_lines(rows, min_length, ", key string")
    if not can_broadcast(rows.sparkSession, bloom_filter.size):
        lines = pin(lines.withColumn("key", F.unhex(F.sha2("key", 256))))
    return bloom_filter.suspects(lines).drop("hash")


def _hashed_lines(
    rows: DataFrame, min_length: int, schema_suffix: str = ""
) -> DataFrame:
    schema = f"row {dict(rows.dtypes)['row']}, line int, hash bigint{schema_suffix}"
    return map_portions(rows, "text", partial(_hash_line_batches, min_length), schema)


def _hash_line_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the row key, zero-based line number, hash and key of each line that meets ``min_length``."""
    for batch in batches:
        lines, offsets = split_lines(batch["text"])
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        keys = keys.take(eligible_indices)
        doc_indices = offsets_to_parent_indices(offsets)[eligible_indices]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys.cast(pa.binary()).to_pylist()), np.uint64
        )
        line_numbers = eligible_indices - offsets[doc_indices]
        yield {
            "row": batch["row"].take(doc_indices),
            "line": line_numbers,
            "hash": hashes.view(np.int64),
            "key": keys,
        }


def _with_line_numbers(
    rows: DataFrame, lines: DataFrame, key_column: str, output_column: str, how: str
) -> DataFrame:
    """Add each row's line numbers from ``lines`` as the array ``output_column``, whose size is bounded by the text's."""
    line_numbers = pin(
        lines.groupBy(F.col("row").alias(key_column)).agg(
            F.collect_set("line").alias(output_column)
        )
    )
    size_bytes = (
        line_numbers.agg(F.sum(_ROW_BYTES + 4 * F.size(output_column))).first()[0] or 0
    )
    return join_lookup(rows, line_numbers, key_column, how, size_bytes)


def _remove_lines(text_column: str, line_numbers_column: str) -> Column:
    """Remove the given line numbers from the text. The split is wrapped in a one-element array so it runs only once."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_column
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.transform(F.array(F.split(text_column, "\n")), join_remaining_lines)[0]
