"""BPE encoding and decoding, with a cache for chunks that repeat across documents.

Texts are split into content-defined chunks (``chunking``), and Spark counts the chunk digests across the corpus.
Shared chunks are encoded once and broadcast. Each task encodes only the uncached chunks and then repairs the
tokenization at chunk boundaries (``byte_bpe``), so the ids exactly match those from encoding the whole text. The texts
themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_bytes,
    from_list_array,
    list_sums,
)
from tillhouse.llm.byte_bpe import ByteBpe, validate_byte_level_tokenizer
from tillhouse.llm.chunking import split_into_chunks
from tillhouse.llm.tasks import Columns, map_portions, sanitize_text, with_arrow_columns
from tillhouse.operators.ordered import running_sum, scan_groups
from tillhouse.sources.scratch import pin

SharedChunks = tuple[np.ndarray, pa.Array]
"""Sorted chunk digests and the packed token ids of each chunk."""

PACKED_ID_DTYPE = np.dtype("<u4")

_DIGEST_DTYPE = np.dtype("S16")
_ENTRY_BYTES = 128
"""Overhead added to the text size of each cache entry. Bounds the entry count even when chunks are very short."""


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    packed: bool = False,
    round_trip: bool = False,
    chunk_bytes: int = 512,
    max_shared_bytes: int = 64 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens``, ``n_chunks`` and ``n_reused`` (chunk cache hits).

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` library format. Special tokens are not
    added, but any that appear literally in a text are encoded to their ids. The ids are an array or, if ``packed``,
    little-endian unsigned 32-bit integers as used in training files. ``round_trip`` also adds the ``decoded`` text.

    The most frequent shared chunks are cached, up to ``max_shared_bytes`` of text; all other chunks are encoded where
    they occur. Neither that limit nor ``chunk_bytes`` affects the ids. Null or empty texts produce no ids, and
    identical texts produce identical ids.
    """
    spark = documents.sparkSession
    tokenizer_json = _broadcast_tokenizer(spark, tokenizer_file)
    texts = documents.select(sanitize_text(text_column).alias("text"))
    chunk_cache = spark.sparkContext.broadcast(
        _encode_shared_chunks(texts, tokenizer_json, chunk_bytes, max_shared_bytes)
    )
    encode_batch = partial(
        _TokenizerWorker(tokenizer_json).encode_texts,
        chunk_cache,
        chunk_bytes,
        packed,
        round_trip,
    )
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, n_chunks bigint, n_reused bigint"
    return with_arrow_columns(
        documents,
        sanitize_text(text_column),
        encode_batch,
        schema + (", decoded string" if round_trip else ""),
    )


def decode_documents(
    df: DataFrame, tokenizer_file: str | Path, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids (array or packed) into a ``decoded`` column, keeping special tokens as text.

    Empty input decodes to the empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.col(ids_column)
    ids = (
        F.coalesce(ids, F.lit(b""))
        if dict(df.dtypes)[ids_column] == "binary"
        else F.array_compact(ids)
    )
    worker = _TokenizerWorker(_broadcast_tokenizer(df.sparkSession, tokenizer_file))
    return with_arrow_columns(df, ids, worker.decode_ids, "decoded string")


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | Path) -> Broadcast:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def _digests(chunks: pa.Array) -> list[bytes]:
    return [
        hashlib.sha256(chunk).digest()[: _DIGEST_DTYPE.itemsize]
        for chunk in chunks.cast(pa.binary()).to_pylist()
    ]


def _list_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        chunks, _ = split_into_chunks(batch["text"], chunk_bytes)
        yield {
            "digest": _digests(chunks),
            "size": pc.binary_length(chunks),
            "chunk": chunks,
        }


def _encode_shared_chunks(
    texts: DataFrame, tokenizer_json: Broadcast, chunk_bytes: int, max_bytes: int
) -> SharedChunks:
    """Encode the most frequent chunks that occur more than once, up to ``max_bytes`` in total."""
    list_chunks = partial(
        map_portions, texts, "text", partial(_list_chunks, chunk_bytes)
    )
    counts = list_chunks("digest binary, size int").groupBy("digest", "size").count()
    repeated = pin(
        counts.filter("count > 1").select(
            "digest", "size", (-F.col("count")).alias("rarity")
        )
    )
    ranked = scan_groups(
        repeated,
        [],
        ["rarity", "digest"],
        filled=running_sum(F.col("size") + _ENTRY_BYTES),
    )
    selected_digests = pin(ranked.filter(F.col("filled") <= max_bytes).select("digest"))

    chunks = (
        list_chunks("digest binary, chunk string")
        .join(F.broadcast(selected_digests), "digest", "left_semi")
        .distinct()
    )
    encoded = with_arrow_columns(
        chunks,
        F.col("chunk"),
        _TokenizerWorker(tokenizer_json).encode_chunks,
        "ids binary",
    )
    table = encoded.select("digest", "ids").toArrow().sort_by("digest")
    return (
        np.array(table["digest"].to_pylist(), _DIGEST_DTYPE),
        table["ids"].combine_chunks(),
    )


def _lookup_cached_ids(chunk_cache: SharedChunks, chunks: pa.Array) -> pa.Array:
    """Return the cached token ids for each chunk, or null on a cache miss."""
    (digests, ids), query_digests = chunk_cache, np.array(
        _digests(chunks), _DIGEST_DTYPE
    )
    left, right = (
        digests.searchsorted(query_digests, side) for side in ("left", "right")
    )
    return ids.take(pa.array(left, mask=left == right)).cast(pa.binary())


class _TokenizerWorker:
    """Encodes and decodes batches, loading the tokenizer once per task."""

    def __init__(self, tokenizer_json: Broadcast):
        self._definition = tokenizer_json

    @cached_property
    def _bpe(self) -> ByteBpe:
        return ByteBpe(self._definition.value)

    def encode_chunks(self, chunks: pa.Array) -> Columns:
        return {"ids": self._bpe.encode_all(chunks)}

    def encode_texts(
        self,
        chunk_cache: Broadcast,
        chunk_bytes: int,
        packed: bool,
        round_trip: bool,
        texts: pa.Array,
    ) -> Columns:
        chunks, chunk_offsets = split_into_chunks(texts, chunk_bytes)
        cached_ids = _lookup_cached_ids(chunk_cache.value, chunks)
        ids_per_chunk = pc.replace_with_mask(
            cached_ids,
            cached_ids.is_null(),
            self._bpe.encode_all(chunks.filter(cached_ids.is_null())),
        )
        encoded = self._bpe.mend_all(texts, chunks, ids_per_chunk, chunk_offsets)

        ids = np.frombuffer(b"".join(encoded), self._bpe.id_type).astype(
            PACKED_ID_DTYPE
        )
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            // self._bpe.id_type.itemsize
        )
        return {
            "token_ids": (
                to_binary_array(ids, offsets * PACKED_ID_DTYPE.itemsize, pa.binary())
                if packed
                else to_list_array(ids, offsets)
            ),
            "n_tokens": np.diff(offsets),
            "n_chunks": np.diff(chunk_offsets),
            "n_reused": list_sums(
                cached_ids.is_valid().to_numpy(zero_copy_only=False), chunk_offsets
            ),
            "decoded": self._bpe.decode(ids, offsets) if round_trip else None,
        }

    def decode_ids(self, token_ids: pa.Array) -> Columns:
        if pa.types.is_list(token_ids.type):
            return {"decoded": self._bpe.decode(*from_list_array(token_ids))}
        data, offsets = from_bytes(token_ids)
        if (offsets % PACKED_ID_DTYPE.itemsize).any():
            raise ValueError(f"Packed ids take {PACKED_ID_DTYPE.itemsize} bytes each.")
        return {
            "decoded": self._bpe.decode(
                data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
            )
        }
