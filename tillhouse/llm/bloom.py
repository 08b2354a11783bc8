"""A sharded pair of Bloom filters that detects possible duplicates among 64-bit hashes.

A hash is added to the *duplicate* filter if the *seen* filter already contains it. Both are blocked Bloom filters: a
hash sets a few bits of a single 64-bit word. Its high bits select a shard, so each shard is built by one task in fixed
memory, and the shard count grows with the input. Only the duplicate filter is kept, folded down to fit its contents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, from_list_array, run_start_mask
from tillhouse.llm.bounded import join_lookup
from tillhouse.sources.scratch import pin

# Hash layout, from the low bits: a six-bit position for each bit to set, then the word index, then the shard.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_SHARD_SHIFT = 40

_SHARD_WORDS = 1 << (_SHARD_SHIFT - _WORD_SHIFT)
_HASHES_PER_WORD = 4
"""Sixteen bits per hash, which gives a false positive rate of about 0.5%."""
_BLOCK_SIZE = 8_192


class DuplicateBloomFilter:
    """Bloom filter of the duplicate values in a materialized table's ``hash`` column. It has no false negatives."""

    def __init__(self, hashes: DataFrame):
        self._shards = max(
            1, math.ceil(hashes.count() / (_SHARD_WORDS * _HASHES_PER_WORD))
        )
        sharded_df = hashes.select("hash").mapInArrow(
            partial(_partition_hashes, self._shards),
            "shard bigint, hashes array<bigint>",
        )
        self._words = pin(
            sharded_df.groupBy("shard").applyInArrow(
                _build_shard, "shard bigint, words array<bigint>"
            )
        )
        self.size = 8 * (self._words.agg(F.sum(F.size("words"))).first()[0] or 0)
        """Filter size in bytes."""

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the candidate duplicates: rows of ``df`` whose ``hash`` matches the filter."""

        def hash_field(shift: int, modulus: Column) -> Column:
            return F.shiftrightunsigned("hash", shift) % modulus

        bits = [
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), hash_field(shift, F.lit(64))
            )
            for shift in _BIT_SHIFTS
        ]
        mask = reduce(Column.bitwiseOR, bits)
        word = F.get("words", hash_field(_WORD_SHIFT, F.size("words")).cast("int"))
        sharded_df = df.withColumn(
            "shard", hash_field(_SHARD_SHIFT, F.lit(self._shards))
        )
        joined_df = join_lookup(sharded_df, self._words, "shard", "inner", self.size)
        return joined_df.filter(word.bitwiseAND(mask) == mask).select(df.columns)


def _partition_hashes(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's hashes by shard, keeping at most two copies of each so hot keys do not cause skew."""
    for batch in batches:
        hashes = np.sort(batch["hash"].to_numpy())
        hashes = np.delete(hashes, 2 + np.flatnonzero(hashes[2:] == hashes[:-2]))
        shard_ids = (hashes.view(np.uint64) >> _SHARD_SHIFT).astype(np.int64) % shards
        order = np.argsort(shard_ids)
        starts = np.flatnonzero(run_start_mask(shard_ids[order]))
        hash_lists = to_list_array(hashes[order], np.append(starts, len(hashes)))
        yield pa.record_batch({"shard": shard_ids[order][starts], "hashes": hash_lists})


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(_SHARD_WORDS, np.uint64)
    duplicates = np.zeros(_SHARD_WORDS, np.uint64)
    num_duplicates = 0
    for batch in batches:
        batch_hashes = from_list_array(batch["hashes"])[0].view(np.uint64)
        for start in range(0, len(batch_hashes), _BLOCK_SIZE):
            hashes = np.sort(batch_hashes[start : start + _BLOCK_SIZE])
            words = (hashes >> _WORD_SHIFT) % _SHARD_WORDS
            masks = reduce(
                np.bitwise_or,
                [np.uint64(1) << ((hashes >> shift) % 64) for shift in _BIT_SHIFTS],
            )
            # A block is probed before it is inserted, so duplicates within it are found by comparing adjacent hashes.
            is_seen = (seen[words] & masks == masks) | ~run_start_mask(hashes)
            num_duplicates += np.count_nonzero(
                is_seen & (duplicates[words] & masks != masks)
            )
            np.bitwise_or.at(duplicates, words[is_seen], masks[is_seen])
            np.bitwise_or.at(seen, words, masks)
    while (
        len(duplicates) > 1 and 2 * num_duplicates <= len(duplicates) * _HASHES_PER_WORD
    ):
        duplicates = np.bitwise_or(*np.split(duplicates, 2))
    yield pa.record_batch(
        {"shard": [key[0].as_py()], "words": [duplicates.view(np.int64)]}
    )
