"""Word shingling for batches of texts: MinHash signatures to find candidates, and exact shingle sets to verify them.

A text's shingle set holds its distinct word n-grams after ASCII lowercasing. A text with fewer than n words has the
whole word sequence as its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tillhouse.llm.words import Words, hash_words, split_words

SIGNATURE_TYPE = np.dtype("<u2")
"""Signatures keep 16 bits of each MinHash value. Collisions only overestimate similarity, so no matches are lost."""


def _shingle_words(
    words: Words, shingle_size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of word ids per shingle position, and per-text shingle offsets. Id 0 pads short texts."""
    lengths = np.diff(words.bounds)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, shingle_size), 0)
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    offsets = lengths_to_offsets(padded_lengths)
    ids = np.zeros(offsets[-1], np.int64)
    ids[concat_ranges(offsets[:-1], lengths)] = words.ids + 1
    starts = concat_ranges(offsets[:-1], shingle_counts)
    return (
        ids[starts + position] for position in range(shingle_size)
    ), lengths_to_offsets(shingle_counts)


def _deduplicate_sorted_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle sets as flat values and offsets. Shingles get exact ids, not hashes, so they cannot collide."""
    words = split_words(pc.ascii_lower(texts))
    ids_by_position, offsets = _shingle_words(words, shingle_size)
    alphabet_size = len(words.vocabulary) + 1
    codes = np.zeros(offsets[-1], np.int64)
    for ids in ids_by_position:
        if int(codes.max(initial=0) + 1) * alphabet_size >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * alphabet_size + ids
    return _deduplicate_sorted_lists(np.unique(codes, return_inverse=True)[1], offsets)


def compute_signatures(
    texts: pa.Array, shingle_size: int, num_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and MinHash signature of ``num_hashes`` values. Empty sets have zero minima."""
    words = split_words(pc.ascii_lower(texts))
    ids_by_position, offsets = _shingle_words(words, shingle_size)
    word_hashes = np.append(np.uint64(0), hash_words(words.vocabulary))
    hashes = np.zeros(offsets[-1], np.uint64)
    for ids in ids_by_position:
        hashes = splitmix64(hashes ^ word_hashes[ids])
    hashes, offsets = _deduplicate_sorted_lists(hashes, offsets)

    set_sizes = np.diff(offsets)
    keys = hashes.astype(np.uint32)
    non_empty = np.flatnonzero(set_sizes)
    permuted = np.empty_like(keys)
    min_hashes = np.zeros((len(texts), num_hashes), np.uint32)
    # Multiplying by an odd number permutes the 32-bit integers.
    for i, multiplier in enumerate(
        splitmix64(np.arange(num_hashes) + seed * num_hashes).astype(np.uint32) | 1
    ):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), offsets[non_empty]
        )
    return set_sizes, splitmix64(min_hashes).astype(SIGNATURE_TYPE)
