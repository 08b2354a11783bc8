"""Learn word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them into document vectors.

A word's *index vector* is sparse and random: a few +1/-1 entries derived from the hash of its normalized form, and the
same number from the hash of its shape ("Word," has the shape "Aa,"). Its *context vector* is the sum of its neighbours'
index vectors over the whole corpus. Words are hashed into a fixed number of slots to bound the context table's size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_bytes,
    list_sums,
    offsets_to_parent_indices,
    run_start_mask,
)
from tillhouse.llm.tasks import Columns, map_portions, sanitize_text
from tillhouse.llm.words import normalize_words, hash_words, split_words

DIMENSIONS = 64

_NONZEROS_PER_VECTOR = 4
_POOLING_BATCH_SIZE = 1 << 12

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_CHAR_CLASS_TABLE = np.arange(256, dtype=np.uint8)
_CHAR_CLASS_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_CHAR_CLASS_TABLE[[*string.ascii_uppercase.encode()]] = ord("A")
_CHAR_CLASS_TABLE[[*string.digits.encode()]] = ord("0")


class _IndexedBatch:
    """A tokenized batch with each word's hash slot and index vector. Form entries come first, then shape entries."""

    def __init__(self, texts: pa.Array, slots: int):
        self.ids, self.bounds, vocabulary = split_words(texts)
        self.owners = offsets_to_parent_indices(self.bounds)
        self.forms = hash_words(normalize_words(vocabulary))
        shape_hashes = _hash_shapes(vocabulary)
        self.slots = (self.forms >> 32).astype(np.int64) % slots
        # Each low-order hash byte determines the dimension and sign of one nonzero entry.
        hash_bytes = [
            hashes >> 8 * i & 255
            for hashes in (self.forms, shape_hashes)
            for i in range(_NONZEROS_PER_VECTOR)
        ]
        self.places = [
            hash_byte.astype(np.int32) % DIMENSIONS for hash_byte in hash_bytes
        ]
        self.signs = [np.where(hash_byte < 128, 1, -1) for hash_byte in hash_bytes]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right word ids of every pair of adjacent words within a text."""
        positions = np.flatnonzero(self.owners[1:] == self.owners[:-1])
        return self.ids[positions], self.ids[positions + 1]


def _hash_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = from_bytes(words)
    char_classes = _CHAR_CLASS_TABLE[data]
    keep_mask = run_start_mask(char_classes)
    keep_mask[offsets[offsets < len(data)]] = True
    return hash_words(
        to_binary_array(
            char_classes[keep_mask], lengths_to_offsets(keep_mask)[offsets], pa.binary()
        )
    )


def learn_context_vectors(
    documents: DataFrame, slots: int, text_column: str = "text"
) -> np.ndarray:
    """Learn a unit-length context vector per slot from all texts. Each task emits partial sums for Spark to aggregate."""
    names = [f"d{dimension}" for dimension in range(DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ("slot", *names))
    texts = documents.select(sanitize_text(text_column).alias("text"))
    partial_sums = map_portions(
        texts, "text", partial(_sum_contexts, slots, names), schema
    )
    sums = (
        partial_sums.groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in names])
        .toArrow()
    )
    vectors = np.zeros((slots, DIMENSIONS))
    vectors[sums["slot"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in names]
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def _sum_contexts(
    slots: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums = np.zeros((slots, DIMENSIONS), np.int64)
    for batch in batches:
        words = _IndexedBatch(batch["text"], slots)
        left, right = words.neighbours()
        for word_ids, neighbour_ids in ((left, right), (right, left)):
            row_offsets = words.slots[word_ids] * DIMENSIONS
            for dims, signs in zip(words.places, words.signs):
                np.add.at(
                    sums.ravel(),
                    row_offsets + dims.take(neighbour_ids),
                    signs.take(neighbour_ids),
                )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield {
        "slot": nonzero_slots,
        **dict(zip(names, np.ascontiguousarray(sums[nonzero_slots].T))),
    }


def document_vectors(contexts: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: the mean-pooled form, shape and context vectors, plus pooling statistics.

    The statistics are the norm of each mean (which grows as words repeat), the fraction of words equal to the previous
    word, and the log word count. A text without words maps to all zeros.
    """
    words = _IndexedBatch(texts, len(contexts))
    sums = np.zeros((len(texts), 3, DIMENSIONS))
    row_offsets = words.owners * DIMENSIONS
    for entry_index, (dims, signs) in enumerate(zip(words.places, words.signs)):
        totals = np.bincount(
            row_offsets + dims.take(words.ids),
            signs.take(words.ids),
            len(texts) * DIMENSIONS,
        )
        sums[:, entry_index // _NONZEROS_PER_VECTOR] += totals.reshape(-1, DIMENSIONS)
    slots = words.slots[words.ids]
    for text_index in range(len(texts)):
        for start in range(
            words.bounds[text_index], words.bounds[text_index + 1], _POOLING_BATCH_SIZE
        ):
            stop = min(start + _POOLING_BATCH_SIZE, words.bounds[text_index + 1])
            sums[text_index, 2] += contexts.take(slots[start:stop], axis=0).sum(axis=0)

    word_counts = np.diff(words.bounds)
    means = sums / np.maximum(word_counts, 1)[:, None, None]
    adjacent_repeats = list_sums(
        ~run_start_mask(words.forms[words.ids]) & ~run_start_mask(words.owners),
        words.bounds,
    )
    stats = [
        np.linalg.norm(means, axis=2),
        adjacent_repeats / np.maximum(word_counts, 1),
        np.log1p(word_counts) / 10,
    ]
    return np.column_stack([means.reshape(len(texts), -1), *stats])
