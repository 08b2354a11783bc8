"""Words and lines of a batch of texts. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What is trimmed off a word's ends: ASCII punctuation, and the common typographic quotes, dashes and stops.
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„–—…、。！？，"


class Words(NamedTuple):
    """The words of each text, as positions in the batch's own ``vocabulary``. Equal ids mean equal words."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def word_count(text: Column) -> Column:
    """The number of words in ``text``, by built-in functions; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def split_words(texts: pa.Array) -> Words:
    """The words of ``texts``."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty part.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return Words(
        ids[is_word],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
        encoded.dictionary,
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of ``texts``, split at line feeds, and their bounds. An empty text has one empty line."""
    parts = pc.split_pattern(texts, "\n")
    return parts.flatten(), lengths_to_offsets(parts.value_lengths().to_numpy())


def normalize_words(words: pa.Array) -> pa.Array:
    """``words`` in lower case, without the punctuation around them."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task: the sum of a random number per byte and position."""
    data, bounds = from_bytes(words)
    lengths = np.diff(bounds)
    totals = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64(concat_ranges(np.zeros_like(lengths), lengths) << 8 | data),
        out=totals[1:],
    )
    return splitmix64(np.diff(totals[bounds]))
