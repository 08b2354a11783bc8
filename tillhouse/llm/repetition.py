"""Quality rules that flag repetitive texts, using a word-level suffix array.

Suffixes that start with the same words form an interval of the suffix array, and the interval's minimum longest common
prefix (LCP) is a right-maximal repeat. The deepest interval containing a suffix gives the longest repeat starting at
that position. Repeats that are also left-maximal are the maximal repeats, and the union of their spans is the repeated
part of the text. Each text is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    distinct,
    from_bytes,
    list_sums,
    offsets_to_parent_indices,
)
from tillhouse.llm.suffix_array import lcp_array, suffix_array
from tillhouse.llm.tasks import Columns, sanitize_text, with_arrow_columns
from tillhouse.llm.words import Words, split_lines, split_words

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_words bigint, longest_repeat bigint, repeat_spans array<struct<first_word: bigint, words: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. The first three fields define the base rules."""

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    """Maximum percentage of words covered by repeated n-grams of length ``window_words``."""
    min_repeat_words: int = 5
    max_covered_percent: int = 30
    """Maximum percentage of words covered by maximal repeats of at least ``min_repeat_words`` words."""
    max_repeat_words: int = 200


def check_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and flags for failing the base rules (``base_failed``) and passing all rules (``kept``).

    The metrics are ``n_words``, code points in words (``word_chars``), ``n_symbols``, non-blank lines that duplicate an
    earlier line (``n_dup_lines``), words in repeated n-grams (``n_repeat_words``), the ``repeat_spans`` and their
    ``covered_words``, and the ``longest_repeat`` in words. A repeat's first occurrence is counted, and occurrences may
    overlap. Null or empty text gets 0 for every metric and so fails ``min_words``. Identical rows get identical results.
    """
    metrics = with_arrow_columns(
        documents,
        sanitize_text(text_column),
        partial(_compute_metrics, rules),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    passes_coverage = (
        100 * F.col("covered_words") <= rules.max_covered_percent * n_words
    )
    passes_all = (
        ~base_failed
        & passes_coverage
        & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_all})


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = split_words(texts)
    vocab_bytes, vocab_offsets = from_bytes(words.vocabulary)
    symbol_counts = list_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
    starts, lengths = _maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(words.bounds, starts, "right") - 1, lengths
    )

    _, window_lengths, window_offsets = _merge_spans(
        starts, lengths, rules.window_words, words.bounds
    )
    span_starts, span_lengths, span_offsets = _merge_spans(
        starts, lengths, rules.min_repeat_words, words.bounds
    )
    relative_starts = (
        span_starts - words.bounds[offsets_to_parent_indices(span_offsets)]
    )
    spans = pa.StructArray.from_arrays(
        [relative_starts, span_lengths], ["first_word", "words"]
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": list_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        ),
        "n_symbols": list_sums(symbol_counts[words.ids], words.bounds),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": list_sums(window_lengths, window_offsets),
        "covered_words": list_sums(span_lengths, span_offsets),
        "longest_repeat": longest_repeat,
        "repeat_spans": to_list_array(spans, span_offsets),
    }


def _maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeat occurrence not contained in a longer one, ordered by start.

    One suffix array is built for the whole batch. Each text gets its own symbol range and end sentinel, so repeats
    never match across texts.
    """
    alphabet_size = len(words.vocabulary) + 1
    text_ids = np.arange(len(words.bounds) - 1)
    symbols = np.insert(
        offsets_to_parent_indices(words.bounds) * alphabet_size + words.ids + 1,
        words.bounds[1:],
        text_ids * alphabet_size,
    )
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    depths = np.empty_like(lcp)
    depths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    lengths = np.delete(depths, words.bounds[1:] + text_ids)
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray, min_length: int, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge repeats of at least ``min_length`` words into disjoint spans. Return starts, lengths and per-text offsets."""
    starts, stops = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    # No repeat is contained in another, so the stops are sorted just like the starts.
    is_new_span = starts >= np.append(0, stops)[:-1]
    return (
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)] - starts[is_new_span],
        np.searchsorted(starts[is_new_span], offsets),
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = (
        offsets_to_parent_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    return list_sums(has_word, offsets) - np.bincount(
        distinct(keys[has_word]) // len(lines), minlength=len(texts)
    )
