"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is compressed in chunks with
each dictionary and assigned the language with the smallest compressed size, unless the margin over the runner-up is too
small. Prediction requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_bytes,
    offsets_to_parent_indices,
    run_start_mask,
)
from tillhouse.llm.tasks import Columns, map_portions, sanitize_text, with_arrow_columns
from tillhouse.llm.words import normalize_words, split_words
from tillhouse.operators.ordered import running_sum, scan_groups
from tillhouse.sources.scratch import pin

UNDETERMINED = "und"

_LETTER = r"\pL"
_MAX_WORD_CHARACTERS = 64

# Shorter matches occur in every language's dictionary, and a faster search misses too many of the longer ones.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 16,
}
_PADDING = b" " * 32
"""Appended to each chunk because Zstandard does not search for matches in the last bytes of its input."""
_CHUNK_BYTES = 32 << 10
"""A frame cannot reference its dictionary beyond the window size, so each chunk is compressed as a separate frame."""

_BYTES = np.arange(256, dtype=np.uint8)
_LETTER_OR_SPACE = np.where(
    np.isin(_BYTES, list(string.ascii_letters.encode())) | (_BYTES > 127),
    _BYTES,
    ord(" "),
)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and collapse each run of ASCII digits, punctuation and whitespace into a single space."""
    data, offsets = from_bytes(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = (data != ord(" ")) | run_start_mask(data)
    return pc.ascii_trim_whitespace(
        to_binary_array(
            data[keep_mask], lengths_to_offsets(keep_mask)[offsets], pa.string()
        )
    )


def _split_padded_chunks(text: bytes) -> list[bytes]:
    """Split ``text`` into consecutive padded chunks. Always returns at least one chunk."""
    return [
        b" " + text[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(text) or 1, _CHUNK_BYTES)
    ]


def train_dictionaries(
    documents: DataFrame,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 64 << 10,
    max_languages: int = 1_000,
    language_column: str = "lang",
    text_column: str = "text",
) -> dict[str, bytes]:
    """Train one dictionary per language from a hash-based sample of about ``sample_documents`` full texts each.

    Words are ranked by document frequency over distinct texts. The most frequent are placed last, where references to
    them are cheapest to encode. Rows with a null language or no letters are ignored. Raises ``ValueError`` if there are
    more than ``max_languages`` languages, which bounds the data that is collected and broadcast.
    """
    rows = documents.select(
        F.col(language_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    language_counts = pin(
        rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    if language_counts.count() > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values.")
    uniform_hash = F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5
    with_counts = rows.join(F.broadcast(language_counts), "lang")
    sample = with_counts.filter(
        uniform_hash * F.col("texts") <= sample_documents
    ).select("lang", sanitize_text("text").alias("text"))

    words = map_portions(
        sample.distinct(),
        "text",
        _count_words,
        "lang string, word binary, texts bigint",
    )
    words = pin(
        words.groupBy("lang", "word").agg(
            (-F.sum("texts")).alias("rarity"), F.xxhash64("word").alias("draw")
        )
    )
    ranked = scan_groups(
        words,
        ["lang"],
        ["rarity", "draw", "word"],
        filled=running_sum(F.length("word") + 1),
    )
    top_words = ranked.filter(F.col("filled") <= dictionary_bytes)
    word_lists = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)["word"]
    )
    return {
        language: b" ".join([*words, b""])
        for language, words in sorted(word_lists.collect())
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each word's document frequency per language. Overlong words (e.g. in scripts without spaces) are split."""
    for batch in batches:
        long_word_pattern = rf"([^ ]{{{_MAX_WORD_CHARACTERS}}})"
        words = split_words(
            pc.replace_substring_regex(
                _normalize_texts(batch["text"]), long_word_pattern, r"\1 "
            )
        )
        normalized_vocab = normalize_words(words.vocabulary)
        doc_indices = offsets_to_parent_indices(words.bounds)
        occurrences = pa.table(
            {
                "lang": batch["lang"].take(doc_indices),
                "text": doc_indices,
                "word": normalized_vocab.take(words.ids),
            }
        )
        occurrences = occurrences.filter(
            pc.match_substring_regex(normalized_vocab, _LETTER).take(words.ids)
        )
        counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        for count_batch in counts.to_batches():
            yield {
                "lang": count_batch["lang"],
                "word": count_batch["word"],
                "texts": count_batch["text_count_distinct"],
            }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Add ``best_language``, its ``margin``, a ``score`` between 0 and 1, and the accepted ``language`` for each text.

    The margin is the best dictionary's relative reduction in compressed size over the runner-up. If it is below
    ``min_margin``, the prediction is rejected and ``language`` is ``und``. The score is the best language's normalized
    weight, where each additional compressed byte halves a language's weight. Ties go to the language that sorts first,
    with a margin of 0. If a text is null or has no letters, or if ``dictionaries`` is empty, both language columns are
    ``und`` and the score is 0.
    """
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    scorable_text = F.when(
        F.col(text_column).rlike(_LETTER), sanitize_text(text_column)
    ).otherwise("")
    schema = "best_language string, margin double, score double"
    scored = with_arrow_columns(
        documents, scorable_text, _CompressionScorer(broadcast_dictionaries), schema
    )
    accepted_language = F.when(F.col("margin") >= min_margin, F.col("best_language"))
    return scored.withColumn("language", accepted_language.otherwise(UNDETERMINED))


class _CompressionScorer:
    """Scores texts by their compressed size under each dictionary. Dictionaries are precomputed once per task."""

    def __init__(self, dictionaries: Broadcast):
        self._dictionaries = dictionaries

    @cached_property
    def _by_language(self) -> dict[str, zstandard.ZstdCompressor]:
        compressors = {}
        for language, content in self._dictionaries.value.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            params = zstandard.ZstdCompressionParameters(
                window_log=max(17, len(content).bit_length()), **_COMPRESSION_PARAMS
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[language] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors

    def __call__(self, texts: pa.Array) -> Columns:
        languages = np.array([*self._by_language, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        scores = np.zeros(len(texts))
        non_empty = np.flatnonzero(pc.binary_length(texts).to_numpy())
        if len(non_empty) and self._by_language:
            chunked_texts = [
                _split_padded_chunks(text)
                for text in _normalize_texts(texts.take(non_empty))
                .cast(pa.binary())
                .to_pylist()
            ]
            chunks = [chunk for text in chunked_texts for chunk in text]
            offsets = lengths_to_offsets([len(text) for text in chunked_texts])
            sizes = np.array(
                [
                    [len(compressor.compress(chunk)) for chunk in chunks]
                    for compressor in self._by_language.values()
                ]
            )
            sizes = np.add.reduceat(sizes, offsets[:-1], axis=1)
            sorted_sizes = np.sort(sizes, axis=0)
            best_idx[non_empty] = sizes.argmin(axis=0)
            margins[non_empty] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1
            )
            scores[non_empty] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0)
        return {
            "best_language": languages[best_idx],
            "margin": margins,
            "score": scores,
        }
