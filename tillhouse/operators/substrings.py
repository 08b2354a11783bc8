"""A substring join that uses an n-gram inverted index to avoid a cross join of search strings (needles) and texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import pin

NGRAM_WIDTHS = (0, 1, 2, 4, 8, 16)
"""Lengths of the indexed n-grams. Width 0 allows an empty needle to match every text."""


def _explode_ngrams(text_col: str, width: Column) -> Column:
    """Explode ``text_col`` into its distinct n-grams of ``width`` characters."""
    last_start = F.length(text_col) - width + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
    return F.explode(
        F.array_distinct(
            F.transform(starts, lambda start: F.substring(text_col, start, width))
        )
    )


def _needle_ngrams(needles: DataFrame) -> DataFrame:
    """Return distinct (``needle``, ``gram``) rows, using the largest indexed width that fits each needle."""
    max_width = F.array_max(
        F.filter(F.lit(list(NGRAM_WIDTHS)), lambda width: width <= F.length("needle"))
    )
    with_width = (
        needles.filter(F.col("needle").isNotNull())
        .distinct()
        .withColumn("width", max_width)
    )
    return with_width.select(
        "needle", _explode_ngrams("needle", F.col("width")).alias("gram")
    )


def build_inverted_index(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Index each distinct ``text``, with its row count as ``copies``, by every n-gram in ``ngrams`` it contains."""
    postings = (
        texts.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("width", F.explode(F.lit(list(NGRAM_WIDTHS))))
        .select("text", "copies", _explode_ngrams("text", F.col("width")).alias("gram"))
    )
    return lookup_join(postings, ngrams.select("gram").distinct(), "gram", "left_semi")


def count_containing(
    needles: DataFrame, texts: DataFrame, block_texts: int = 10_000
) -> DataFrame:
    """Count the rows of ``texts`` that contain each distinct ``needle``. Needles with no matches are omitted.

    Texts are indexed by the n-grams that occur in the needles. A text that contains a needle also contains all of its
    n-grams, so each needle is compared only with the posting list of its rarest maximum-width n-gram. If even that
    n-gram is common, its posting list is distributed across tasks in blocks of about ``block_texts`` texts.
    """
    needle_ngrams = _needle_ngrams(needles)
    postings = pin(build_inverted_index(texts, needle_ngrams))
    frequencies = postings.groupBy("gram").agg(F.count("*").alias("texts"))
    num_blocks = F.ceil(F.col("texts") / block_texts)
    # Nulls sort first, so an n-gram that appears in no text is picked as the rarest and its needle gets no candidates.
    rarest_ngrams = (
        lookup_join(needle_ngrams, frequencies, "gram")
        .groupBy("needle")
        .agg(F.min(F.struct("texts", "gram")).alias("rarest"))
        .select("needle", "rarest.*")
        .select(
            "needle",
            "gram",
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
    )
    salted_postings = lookup_join(postings, frequencies, "gram", "inner").withColumn(
        "block", F.pmod(F.xxhash64("text"), num_blocks)
    )
    return (
        rarest_ngrams.join(salted_postings, ["gram", "block"])
        .filter(F.contains("text", "needle"))
        .groupBy("needle")
        .agg(F.sum("copies").alias("matches"))
    )
