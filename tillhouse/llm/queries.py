"""Predefined queries that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.embeddings import link_embeddings
from tillhouse.llm.language import UNDETERMINED, identify_languages, train_dictionaries
from tillhouse.llm.lines import drop_repeated_lines
from tillhouse.llm.minhash import MinHash, group_near_duplicates
from tillhouse.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from tillhouse.llm.quality import score_quality, train_quality
from tillhouse.llm.repetition import check_repetition
from tillhouse.llm.tasks import sanitize_text
from tillhouse.llm.tokens import encode_documents
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.llm.urls import ALLOW, BLOCK, Rule, index_rules, classify_urls
from tillhouse.sources.files import get_table_path

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_label_held_out() -> Column:
    return in_fold(0, 5)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~_is_label_held_out())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the 20% holdout."""
    return train_toxicity(
        read(spark, data_dir, "documents"), _training_labels(spark, data_dir)
    )


def remove_boilerplate_lines(documents: DataFrame) -> DataFrame:
    """Remove lines of 20+ characters that appear in three or more documents, keeping them only in the latest one."""
    return drop_repeated_lines(documents, min_length=20, min_documents=3, keep="last")


def build_weighted_mix(documents: DataFrame) -> MixResult:
    """Build a mix the same size as ``documents``, with source weights cycling through 1, 2, 3 and at most three epochs."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def tokenize_with_round_trip(
    documents: DataFrame, packed: bool, tokenizer_dir: str | None
) -> DataFrame:
    """Add token ids and the SHA-256 digest of the decoded text. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    encoded = encode_documents(
        documents, tokenizer_file, packed=packed, round_trip=True
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag at a cosine similarity threshold of 0.95."""
    return link_embeddings(read(spark, data_dir, "embeddings"), threshold=0.95)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return check_repetition(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("covered_words", "longest_repeat"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, with its source's size and target."""
    mix = build_weighted_mix(read(spark, data_dir, "documents"))
    return mix.documents.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions. Training excludes the held-out third."""
    documents = read(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        train_dictionaries(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, using four-word shingles and a 0.8 similarity threshold."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), MinHash(shingle_words=4, threshold=0.8)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, index_rules(spark, URL_RULES)).drop("url")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and the digest of the remaining text."""
    cleaned = remove_boilerplate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text("text"), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Training excludes the labels of the 20% holdout."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        documents, train_quality(documents, _training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = tokenize_with_round_trip(
        read(spark, data_dir, "documents").select("doc_id", "text"), True, tokenizer_dir
    )
    ids_digest = F.sha2("token_ids", 256).alias("ids_sha256")
    return encoded.select(
        "doc_id", "n_tokens", ids_digest, "decoded_sha256", "n_chunks", "n_reused"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Training excludes the labels of the 20% holdout."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )
