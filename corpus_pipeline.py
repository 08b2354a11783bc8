"""Five-stage pipeline that turns raw documents into training tokens using ``tillhouse.llm``.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.minhash import MinHash, drop_near_duplicates
from tillhouse.llm.mixing import resample_documents
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.sources.scratch import IterationCheckpointer

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts match no cues."""
    scored_df = score_toxicity(
        docs.select(COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(~F.col("is_toxic")).select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for changed texts. Rows whose text becomes empty are kept."""
    cleaned_df = queries.remove_boilerplate_lines(docs.select(COLUMNS))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words are always kept.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), MinHash(shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears up to three times; documents with no words are dropped."""
    docs = docs.select(COLUMNS)
    return resample_documents(docs, queries.build_weighted_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and the SHA-256 of the decoded text. Null texts produce no tokens."""
    encoded_df = queries.tokenize_with_round_trip(
        docs.select(COLUMNS), packed=False, tokenizer_dir=None
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokenized mix of the documents in ``sf_dir``, checkpointing each stage to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.pin(stage(spark, docs, sf_dir))
    return docs
