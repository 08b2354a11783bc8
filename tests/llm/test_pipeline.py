import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tillhouse.llm import queries
from tillhouse.sources.scratch import pin
from tillhouse.statements import load_sql

FOOTER = "A footer that all these pages share."


def with_char_counts(df):
    return df.withColumn("n_chars", F.length("text").cast("bigint"))


@pytest.mark.parametrize(
    "query, table",
    [(queries.url_verdicts, "pages"), (queries.line_duplicates, "documents")],
)
def test_queries_match_reference_sql(spark, medium_dir, query, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(load_sql("llm", query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, medium_dir).toArrow(), expected)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_file):
    rng = random.Random(1)
    # "grobnik" is a made-up word that stands in for a toxic term.
    texts = [
        generate_text(rng, 90)
        + " You grobnik." * (n < 10)
        + f"\n{FOOTER}" * (5 <= n < 15)
        for n in range(50)
    ]
    texts += [
        texts[20],
        f"{texts[21]} more",
        generate_text(rng, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, "rare" if 30 <= n < 33 else None)
        for n, text in enumerate(texts)
    ]
    rows += [rows[40], (None, "no id")]
    docs_df = with_conflicting_columns(
        with_char_counts(documents(spark, rows)), "score", "n_dropped", "kept"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(50).selectExpr("id AS doc_id", "int(id < 10) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs_df.columns == corpus_pipeline.COLUMNS
        docs_df = pin(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter([*range(10, len(texts)), 40, None])
    )
    assert [
        row.doc_id for row in outputs["line_dedup"] if FOOTER in (row.text or "")
    ] == [14]
    assert all(
        (row.n_chars or 0) == len(row.text or "") for row in outputs["line_dedup"]
    )
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter([40, 50, 51])
    assert set(id_counts["mixing"]) <= set(id_counts["near_dedup"]) and [
        id_counts["mixing"][n] for n in (30, 31, 32)
    ] == [3, 3, 3]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text).ids)
        for row in outputs["mixing"]
    )
    assert Counter((row.doc_id, *row.token_ids) for row in outputs["bpe"]) == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    with_char_counts(documents(spark, [])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []
