import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.bloom import DuplicateBloomFilter
from tillhouse.llm.lines import drop_repeated_lines

BOILERPLATE_LINE = "All rights are reserved."


def brute_force_line_dedup(texts, select_owner):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_ids_by_key = defaultdict(set)
    for n, lines in enumerate(doc_lines):
        for line in lines:
            doc_ids_by_key[normalize(line)].add(n)
    owner_by_key = {
        key: select_owner(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    deduped = [
        [line for line in lines if owner_by_key.get(normalize(line), n) == n]
        for n, lines in enumerate(doc_lines)
    ]
    return [
        (
            n,
            texts[n] and "\n".join(deduped[n]),
            len(original),
            len(original) - len(deduped[n]),
        )
        for n, original in enumerate(doc_lines)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    line_pool = [generate_text(rng, rng.randint(1, 8)) for _ in range(300)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
    ]
    formatters = [str, str, str.upper, " \t{}\r".format, "\xa0{}".format]
    doc_lines = [
        [
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(200)
    ]
    return [
        *EDGE_CASE_TEXTS * 3,
        *map("\n".join, doc_lines),
        *["\n".join(line_pool[-4:])] * 3,
    ]


def test_line_dedup_matches_brute_force(spark, texts):
    result_df = drop_repeated_lines(documents(spark, enumerate(texts)), keep="last")
    assert values(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts, max)


def test_matches_brute_force_when_bloom_filter_is_too_large_to_broadcast(
    spark, texts, without_broadcasts
):
    result_df = drop_repeated_lines(documents(spark, enumerate(texts)))
    assert values(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts, min)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    unique_df = spark.range(600_000).withColumn("hash", F.xxhash64("id"))
    hot_key_df = (
        spark.range(300_000)
        .select(F.lit(7).cast("bigint").alias("id"))
        .withColumn("hash", F.xxhash64("id"))
    )
    bloom_filter = DuplicateBloomFilter(
        unique_df.union(unique_df.filter("id < 20000")).union(hot_key_df)
    )
    is_duplicate = F.col("id") < 20_000
    true_positives, false_positives = (
        bloom_filter.suspects(unique_df)
        .agg(F.count_if(is_duplicate), F.count_if(~is_duplicate))
        .first()
    )
    assert true_positives == 20_000 and false_positives < 6_000
    assert bloom_filter.size < 5 * 20_000


def test_long_text_is_deduplicated_without_truncation(spark):
    lines = [f"this is line number {n:>6}" for n in range(60_000)]
    docs_df = documents(
        spark,
        [
            (1, "\n".join(lines[1::2])),
            (2, "\n".join(lines[1::2])),
            (3, "\n".join(lines)),
        ],
    )
    assert values(drop_repeated_lines(docs_df), "doc_id", "text")[1:] == [
        (2, ""),
        (3, "\n".join(lines[::2])),
    ]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    other_line = "Another line of some length."
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (2, f"{BOILERPLATE_LINE}\nx"),
        (2, f"y\n{BOILERPLATE_LINE}"),
        *[(3, f"{BOILERPLATE_LINE}\n{other_line}")] * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, BOILERPLATE_LINE)]),
        "n_lines",
        "key",
        "line",
        "lines",
        "hash",
    )
    assert values(
        drop_repeated_lines(docs_df), "doc_id", "text", "n_dropped", "key"
    ) == [
        *[(*rows[0], 0, "extra"), (2, "x", 1, "extra"), (2, "y", 1, "extra")],
        *[(3, other_line, 1, "extra")] * 3,
        (None, BOILERPLATE_LINE, 0, "extra"),
    ]


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
