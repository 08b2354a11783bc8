import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    connected_component_labels,
    with_conflicting_columns,
    split_words,
)
from tests.support import values
from tillhouse.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
    filter_candidate_pairs,
)
from tillhouse.llm.shingles import compute_signatures


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_near_duplicates(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    components = connected_component_labels(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with clusters around the threshold, chained small edits, a shared passage and exact duplicates."""
    rng = random.Random(1)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b c",
        "A  b\nC",
        "É b c",
        "é b c",
        *[generate_text(rng, 50)] * 40,
    ]
    for cluster_size, max_edits in [(60, 2), (60, 4), (30, 8)]:
        base_text = generate_text(rng, 120)
        corpus += [
            apply_random_edits(rng, base_text, rng.randint(1, max_edits))
            for _ in range(cluster_size)
        ]
    for _ in range(15):
        corpus.append(apply_random_edits(rng, corpus[-1], 2))
    passage = generate_text(rng, 60)
    corpus += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(50)]
    rng.shuffle(corpus)
    return corpus


def test_components_match_brute_force(spark, texts):
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(shingle_words=4)
    )
    assert values(result_df) == brute_force_near_duplicates(texts, 4)


def test_matches_brute_force_with_small_blocks_and_no_broadcasts(
    spark, texts, without_broadcasts
):
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(block_shingles=600)
    )
    assert values(result_df) == brute_force_near_duplicates(texts, 5)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = make_numbered_words(10_000, 200_000)
    texts = [
        make_numbered_words(0, 84),
        make_numbered_words(0, 104),
        make_numbered_words(500, 83),
        make_numbered_words(500, 104),
    ]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text} {make_numbered_words(500_000, 60_000)}",
    ]
    assert values(
        group_near_duplicates(documents(spark, enumerate(texts))), "component_id"
    ) == [0, 0, 2, 3, 4, 4, 6]


def test_candidate_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash()
    left_idx = np.arange(0, 4_000, 2)

    def count_retained_pairs(n_shared):
        texts = [
            make_numbered_words(200 * n, size + 4)
            for n in range(len(left_idx))
            for size in (n_shared, 100)
        ]
        _, signatures = compute_signatures(
            pa.array(texts), 5, minhash.length, minhash.seed
        )
        assert (
            signatures[left_idx] == signatures[left_idx + 1]
        ).mean() == pytest.approx(n_shared / 100, abs=0.005)
        return len(
            filter_candidate_pairs(
                signatures, left_idx, left_idx + 1, minhash.fewest_matches()
            )[0]
        )

    assert count_retained_pairs(80) == len(left_idx)
    assert count_retained_pairs(45) == 0


def test_lower_miss_probability_prunes_less_aggressively():
    aggressive, conservative = (
        MinHash(miss_probability=probability).fewest_matches()
        for probability in (0.1, 1e-9)
    )
    assert list(aggressive) == [32, 64, 96, 128, 160]
    assert all(conservative[n] < aggressive[n] < 0.8 * n for n in aggressive)


def test_dedup_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "same text"),
        (2, "own text"),
        (None, "same text"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (3, None), (4, None)]), "kept", "node", "signature"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "own text"),
        (3, None),
        (4, None),
        (None, "alone"),
    ]


def test_keeps_one_row_per_group_when_ids_tie(spark, without_broadcasts):
    rows = [
        (1, make_numbered_words(0, 100)),
        (1, make_numbered_words(0, 101)),
        (None, make_numbered_words(200, 100)),
        (None, make_numbered_words(200, 101)),
    ]
    rows += [(2, "same text", "fr"), *[(2, "same text", "de")] * 100, (3, ""), (3, "")]
    docs_df = with_conflicting_columns(documents(spark, rows), "whole").withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert values(deduped_df, "doc_id", "lang") == [
        (1, None),
        (2, "de"),
        (3, None),
        (3, None),
        (None, None),
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
