import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values
from tillhouse.llm.repetition import check_repetition
from tillhouse.llm.suffix_array import lcp_array, suffix_array


def repeated_positions(words, width):
    ngrams = [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeat = 0
    while repeated_positions(words, longest_repeat + 1):
        longest_repeat += 1
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions(words, 3)),
        "covered_words": len(repeated_positions(words, 5)),
        "longest_repeat": longest_repeat,
    }


@given(st.lists(st.integers(1, 3), max_size=60))
@hypothesis_settings(database=None, deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        [a == b for a, b in zip(symbols[x:], symbols[y:])].index(False)
        for x, y in zip(order, order[1:])
    ]
    assert lcp_array(np.array(symbols), order).tolist() == [0, *expected_lcp]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "A ", "é# ", "\n", "a b\n", "<|>\t", " \r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(tokens[: rng.randint(1, 8)], k=n)) for n in range(120)],
    ] * 2
    result_rows = check_repetition(documents(spark, enumerate(texts))).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        expected = brute_force_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        covered_positions = [
            span.first_word + n for span in row.repeat_spans for n in range(span.words)
        ]
        assert covered_positions == sorted(repeated_positions(split_words(row.text), 5))
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )


def test_threshold_boundaries(spark):
    def make_text(passage_words, total_words):
        passage = [f"r{n}" for n in range(passage_words)]
        return " ".join(
            [
                *passage,
                *[f"w{n}" for n in range(total_words - 2 * passage_words)],
                *passage,
            ]
        )

    cases = [
        (0, 49),
        (0, 50),
        (15, 100),
        (16, 100),
        (25, 100),
        (26, 100),
        (200, 5_000),
        (201, 5_000),
    ]
    result_df = check_repetition(
        documents(spark, enumerate(make_text(*case) for case in cases))
    )
    assert [row[1:] for row in values(result_df, "doc_id", "base_failed", "kept")] == [
        *[(True, False), (False, True)],
        *[(False, True), (False, False)],
        *[(False, False), (True, False)],
        *[(False, True), (False, False)],
    ]


def test_long_texts_are_not_truncated(spark):
    unique_words = " ".join(f"w{n}" for n in range(300_000))
    docs_df = documents(
        spark, [(1, "x " * 300_000), (2, f"{unique_words} w0 w1 w2 w3 w4 w5")]
    )
    actual = values(
        check_repetition(docs_df), "doc_id", "covered_words", "longest_repeat"
    )
    assert actual == [(1, 300_000, 299_999), (2, 12, 6)]


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, generate_text(random.Random(2), 80))] * 2),
        "kept",
        "n_words",
    )
    assert (
        values(check_repetition(docs_df), "doc_id", "n_words", "kept", "`a.b`")
        == [(None, 80, True, "extra")] * 2
    )
    assert check_repetition(documents(spark, [])).collect() == []
