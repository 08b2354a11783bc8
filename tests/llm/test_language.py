import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_dictionaries

SYLLABLES = {
    "aa": "ba ke li mo nu ra",
    "bb": "sch ung ter gé wö pf",
    "cc": "да же ли мо ну ра",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [
        (None, None, "dd"),
        (None, "123", "dd"),
        (None, "no language", None),
        (None, "漢字仮名" * 2_000, "ee"),
    ]
    return train_dictionaries(
        with_conflicting_columns(documents(spark, rows * 2), "texts", "word"),
        dictionary_bytes=4_000,
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).join(
        queries.read(spark, medium_dir, "documents"), "doc_id"
    )
    accuracy_expr, rejection_expr = (
        F.avg(flag.cast("int"))
        for flag in (F.col("lang") == F.col("lang_pred"), F.col("rejected"))
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out").agg(accuracy_expr, rejection_expr).first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_dictionaries_respect_size_limit_and_skip_texts_without_letters(dictionaries):
    assert list(dictionaries) == ["aa", "bb", "cc", "ee"]
    assert all(0 < len(content) <= 4_000 for content in dictionaries.values())


def test_handles_edge_case_and_long_texts(spark, dictionaries):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "12 ?! 😀",
        generate_text(rng, 30, SYLLABLES["cc"]).upper(),
        "漢字仮名漢字仮名",
    ]
    texts += [f"{'1 ' * 600_000}{generate_text(rng, 50, SYLLABLES['bb'])}"] * 2
    result_df = identify_languages(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "score", "language"
        ),
        dictionaries,
    )
    _, languages, scores = zip(*values(result_df, "doc_id", "language", "score"))
    assert languages == ("und", "und", "und", "cc", "ee", "bb", "bb")
    assert scores[:3] == (0, 0, 0) and all(0.9 < score <= 1 for score in scores[3:])


def test_long_text_is_classified_without_truncation(spark, dictionaries):
    rng = random.Random(3)
    minority_text = generate_text(rng, 25_000, SYLLABLES["aa"])
    majority_text = generate_text(rng, 150_000, SYLLABLES["bb"])
    assert len(minority_text) > 128 << 10 and len(majority_text) > 1 << 20
    texts = [
        f"{minority_text} {majority_text}",
        f"{majority_text} {minority_text}",
        majority_text,
        majority_text[:100_000],
    ]
    result_df = identify_languages(documents(spark, enumerate(texts)), dictionaries)
    _, languages, margins = zip(*values(result_df, "doc_id", "language", "margin"))
    assert languages == ("bb",) * 4
    assert margins[2] == pytest.approx(margins[3], rel=0.25)


def test_low_margin_prediction_is_rejected(spark, dictionaries):
    identical_dictionaries = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    result_df = identify_languages(
        documents(spark, [(1, "bake limo")]), identical_dictionaries
    )
    assert values(result_df, "best_language", "margin", "score", "language") == [
        ("aa", 0, 0.5, "und")
    ]


def test_empty_input_and_too_many_languages(spark, dictionaries):
    assert train_dictionaries(documents(spark, [])) == {}
    assert values(
        identify_languages(documents(spark, [(1, "text")]), {}), "language", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
    with pytest.raises(ValueError, match="more than 1 values"):
        train_dictionaries(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )
