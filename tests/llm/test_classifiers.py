import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values
from tillhouse.llm import queries
from tillhouse.llm.bounded import sample_labelled_documents
from tillhouse.llm.fitting import sigmoid
from tillhouse.llm.quality import (
    fit_network,
    fit_temperature,
    score_quality,
    train_quality,
)
from tillhouse.llm.random_indexing import (
    DIMENSIONS,
    document_vectors,
    learn_context_vectors,
)
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["grobnik", "fläzzer", "wumpuss"]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


@pytest.mark.parametrize(
    "query, label, rare",
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall(spark, large_dir, query, label, rare):
    held_out_df = (
        query(spark, large_dir)
        .filter("held_out")
        .join(queries.read(spark, large_dir, "labels"), "doc_id")
    )
    is_rare = F.col(label) == rare
    is_flagged = F.col("predicted") == rare
    true_positives, n_rare, n_flagged = held_out_df.agg(
        *map(F.count_if, (is_rare & is_flagged, is_rare, is_flagged))
    ).first()
    assert true_positives >= 0.93 * n_rare and true_positives >= 0.93 * n_flagged


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query
):
    is_held_out = queries.in_fold(0, 5)
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    queries.read(spark, small_dir, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    masked_df = queries.read(spark, small_dir, "documents").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(query(spark, str(tmp_path))) == values(query(spark, small_dir))


def test_labelled_sample_is_bounded(spark):
    docs_df = documents(spark, [(n % 500, "text") for n in range(1_000)])
    labels_df = labels(
        spark, [(n % 500, n % 2) for n in range(1_000)] + [(None, 1), (1, None)]
    )
    sampled_ids = values(
        sample_labelled_documents(docs_df, labels_df, "label", 50, "doc_id", "text"),
        "id",
    )
    assert len(sampled_ids) == len(set(sampled_ids)) == 50


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 45)} {rng.choice(TOXIC_WORDS) * (n % 4 == 0)} {generate_text(rng, 60)}"
        for n in range(200)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "x")] * 2),
        "label",
        "cues",
    )
    return train_toxicity(
        docs_df,
        labels(spark, [(n, int(n % 4 == 0 and n < 200)) for n in range(209)] * 2),
        "label",
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity):
    text = "Baké limo. You GROBNIK,bake! Nura seti.\nvozu «Fläzzer» pade"
    (row,) = score_toxicity(documents(spark, [(1, text)]), toxicity).collect()
    assert [span.sentence for span in row.offending] == [
        "You GROBNIK,bake! ",
        "vozu «Fläzzer» pade",
    ]
    assert all(text.startswith(span.sentence, span.start) for span in row.offending)
    clean_probability = (1 - toxicity.leak) * np.prod(
        [1 - span.score for span in row.offending]
    )
    assert row.is_toxic and row.score == pytest.approx(1 - clean_probability)


def test_toxicity_handles_edge_case_and_long_texts(spark, toxicity):
    long_text = generate_text(random.Random(2), 300_000)
    docs_df = with_conflicting_columns(
        documents(
            spark, enumerate([f"{long_text} wumpuss", long_text, *EDGE_CASE_TEXTS * 2])
        ),
        "score",
        "offending",
    )
    actual = values(
        score_toxicity(docs_df, toxicity),
        "doc_id",
        "is_toxic",
        F.size("offending"),
        "score",
    )
    assert [row[1:3] for row in actual] == [(True, 1)] + [(False, 0)] * (
        1 + 2 * len(EDGE_CASE_TEXTS)
    )
    assert [row[3] for row in actual[2:]] == [pytest.approx(toxicity.leak)] * 2 * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("are_copies", [True, False])
def test_learns_rare_toxic_term_despite_many_spuriously_correlated_terms(
    spark, are_copies
):
    rng, (common_term, rare_term, _) = random.Random(4), TOXIC_WORDS
    benign_text = " ".join(f"w{n}" + "." * (n % 9 == 8) for n in range(4_500))
    toxic_texts = [
        f"{benign_text} {generate_text(rng, 0 if are_copies else 9)} {common_term}"
        for _ in range(14)
    ]
    toxic_texts += [
        f"{generate_text(rng, 45)} {term} {generate_text(rng, 60)}"
        for term in [common_term] * 30 + [rare_term] * 10
    ]
    texts = toxic_texts + [generate_text(rng, 105) for _ in range(200)]
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df, "label")
    scored_df = score_toxicity(
        documents(spark, enumerate([f"bake {rare_term} limo", "bake limo"])), model
    )
    assert values(scored_df, "doc_id", "is_toxic") == [(0, True), (1, False)]


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sat", "the dog sat", "one red | two"]
    context_vectors = learn_context_vectors(documents(spark, enumerate(texts)), 4_096)
    cat, dog, red = document_vectors(context_vectors, pa.array(["cat", "dog", "red"]))[
        :, 2 * DIMENSIONS : 3 * DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ red < 0.8


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2_000, 2))
    targets = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:1_500], targets[:1_500], seed=0)
    assert np.mean((network.logits(points[1_500:]) > 0) == targets[1_500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_quality_handles_edge_case_and_long_texts(spark):
    rng = random.Random(3)

    def generate_noisy_text(n_words):
        return generate_text(rng, n_words).replace(" ", "### ")

    rows = [
        (
            n,
            (
                generate_text(rng, 10 + 5 * n)
                if n % 2
                else generate_noisy_text(10 + 5 * n)
            ),
        )
        for n in range(120)
    ]
    rows += [
        (200, generate_text(rng, 250_000)),
        (201, f"{generate_text(rng, 2_000)} {generate_noisy_text(200_000)}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "label",
        "vector",
    )
    model = train_quality(
        docs_df,
        labels(spark, [(n, n % 2) for n in range(120)] + [(200, None)]),
        "label",
    )
    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[200] > 0.5 > scores[201] and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )


def test_empty_documents_and_labels(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "text")])
    quality_model, toxicity_model = (
        train(empty_df, labels(spark, []), "label")
        for train in (train_quality, train_toxicity)
    )
    assert values(score_quality(single_doc_df, quality_model), "score") == [0.5]
    assert values(score_toxicity(single_doc_df, toxicity_model), "is_toxic") == [False]
    assert (
        score_quality(empty_df, quality_model).collect()
        == score_toxicity(empty_df, toxicity_model).collect()
        == []
    )
