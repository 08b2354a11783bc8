"""Quality classifier built from pooled random-indexing vectors, a two-layer network and temperature scaling.

Word vectors are learned from the whole corpus (see ``random_indexing``). Spark pools a bounded sample of labelled texts
into document vectors, and only those are collected to the driver to fit the network. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, from_list_array
from tillhouse.llm.bounded import sample_labelled_documents
from tillhouse.llm.fitting import Adam, sigmoid, softplus
from tillhouse.llm.random_indexing import document_vectors, learn_context_vectors
from tillhouse.llm.tasks import Columns, sanitize_text, with_arrow_columns

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1_500
_BATCH_ROWS = 256
_WEIGHT_DECAY = 0.02
"""Relative to the loss summed over the sample, so regularization weakens as the sample grows."""
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_ROWS = 20


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and a linear output that gives the log-odds of label 1."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return self.hidden(vectors) @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: word context vectors, the network and the temperature that its logits are divided by."""

    contexts: np.ndarray
    network: Network
    temperature: float


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_documents: int = 20_000,
    word_slots: int = 1 << 14,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Learn word vectors from all ``documents`` and fit the network on at most ``sample_documents`` labelled ones.

    A fifth of the sample's distinct texts is held out to calibrate the temperature, unless that gives too few rows to
    be reliable. Null labels are ignored, and duplicate ids count once. Without labels, every text scores 0.5.
    """
    contexts = learn_context_vectors(documents, word_slots, text_column)
    contexts_broadcast = documents.sparkSession.sparkContext.broadcast(contexts)
    num_features = document_vectors(contexts, pa.array([""])).shape[1]

    def vectorize_batch(texts: pa.Array) -> Columns:
        vectors = document_vectors(contexts_broadcast.value, texts).astype(np.float32)
        return {
            "vector": to_list_array(
                vectors.ravel(), np.arange(len(texts) + 1) * num_features
            )
        }

    sample = sample_labelled_documents(
        documents, labels, label_column, sample_documents, id_column, text_column
    )
    sample = sample.withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    table = (
        with_arrow_columns(
            sample, F.col("text"), vectorize_batch, "vector array<float>"
        )
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    vectors = from_list_array(table["vector"].combine_chunks())[0].reshape(
        -1, num_features
    )
    targets = table["label"].to_numpy().astype(float)
    is_held_out = table["calibrates"].to_numpy().astype(bool)
    if is_held_out.sum() < _MIN_CALIBRATION_ROWS:
        return QualityModel(contexts, fit_network(vectors, targets, seed), 1.0)
    network = fit_network(vectors[~is_held_out], targets[~is_held_out], seed)
    return QualityModel(
        contexts,
        network,
        fit_temperature(network.logits(vectors[is_held_out]), targets[is_held_out]),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the calibrated probability of label 1.

    Null text is scored as empty text, whose vector is all zeros. Identical texts get identical scores.
    """
    contexts_broadcast = documents.sparkSession.sparkContext.broadcast(model.contexts)
    network = model.network
    temperature = model.temperature

    def score_batch(texts: pa.Array) -> Columns:
        # Round because the last digits of a matrix product vary with the batch size.
        return {
            "score": sigmoid(
                network.logits(document_vectors(contexts_broadcast.value, texts))
                / temperature
            ).round(9)
        }

    return with_arrow_columns(
        documents, sanitize_text(text_column), score_batch, "score double"
    )


def fit_network(vectors: np.ndarray, targets: np.ndarray, seed: int) -> Network:
    """Fit the network by minimizing cross-entropy with backpropagation over random mini-batches."""
    rng = np.random.default_rng(seed)
    num_features = vectors.shape[1]
    w1 = rng.normal(0, (2 / num_features) ** 0.5, (num_features, _HIDDEN_UNITS))
    w2 = np.zeros(_HIDDEN_UNITS)
    network = Network(w1, np.zeros(_HIDDEN_UNITS), w2, np.zeros(1))
    optimizer = Adam([w1, network.hidden_bias, w2, network.output_bias])
    for step in range(_TRAINING_STEPS if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        batch = vectors[batch_indices].astype(float)
        decay = _WEIGHT_DECAY / len(targets)
        hidden = network.hidden(batch)
        grad_logits = (
            sigmoid(hidden @ w2 + network.output_bias) - targets[batch_indices]
        ) / _BATCH_ROWS
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        grad_w1 = batch.T @ grad_hidden + decay * w1
        grad_w2 = grad_logits @ hidden + decay * w2
        optimizer.step(
            [grad_w1, grad_hidden.sum(axis=0), grad_w2, grad_logits.sum()],
            0.02 * (1 - step / _TRAINING_STEPS),
        )
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes the cross-entropy of the scaled ``logits`` (Guo et al., 2017).

    Targets are smoothed as in Platt scaling, so that a small, perfectly classified sample does not cause overconfidence.
    """
    num_positive = targets.sum()
    num_negative = len(targets) - targets.sum()
    smoothed = np.where(
        targets > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(softplus(logits / temperature) - smoothed * logits / temperature)

    return float(min(np.geomspace(0.1, 10, 201), key=loss))
