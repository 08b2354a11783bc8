"""Toxicity classification by multiple-instance learning: sentence-level scores are learned from document labels.

Sentence toxicity is a logistic function of the sentence's *cues* (term features), and a document is toxic if any
sentence is (noisy-or). A constant per-document *leak* probability accounts for labels that no sentence explains.
Sentences without cues are treated as non-toxic, so length alone does not raise the score of a clean text.

Spark counts terms in a bounded sample and extracts the occurrences of all candidate cues. Only those are collected to
the driver to fit the weights. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    distinct,
    from_bytes,
    from_list_array,
    offsets_to_parent_indices,
    run_start_mask,
)
from tillhouse.llm.bounded import sample_labelled_documents
from tillhouse.llm.fitting import Adam, sigmoid, softplus
from tillhouse.llm.tasks import Columns, map_portions, sanitize_text, with_arrow_columns
from tillhouse.llm.words import Words, normalize_words, hash_words, split_words
from tillhouse.sources.scratch import pin

_STEM_CHARACTERS = 5
_MIN_LIFT = 3
"""Minimum ratio of a cue's frequency in toxic documents to its frequency in clean documents."""
_MIN_FLAGGED = 3
_MAX_UNFLAGGED_PER_FLAGGED = 6
_SECOND_PASS_PENALTY = 0.4
_BIAS = -6.0
_TRAINING_STEPS = 400

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SENTENCE_END = np.isin(_BYTES, list(b".!?"))
_IS_SPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_PUNCTUATION_TO_SPACE = np.where(
    np.isin(_BYTES, list(string.punctuation.encode())), np.uint8(ord(" ")), _BYTES
)

_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, sentence: string, score: double>>"
)


class _Sentences:
    """A batch of texts split into sentences at newlines and at whitespace following ``.``, ``!`` or ``?``.

    Each word yields two terms: the word and its stem. The stem lets rare forms of a word share a learned weight.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = from_bytes(texts)
        terminators = np.flatnonzero(_IS_SENTENCE_END[data[:-1]])
        terminators = terminators[
            _IS_SPACE[data[terminators + 1]] & ~np.isin(terminators + 1, text_offsets)
        ]
        sentence_offsets = distinct(
            np.concatenate(
                [terminators + 2, np.flatnonzero(data == ord("\n")) + 1, text_offsets]
            )
        )
        self.texts = to_binary_array(data, sentence_offsets, pa.string())
        self.bounds = np.searchsorted(sentence_offsets, text_offsets)
        self.owners = offsets_to_parent_indices(self.bounds)

        words = split_words(
            to_binary_array(_PUNCTUATION_TO_SPACE[data], sentence_offsets, pa.string())
        )
        normalized = normalize_words(words.vocabulary).dictionary_encode()
        stems = pc.utf8_slice_codeunits(normalized.dictionary, 0, _STEM_CHARACTERS)
        self.terms = np.stack(
            [hash_words(normalized.dictionary), ~hash_words(stems)], axis=1
        ).view(np.int64)
        self._words = Words(
            normalized.indices.to_numpy()[words.ids],
            words.bounds,
            normalized.dictionary,
        )

    def holding(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the sorted ``terms``, returning ordered (sentence, term) indices, once per distinct matching word."""
        term_idx = np.searchsorted(terms, self.terms)
        is_match = (term_idx < len(terms)) & (
            np.append(terms, 0)[term_idx] == self.terms
        )
        word_positions = np.flatnonzero(is_match.any(axis=1)[self._words.ids])
        stride = len(term_idx) + 1
        sentence_idx = np.searchsorted(self._words.bounds, word_positions, "right") - 1
        sentence_idx, word_ids = np.divmod(
            distinct(sentence_idx * stride + self._words.ids[word_positions]), stride
        )
        pair_idx, term_types = np.nonzero(is_match[word_ids])
        # Sort by term within each sentence so that floating-point sums do not depend on the rest of the batch.
        return np.divmod(
            np.sort(
                sentence_idx[pair_idx] * (len(terms) + 1)
                + term_idx[word_ids[pair_idx], term_types]
            ),
            len(terms) + 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes (``cues``), their ``weights``, and the probability of a toxic label with no cue (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, threshold: float, texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.holding(self.cues)
        matched_idx = distinct(sentence_idx)
        is_first = run_start_mask(sentence_idx)
        logits = _BIAS + np.bincount(
            np.cumsum(is_first) - 1, self.weights[cue_idx], len(matched_idx)
        )
        doc_idx = sentences.owners[matched_idx]
        probs = sigmoid(logits)
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(doc_idx, softplus(logits), len(texts))
        )

        is_offending = (scores[doc_idx] >= threshold) & _flag_sentences(
            probs, doc_idx, threshold
        )
        matched_idx = matched_idx[is_offending]
        doc_idx = doc_idx[is_offending]
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        fields = [
            char_offsets[matched_idx] - char_offsets[sentences.bounds[doc_idx]],
            sentences.texts.take(matched_idx),
            probs[is_offending],
        ]
        offending = pa.StructArray.from_arrays(fields, ["start", "sentence", "score"])
        return {
            "score": scores,
            "offending": to_list_array(
                offending, np.searchsorted(doc_idx, np.arange(len(texts) + 1))
            ),
        }


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_documents: int = 20_000,
    penalty: float = 5.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most ``sample_documents`` labelled documents.

    Candidate cues are all terms that occur in multiple distinct toxic texts and are much rarer in clean ones.

    The first pass flags the sentences that explain the toxic labels. The second uses only those as positives, with 50%
    dropout so that a rare cue gains weight even if it always co-occurs with a common one. ``penalty`` is the first
    pass's L2 regularization strength, scaled up for cues with weak evidence. Null labels are ignored and ids are
    deduplicated. With no toxic examples, the model has no cues and classifies nothing as toxic.
    """
    sample = pin(
        sample_labelled_documents(
            documents, labels, label_column, sample_documents, id_column, text_column
        )
    )
    cues, evidence = _select_candidate_features(
        pin(sample.select("label", "text").distinct())
    )
    schema = "sentences array<int>, cues array<int>"
    features = (
        with_arrow_columns(
            sample, F.col("text"), partial(_extract_features, cues), schema
        )
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    (sentence_numbers, offsets), (cue_idx, _) = (
        from_list_array(features[name].combine_chunks())
        for name in ("sentences", "cues")
    )
    doc_idx = offsets_to_parent_indices(offsets)
    is_sentence_start = run_start_mask(doc_idx) | run_start_mask(sentence_numbers)
    bags = _TrainingBags(
        features["label"].to_numpy().astype(bool),
        doc_idx[is_sentence_start],
        np.cumsum(is_sentence_start) - 1,
        cue_idx,
    )

    weights, leak = bags.fit(penalty / np.maximum(evidence, 0.1) ** 2, dropout=0)
    weights, _ = bags.without_bystanders(weights).fit(
        np.full(len(cues), _SECOND_PASS_PENALTY), dropout=0.5
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's toxicity ``score``, ``is_toxic`` (score at or above the threshold) and ``offending`` sentences.

    For a toxic text, ``offending`` lists the sentences that reach the threshold, or the highest-scoring ones if none
    do, each with a zero-based ``start`` offset in code points. Null or empty texts score the model's leak probability.
    Identical texts get identical results.
    """
    scored = with_arrow_columns(
        documents,
        sanitize_text(text_column),
        partial(model.score, threshold),
        _SCORES_SCHEMA,
    )
    return scored.withColumn("is_toxic", F.col("score") >= threshold)


def _select_candidate_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms overrepresented in toxic documents and the evidence (log-likelihood ratio) for each."""
    total_toxic, total_clean = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    counts = map_portions(
        sample, "text", _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = (total_toxic + 0.5) / (total_toxic + total_clean + 1)
    toxic_rate = toxic / (toxic + clean)
    evidence = toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = counts.filter(
        (toxic > 1) & (toxic * total_clean >= _MIN_LIFT * total_toxic * clean)
    )
    cues = (
        candidates.select("term", evidence.alias("evidence")).toArrow().sort_by("term")
    )
    return tuple(column.to_numpy() for column in cues)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the ``toxic`` and ``clean`` documents that contain each term, per batch."""
    for batch in batches:
        sentences = _Sentences(batch["text"])
        terms = distinct(sentences.terms.ravel())
        sentence_idx, term_idx = sentences.holding(terms)
        term_idx, doc_idx = np.divmod(
            distinct(term_idx * len(batch) + sentences.owners[sentence_idx]), len(batch)
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc_idx]
        toxic, clean = (
            np.bincount(term_idx[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield {"term": terms, "toxic": toxic, "clean": clean}


def _extract_features(cues: np.ndarray, texts: pa.Array) -> Columns:
    """Return the sentence number and cue index of every cue occurrence in each text."""
    sentences = _Sentences(texts)
    sentence_idx, cue_idx = sentences.holding(cues)
    offsets = np.searchsorted(sentence_idx, sentences.bounds)
    sentence_numbers = sentence_idx - sentences.bounds[sentences.owners[sentence_idx]]
    return {
        "sentences": to_list_array(sentence_numbers, offsets),
        "cues": to_list_array(cue_idx, offsets),
    }


def _flag_sentences(
    probs: np.ndarray, doc_idx: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the sentences that reach the threshold or have the highest score in their document."""
    max_probs = np.zeros(doc_idx.max(initial=0) + 1)
    np.maximum.at(max_probs, doc_idx, probs)
    return probs >= np.minimum(threshold, max_probs[doc_idx])


@dataclass(frozen=True)
class _TrainingBags:
    """Training data: a label per document, a document index per sentence, and a sentence and cue per occurrence."""

    is_toxic: np.ndarray
    owners: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    def logits(self, contributions: np.ndarray) -> np.ndarray:
        return _BIAS + np.bincount(self.sentences, contributions, len(self.owners))

    def fit(self, penalties: np.ndarray, dropout: float) -> tuple[np.ndarray, float]:
        """Fit the weights and leak by penalized maximum likelihood, applying dropout to cue occurrences at each step.

        A document is clean with probability exp(-hazard), where hazard is the sum of the leak and sentence hazards.
        """
        weights = np.zeros(len(penalties))
        leak_logit = np.array([_BIAS])
        weights[self.cues] = -_BIAS / 2
        optimizer = Adam([weights, leak_logit])
        rng = np.random.default_rng(0)
        for step in range(_TRAINING_STEPS):
            keep_mask = rng.random(len(self.cues)) >= dropout
            logits = self.logits(weights[self.cues] * keep_mask)
            hazards = softplus(leak_logit) + np.bincount(
                self.owners, softplus(logits), len(self.is_toxic)
            )
            hazard_grad = np.where(
                self.is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
            )
            logit_grad = hazard_grad[self.owners] * sigmoid(logits)
            weight_grad = (
                np.bincount(
                    self.cues, logit_grad[self.sentences] * keep_mask, len(weights)
                )
                + penalties * weights
            )
            # Add a pseudo-count of two clean documents so the leak cannot explain every label in a tiny sample.
            optimizer.step(
                [weight_grad, (hazard_grad.sum() + 2) * sigmoid(leak_logit)],
                0.3 * (1 - step / _TRAINING_STEPS),
            )
            np.maximum(weights, 0, out=weights)
        return weights, float(sigmoid(leak_logit)[0])

    def without_bystanders(self, weights: np.ndarray) -> _TrainingBags:
        """Drop the sentences of toxic documents that ``weights`` do not flag, and drop spurious cues.

        Spurious cues are spread throughout a toxic document, while true cues are concentrated in flagged sentences.
        If kept, their small weights would accumulate over a long clean text.
        """
        in_toxic = self.is_toxic[self.owners][self.sentences]
        in_flagged = _flag_sentences(
            sigmoid(self.logits(weights[self.cues])), self.owners, 0.5
        )[self.sentences]
        count = partial(np.bincount, minlength=len(weights))
        flagged_counts = count(self.cues[in_toxic & in_flagged])
        unflagged_counts = count(self.cues[in_toxic & ~in_flagged])
        is_true_cue = (flagged_counts >= _MIN_FLAGGED) & (
            flagged_counts * _MAX_UNFLAGGED_PER_FLAGGED > unflagged_counts
        )
        keep_mask = (in_flagged | ~in_toxic) & is_true_cue[self.cues]
        return replace(
            self, sentences=self.sentences[keep_mask], cues=self.cues[keep_mask]
        )
