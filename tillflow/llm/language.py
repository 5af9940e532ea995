"""Identify the language of each text and flag low-confidence predictions.

A text is represented by the mean embedding of its words' hashed character n-grams and classified by a linear softmax
layer (Joulin et al., 2017). Held-out passages are then used to calibrate the softmax temperature, so that scores
are probabilities, and to choose the rejection threshold.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import Columns, compute_text_metrics, with_struct_fields
from tillflow.llm.sampling import sample_by_label
from tillflow.llm.segments import (
    bounds_from_lengths,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tillflow.llm.words import Words, split, hash_ngrams

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

_NGRAM_WIDTHS = (2, 3, 4)
_MAX_PASSAGE_WORDS = 40
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 8, 41)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with `embeddings` of shape (buckets, dimensions) and `weights` of (dimensions, languages)."""

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def logits(self, words: Words) -> np.ndarray:
        bucket_ids, bounds = _hash_subwords(words.vocabulary, len(self.embeddings))
        # Embed each distinct word only once, one dimension at a time.
        dimensions = np.ascontiguousarray(self.embeddings.T)
        totals = np.column_stack(
            [
                words.total(segment_sums(dimension[bucket_ids], bounds))
                for dimension in dimensions
            ]
        )
        return (
            totals / np.maximum(words.total(np.diff(bounds)), 1)[:, None] @ self.weights
        )


def train_language_id(
    documents: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 4 * 2**20,
    num_buckets: int = 2**16,
    dimensions: int = 16,
    steps: int = 40_000,
    learning_rate: float = 2.0,
    min_precision: float = 0.99,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, ignoring documents with no language or no letters.

    The model is fitted on a roughly class-balanced sample of full texts, limited by `max_rows` and `max_bytes`.
    Texts are split into short passages, and each of the SGD `steps` uses one passage. Every fifth text is held out
    for calibration, which sets the rejection threshold so that accepted holdout passages reach `min_precision`.
    """
    sample = sample_by_label(
        documents,
        documents.select("doc_id", F.col("lang").alias("label")),
        max_rows,
        max_bytes,
    )
    rng = np.random.default_rng(0)
    passages, text_ids = _split_passages(_tokenize_letters(sample.texts), rng)
    languages, targets = np.unique(sample.labels[text_ids], return_inverse=True)
    model = LanguageModel(
        languages,
        rng.uniform(-1 / dimensions, 1 / dimensions, (num_buckets, dimensions)).astype(
            np.float32
        ),
        rng.normal(0, 1, (dimensions, len(languages))).astype(np.float32),
    )
    if not len(languages):
        return model
    is_holdout = (
        _rank_within_label(sample.labels)[text_ids] % _CALIBRATION_EVERY
        == _CALIBRATION_EVERY - 1
    )
    if is_holdout.all():
        is_holdout = ~is_holdout
    _run_sgd(
        model,
        passages,
        targets,
        rng.choice(np.flatnonzero(~is_holdout), steps),
        learning_rate,
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model, model.logits(passages)[is_holdout], targets[is_holdout], min_precision
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and a low-confidence flag `rejected`.

    Each row is classified independently on its full text; ties go to the language that sorts first. Null texts and
    texts with no letters get `und` with score 0 and are rejected, as are all texts if the model had no training data.
    Duplicate rows get the same prediction, existing output columns are overwritten, and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        words = _tokenize_letters(texts)
        scorable = (words.counts > 0) & (len(model.languages) > 0)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if scorable.any():
            probs = _softmax(model.logits(words)[scorable] / model.temperature)
            languages[scorable], scores[scorable] = model.languages[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return {
            "lang_pred": languages,
            "score": scores,
            "rejected": ~scorable | (scores < model.min_score),
        }

    return with_struct_fields(
        documents, compute_text_metrics(predict_batch, PREDICTION_SCHEMA)
    )


def _tokenize_letters(texts: pa.Array) -> Words:
    return split(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL ]+", " "))


def _hash_subwords(
    vocabulary: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the character n-grams of each space-padded word, and per-word offsets into them."""
    lengths = np.asarray(pc.utf8_length(vocabulary), np.int64)
    padding = " " * (max(_NGRAM_WIDTHS) - 1)
    padded_text = (
        " " + padding.join(vocabulary.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    starts = concat_ranges(
        bounds_from_lengths(lengths + len(padding))[:-1], lengths + 1
    )
    hashes = np.column_stack(
        [hash_ngrams(code_points, width)[starts] for width in _NGRAM_WIDTHS]
    )
    return (hashes.ravel() % np.uint64(num_buckets)).astype(
        np.int64
    ), bounds_from_lengths((lengths + 1) * len(_NGRAM_WIDTHS))


def _split_passages(words: Words, rng: np.random.Generator) -> tuple[Words, np.ndarray]:
    """Split texts into random-length passages and return them with the index of each passage's source text."""
    split_points = np.cumsum(rng.integers(1, _MAX_PASSAGE_WORDS + 1, len(words.codes)))
    bounds = np.union1d(split_points[split_points < len(words.codes)], words.bounds)
    return replace(words, bounds=bounds), segment_ids(words.bounds)[bounds[:-1]]


def _rank_within_label(labels: np.ndarray) -> np.ndarray:
    order = np.argsort(labels, kind="stable")
    ranks = np.empty(len(labels), np.int64)
    ranks[order] = np.arange(len(labels)) - np.searchsorted(
        labels[order], labels[order]
    )
    return ranks


def _run_sgd(
    model: LanguageModel,
    passages: Words,
    targets: np.ndarray,
    order: np.ndarray,
    initial_lr: float,
) -> None:
    """Update the model in place by SGD on the cross-entropy loss, decaying the learning rate linearly to zero."""
    bucket_ids, bounds = _hash_subwords(passages.vocabulary, len(model.embeddings))
    ngram_counts = np.diff(bounds)
    embeddings = model.embeddings
    weights = model.weights
    for passage_id, lr in zip(
        order, np.linspace(initial_lr, 0, len(order), dtype=np.float32)
    ):
        codes = passages.codes[
            passages.bounds[passage_id] : passages.bounds[passage_id + 1]
        ]
        buckets, counts = np.unique(
            bucket_ids[concat_ranges(bounds[codes], ngram_counts[codes])],
            return_counts=True,
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        grad_logits = _softmax(mean_embedding @ weights)
        grad_logits[targets[passage_id]] -= 1
        embeddings[buckets] -= np.outer(frequencies, lr * (weights @ grad_logits))
        weights -= lr * np.outer(mean_embedding, grad_logits)


def _calibrate(
    model: LanguageModel, logits: np.ndarray, targets: np.ndarray, min_precision: float
) -> LanguageModel:
    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(targets)), targets] + 1e-12
        ).mean()

    temperature = float(min(_TEMPERATURES, key=log_loss))
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum(logits.argmax(axis=1)[order] == targets[order])
    valid_thresholds = scores[order][
        cumulative_correct >= min_precision * np.arange(1, len(order) + 1)
    ]
    # Floor the threshold at 0.5 so predictions that are more likely wrong than right are always rejected.
    return replace(
        model,
        temperature=temperature,
        min_score=max(0.5, float(valid_thresholds.min(initial=np.inf))),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
