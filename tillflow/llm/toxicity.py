"""Detect toxic documents and their offending sentences using only document-level labels.

This is multiple-instance learning. A logistic model scores each sentence by its words, and a document is clean only
if all its sentences are (noisy-or). Training on that combined probability attributes a toxic label to the sentences
that best explain it, without any sentence-level labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import (
    Columns,
    compute_text_metrics,
    iter_text_chunks,
    with_struct_fields,
)
from tillflow.llm.sampling import WeightedSample, sample_by_label
from tillflow.llm.segments import bounds_from_lengths, segment_ids, segment_sums
from tillflow.llm.words import (
    NON_WHITESPACE_BYTES,
    match_byte_class,
    build_byte_class,
    from_utf8_buffer,
    deduplicate_per_text,
    tokenize_alphanumeric,
    to_utf8_buffer,
)

SCORE_SCHEMA = """
    score double, n_sentences bigint,
    offending array<struct<start: bigint, stop: bigint, score: double, sentence: string>>
"""

_SENTENCE_END_BYTES = build_byte_class(rb"[.!?]")

# Each word also contributes its prefixes of these lengths as terms, so that inflected forms share evidence.
_STEM_LENGTHS = (4, 5, 6, 7)

# Feature selection thresholds: a term's minimum toxic document frequency and minimum lift over clean documents.
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 3

_INITIAL_BIAS = -7.0
_STEP_SIZE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's log-odds are `bias` plus the `weights` of the `terms` it contains."""

    terms: pa.Array
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 * 2**20,
    l1_penalty: float = 0.03,
    dropout: float = 0.3,
    steps: int = 300,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is fitted on a roughly class-balanced sample of at most `max_rows` whole texts and `max_bytes`,
    reweighted to the true class proportions. `l1_penalty` encourages sparse weights. Each step masks a `dropout`
    fraction of the term occurrences, so that a toxic term that only ever co-occurs with others still becomes
    predictive on its own. Null labels are ignored. Without toxic examples, the model scores every text as clean.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and below 1")
    sample = sample_by_label(
        documents,
        labels.select("doc_id", F.col("toxic").alias("label")),
        max_rows,
        max_bytes,
    )
    return _fit(sample, _select_toxic_terms(sample), l1_penalty, dropout, steps)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability that at least one sentence is toxic), `n_sentences` and `offending`.

    `offending` lists the sentences that score at least `sentence_threshold`, with zero-based `start` and `stop`
    character offsets. Each row is scored independently on its full text, so duplicate rows get the same score. A text
    that is null or has no words scores 0. Existing columns with these names are replaced. Empty input gives empty
    output.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        sentences, bounds = _split_sentences(texts)
        words = tokenize_alphanumeric(sentences)
        term_weights = np.append(model.weights, 0)[
            _encode_terms(words.vocabulary, model.terms)
        ]
        hazards = np.where(
            words.counts > 0,
            np.logaddexp(0, model.bias + words.total(term_weights.sum(axis=0))),
            0,
        )
        scores = -np.expm1(-hazards)

        toxic_idx = np.flatnonzero(scores >= sentence_threshold)
        offsets = bounds_from_lengths(np.asarray(pc.utf8_length(sentences)))
        doc_starts = offsets[bounds[segment_ids(bounds)[toxic_idx]]]
        offending = pa.StructArray.from_arrays(
            [
                offsets[toxic_idx] - doc_starts,
                offsets[toxic_idx + 1] - doc_starts,
                scores[toxic_idx],
                sentences.take(toxic_idx),
            ],
            ["start", "stop", "score", "sentence"],
        )
        return {
            "score": 1 - np.exp(-segment_sums(hazards, bounds)),
            "n_sentences": segment_sums(words.counts > 0, bounds),
            "offending": pa.LargeListArray.from_arrays(
                np.searchsorted(toxic_idx, bounds), offending
            ),
        }

    return with_struct_fields(
        documents, compute_text_metrics(compute_metrics, SCORE_SCHEMA)
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences and per-text bounds, splitting after a newline or whitespace following `.`, `!` or `?`."""
    data, text_bounds = to_utf8_buffer(texts)
    is_end = data == ord("\n")
    is_end[1:] |= match_byte_class(data[:-1], _SENTENCE_END_BYTES) & ~match_byte_class(
        data[1:], NON_WHITESPACE_BYTES
    )
    sentence_bounds = np.union1d(np.flatnonzero(is_end) + 1, text_bounds)
    return from_utf8_buffer(data, sentence_bounds), np.searchsorted(
        sentence_bounds, text_bounds
    )


def _build_terms(vocabulary: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, such as `stup*`, or null where a word is too short."""
    wildcard = pa.scalar("*", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    lengths = pc.utf8_length(vocabulary)

    def build_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), wildcard, separator
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, None)

    return pa.concat_arrays([vocabulary, *map(build_stems, _STEM_LENGTHS)])


def _encode_terms(vocabulary: pa.Array, known_terms: pa.Array) -> np.ndarray:
    """Return a matrix of indices into `known_terms`, with one column per word and -1 for unknown terms."""
    codes = pc.index_in(_build_terms(vocabulary), known_terms).fill_null(-1)
    return codes.to_numpy().reshape(1 + len(_STEM_LENGTHS), len(vocabulary))


def _select_toxic_terms(sample: WeightedSample) -> pa.Array:
    """Select the terms that occur markedly more often in toxic documents than in clean ones."""
    toxic = sample.texts.filter(sample.labels == 1)
    clean = sample.texts.filter(sample.labels != 1)
    chunk_terms = [
        _build_terms(tokenize_alphanumeric(toxic[chunk]).vocabulary).unique()
        for chunk in iter_text_chunks(toxic)
    ]
    terms = pa.chunked_array(chunk_terms, pa.large_string()).unique().drop_null()
    toxic_freq = _compute_document_frequencies(toxic, terms)
    terms = terms.filter(toxic_freq >= _MIN_TOXIC_DOCUMENTS)
    toxic_freq = toxic_freq[toxic_freq >= _MIN_TOXIC_DOCUMENTS]
    return terms.filter(
        toxic_freq * len(clean)
        >= _MIN_LIFT * len(toxic) * _compute_document_frequencies(clean, terms)
    )


def _compute_document_frequencies(texts: pa.Array, terms: pa.Array) -> np.ndarray:
    """Count the texts that contain each term."""
    counts = np.zeros(len(terms), np.int64)
    for chunk in iter_text_chunks(texts):
        text_idx, codes = _find_term_occurrences(texts[chunk], terms)
        distinct_codes, _ = deduplicate_per_text(
            codes, bounds_from_lengths(np.bincount(text_idx))
        )
        counts += np.bincount(distinct_codes, minlength=len(terms))
    return counts


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term code of every term occurrence, ordered by text."""
    text_idx = [np.zeros(0, np.int64)]
    codes = [np.zeros(0, np.int64)]
    for chunk in iter_text_chunks(texts):
        words = tokenize_alphanumeric(texts[chunk])
        codes_per_word = _encode_terms(words.vocabulary, terms).T[words.codes]
        word_idx, variant_idx = np.nonzero(codes_per_word >= 0)
        text_idx.append(chunk.start + segment_ids(words.bounds)[word_idx])
        codes.append(codes_per_word[word_idx, variant_idx])
    return np.concatenate(text_idx), np.concatenate(codes)


def _fit(
    sample: WeightedSample,
    terms: pa.Array,
    l1_penalty: float,
    dropout: float,
    steps: int,
) -> ToxicityModel:
    """Maximize the noisy-or likelihood with Adam. Weights stay non-negative so benign words can't offset toxic ones."""
    is_toxic = sample.labels == 1
    if not is_toxic.any():
        return ToxicityModel(terms, np.zeros(len(terms)), -np.inf)
    sentences, bounds = _split_sentences(sample.texts)
    sentence_idx, codes = _find_term_occurrences(sentences, terms)
    # Sentences that match no term all have the same score, so only their count is needed.
    candidates, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    doc_idx = segment_ids(bounds)[candidates]
    unmatched_counts = np.diff(bounds) - np.bincount(doc_idx, minlength=len(is_toxic))
    sample_weights = sample.weights / sample.weights[is_toxic].mean()
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_mask = rng.random(len(codes)) >= dropout
        # A hazard is -log(1 - p), so noisy-or reduces to a sum of hazards.
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(sentence_idx, keep_mask * weights[codes], len(candidates)),
        )
        base_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(doc_idx, hazards, len(is_toxic))
            + unmatched_counts * base_hazard
        )
        grad_hazard = sample_weights * np.where(
            is_toxic, -1 / np.expm1(doc_hazards.clip(1e-12, 50)), 1
        )
        grad_logit = grad_hazard[doc_idx] * -np.expm1(-hazards)
        grad_bias = grad_logit.sum() - np.sum(
            grad_hazard * unmatched_counts
        ) * np.expm1(-base_hazard)
        return np.append(
            np.bincount(codes, keep_mask * grad_logit[sentence_idx], len(terms))
            + l1_penalty,
            grad_bias,
        )

    parameters = np.append(np.zeros(len(terms)), _INITIAL_BIAS)
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * min(1, 2 * (1 - step / steps)) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        terms.filter(is_nonzero), parameters[:-1][is_nonzero], float(parameters[-1])
    )
