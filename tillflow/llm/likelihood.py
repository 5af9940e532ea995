"""Score texts by their likelihood under a unigram subword model, marginalised over all segmentations.

Each text is tokenized into space-prefixed, ASCII-lowercased words followed by an end token. The model samples pieces
independently until it emits the end token (Kudo, 2018). Pieces never cross word boundaries, so a text's lattice
factorises into one lattice per word, and each distinct word only needs to be scored once.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import (
    Columns,
    compute_text_metrics,
    iter_text_chunks,
    with_struct_fields,
)
from tillflow.llm.lattice import Lattice, PieceTrie
from tillflow.llm.word_counts import END_TOKEN, tokenize_lowercase

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# A lattice uses on the order of a hundred bytes of memory per input byte.
_LATTICE_BYTES = 2**17
# Larger batches reduce how often a task has to rescore the same words.
_TEXT_BYTES = 5 * 2**20


@dataclass(frozen=True)
class PieceModel:
    """Unigram model holding the natural log probability of each piece, followed by that of the end token."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalising log weights. The end token and missing single bytes get the minimum weight."""
        min_score = min(scores.values(), default=0.0)
        all_scores = {bytes([byte]): min_score for byte in range(256)} | scores
        log_weights = np.array([*all_scores.values(), min_score])
        return cls(tuple(all_scores), log_weights - np.logaddexp.reduce(log_weights))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load pieces and scores from a SentencePiece model, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
    converted to probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
    normal_ids = [
        piece_id
        for piece_id in range(len(sp))
        if not any(check(piece_id) for check in special_checks)
    ]
    raw_scores = {
        sp.id_to_piece(piece_id).replace("▁", " ").encode(): sp.get_score(piece_id)
        for piece_id in normal_ids
    }
    scores = {
        piece: score for piece, score in raw_scores.items() if b" " not in piece[1:]
    }
    if all(score.is_integer() for score in scores.values()):
        scores = {
            piece: -np.log(rank)
            for rank, piece in enumerate(
                sorted(scores, key=scores.get, reverse=True), 1
            )
        }
    return PieceModel.of(scores)


def adapt_piece_model(
    model: PieceModel,
    word_counts: DataFrame,
    iterations: int = 2,
    prior_strength: float = 10_000,
) -> PieceModel:
    """Re-estimate piece probabilities by expectation-maximisation over a corpus's full `word_counts.count_words`.

    The vocabulary is unchanged. The input probabilities act as a prior worth `prior_strength` pseudocounts in total,
    so no probability drops to zero and an empty corpus leaves the model unchanged.
    """
    trie = PieceTrie.of(model.pieces)
    prior = prior_strength * np.exp(model.log_probabilities)
    for _ in range(iterations):
        counts_df = word_counts.mapInArrow(
            partial(_compute_expected_counts, trie, model.log_probabilities),
            "piece long, uses double",
        )
        # Safe to collect: the aggregate has at most one row per piece.
        piece_ids, expected_counts = map(
            np.asarray, counts_df.groupBy("piece").agg(F.sum("uses")).toArrow().columns
        )
        counts = prior + np.bincount(piece_ids, expected_counts, len(prior))
        model = replace(model, log_probabilities=np.log(counts / counts.sum()))
    return model


def score_likelihood(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add `score`, the log10 probability of each row's full text, and the equivalent `bits_per_byte` of its words.

    Scores are always finite because every byte is a piece. A null or empty text contains only the end token,
    which counts as one byte. Rows are scored independently, so duplicates get the same score. Existing output
    columns are overwritten, and empty input gives empty output.
    """
    return with_struct_fields(documents, text_likelihood(model))


def text_likelihood(model: PieceModel) -> Column:
    """Return the `score_likelihood` output columns as a struct."""
    trie = PieceTrie.of(model.pieces)
    log_probabilities = model.log_probabilities

    def score_batch(texts: pa.Array) -> Columns:
        words = tokenize_lowercase(texts)
        log_marginals = np.zeros(len(words.vocabulary))
        for chunk in iter_text_chunks(words.vocabulary, _LATTICE_BYTES):
            log_marginals[chunk] = Lattice(words.vocabulary[chunk], trie).log_marginals(
                log_probabilities
            )
        log_likelihoods = words.total(log_marginals) + log_probabilities[-1]
        byte_counts = words.total(pc.binary_length(words.vocabulary)) + words.counts + 1
        return {
            "score": log_likelihoods / np.log(10),
            "bits_per_byte": -log_likelihoods / np.log(2) / byte_counts,
        }

    return compute_text_metrics(
        score_batch, "score double, bits_per_byte double", _TEXT_BYTES
    )


def _compute_expected_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(log_probabilities))
    for batch in batches:
        is_end = np.asarray(pc.equal(batch["word"], END_TOKEN))
        piece_counts[-1] += batch["count"].to_numpy()[is_end].sum()
        words = batch["word"].filter(~is_end)
        word_counts = batch["count"].to_numpy()[~is_end]
        for chunk in iter_text_chunks(words, _LATTICE_BYTES):
            piece_counts += Lattice(words[chunk], trie).expected_counts(
                log_probabilities, word_counts[chunk]
            )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )
