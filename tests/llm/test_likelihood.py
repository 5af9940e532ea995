"""Test lattice scores against brute-force segmentation, and word counts against a plain Python reference."""

import struct
import zlib
from collections import Counter
from math import exp, log, log10, prod

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, documents, generate_text
from tillflow.llm.lattice import Lattice, PieceTrie
from tillflow.llm.likelihood import (
    PieceModel,
    adapt_piece_model,
    load_piece_model,
    score_likelihood,
)
from tillflow.llm.reports import document_likelihoods
from tillflow.llm.tables import DOCUMENTS
from tillflow.llm.word_counts import count_words, score_word_counts

MODEL = PieceModel.of(
    {b"a": -1.0, b"b": -2.0, b"ab": -1.5, b" a": -2.5, b"bab": -3.0, "é".encode(): -4.0}
)
PIECE_PROBABILITIES = dict(zip(MODEL.pieces, np.exp(MODEL.log_probabilities)))


def segmentations(rest: bytes) -> list[list[bytes]]:
    if not rest:
        return [[]]
    prefixes = filter(rest.startswith, MODEL.pieces)
    return [
        [prefix, *tail]
        for prefix in prefixes
        for tail in segmentations(rest[len(prefix) :])
    ]


def reference_probability(text: str) -> float:
    return sum(
        prod(map(PIECE_PROBABILITIES.get, pieces))
        for pieces in segmentations(text.encode())
    )


def expected_base_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                )
            ),
        )
        for tokens in map(tokenize, texts)
    ]


def test_score_marginalizes_over_all_segmentations(spark):
    rows = collect_sorted_by_id(
        score_likelihood(documents(spark, ["ABab\n ba é😀", "a", "", None]), MODEL)
    )
    eos_prob = exp(MODEL.log_probabilities[-1])
    expected = [
        log10(reference_probability(text) * eos_prob)
        for text in (" abab ba é😀", " a", "", "")
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_expected_counts_match_brute_force():
    frequencies = {"ababab": 2, "éb": 5}
    expected = Counter()
    for word, frequency in frequencies.items():
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    frequency
                    * prod(map(PIECE_PROBABILITIES.get, pieces))
                    / reference_probability(f" {word}")
                )
    lattice = Lattice(pa.array(frequencies), PieceTrie.of(MODEL.pieces))
    counts = lattice.expected_counts(
        MODEL.log_probabilities, np.array([*frequencies.values()])
    )
    assert counts[:-1] == pytest.approx([expected[piece] for piece in MODEL.pieces])


def test_long_word_does_not_underflow():
    (marginal,) = Lattice(
        pa.array(["z" * 20_000]), PieceTrie.of(MODEL.pieces)
    ).log_marginals(MODEL.log_probabilities)
    assert marginal == pytest.approx(
        20_000 * log(PIECE_PROBABILITIES[b"z"]) + log(PIECE_PROBABILITIES[b" "])
    )


def test_loading_unigram_model_preserves_relative_scores(tmp_path):
    def encode_piece(piece: str, score: float, type_id: int = 1) -> bytes:
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, type_id)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic vocabulary in SentencePiece protobuf format. Type 2 is the unknown piece.
    (tmp_path / "pieces.model").write_bytes(
        encode_piece("<unk>", 0, type_id=2)
        + encode_piece("▁a", -0.5)
        + encode_piece("b", -2.25)
    )
    model = load_piece_model(str(tmp_path / "pieces.model"))
    scores = dict(zip(model.pieces, model.log_probabilities))
    assert len(scores) == 257 and scores[b" a"] - scores[b"b"] == pytest.approx(1.75)


def test_adaptation_improves_only_in_domain_scores(spark):
    base = load_piece_model()
    adapted = adapt_piece_model(
        base, count_words(documents(spark, [generate_text(n, 500) for n in range(50)]))
    )
    assert adapted.pieces == base.pieces and np.exp(
        adapted.log_probabilities
    ).sum() == pytest.approx(1)

    eval_docs = documents(
        spark,
        [
            generate_text("new"),
            "the quick brown fox jumps over the dog",
            "eht kciuq nworb xof spmuj revo",
        ],
    )
    before, after = (
        [
            row.bits_per_byte
            for row in collect_sorted_by_id(score_likelihood(eval_docs, model))
        ]
        for model in (base, adapted)
    )
    assert after[0] < 0.7 * before[0] and after[1] > before[1] < before[2]


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_word_scores_are_independent_of_broadcast_size(
    spark, as_if_large, common_words
):
    texts = [generate_text(n, 40) for n in range(20)] + [
        None,
        "É é " + "long" * 30,
        "unseen " * 500 + "long" * 30,
    ]
    docs = documents(spark, texts)
    scored_df = score_word_counts(
        docs, count_words(docs.filter("doc_id < 22")), common_words
    )
    assert [row[1:] for row in collect_sorted_by_id(scored_df)] == expected_base_scores(
        texts, texts[:22]
    )


def test_report_fits_on_training_split_only(spark, corpus):
    input_rows = collect_sorted_by_id(DOCUMENTS.read(spark, corpus))
    rows = collect_sorted_by_id(document_likelihoods(spark, corpus))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in input_rows
    ]
    train_texts = [
        document.text for document, row in zip(input_rows, rows) if not row.held_out
    ]
    assert [row[2:6] for row in rows] == expected_base_scores(
        [document.text for document in input_rows], train_texts
    )
    assert all(-np.inf < row.score < 0 for row in rows)
