"""Tests for detecting toxic documents and sentences using only document-level labels."""

from math import exp, prod

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, documents, generate_text
from tests.support import frame
from tillflow.llm.reports import toxicity_scores
from tillflow.llm.tables import LABELS
from tillflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

# Made-up words used in place of real insults.
INSULTS = ("grobnak", "zurfel", "quibbet")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n)} Ka lo {INSULTS[n % 3] if n < 30 else 'mi'} su. {generate_text(-n)}"
        for n in range(200)
    ]
    labels = frame(
        spark, [(n, int(n < 30)) for n in range(200)], "doc_id bigint, toxic int"
    )
    return train_toxicity(documents(spark, texts), labels)


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    text = f"Öl 😀.\n{generate_text('new', 20_000)} You ZURFELS, you! Ta ri."
    corpus = documents(spark, [text, generate_text("new", 2_000), None, "?!"])
    toxic, clean, null, punctuation_only = collect_sorted_by_id(
        score_toxicity(corpus, model)
    )
    (span,) = toxic.offending
    assert text[span.start : span.stop] == span.sentence == "You ZURFELS, you! "
    assert (
        toxic.score
        > 0.7
        > 0.2
        > clean.score
        > null.score
        == punctuation_only.score
        == 0
    )


def test_insults_that_cooccur_in_training_are_detected_individually(spark):
    texts = [
        f"{generate_text(n)} Ka {'grobnak zurfel' if n < 30 else 'mi'} su."
        for n in range(200)
    ]
    labels = frame(
        spark, [(n, int(n < 30)) for n in range(200)], "doc_id bigint, toxic int"
    )
    model = train_toxicity(documents(spark, texts), labels)
    first, second, clean = collect_sorted_by_id(
        score_toxicity(
            documents(spark, ["Ta grobnak.", "Ta zurfel.", generate_text("new")]), model
        )
    )
    assert min(first.score, second.score) > 0.7 > 0.2 > clean.score


def test_sentence_scores_are_combined_with_noisy_or(spark):
    model = ToxicityModel(
        pa.array(["bad", "wors*"], pa.large_string()), np.array([1.0, 2.0]), -2.0
    )
    (row,) = score_toxicity(
        documents(spark, ["Fine 1.5 here. Bad, bad!\n\nworse and bad"]), model
    ).collect()
    assert row.n_sentences == 3
    assert row.score == pytest.approx(
        1 - prod(1 - 1 / (1 + exp(-logit)) for logit in (-2, 0, 1))
    )


def test_scores_are_zero_without_toxic_training_examples(spark):
    corpus = documents(spark, [generate_text(1), generate_text(2)])
    model = train_toxicity(
        corpus, frame(spark, [(0, 0), (1, None)], "doc_id bigint, toxic int")
    )
    assert [row.score for row in score_toxicity(corpus, model).collect()] == [0, 0]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_corpus):
    held_out_df = (
        toxicity_scores(spark, sample_corpus)
        .filter("held_out")
        .join(LABELS.read(spark, sample_corpus), "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in held_out_df.collect()]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
