"""Test character-based language identification and rejection of ambiguous texts."""

import pytest

from tests.llm.corpus import SYLLABLES, collect_sorted_by_id, documents, generate_text
from tests.support import frame
from tillflow.llm.language import identify_language, train_language_id
from tillflow.llm.reports import document_languages
from tillflow.llm.tables import DOCUMENTS

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model in which `twin` and `aa` share the same syllables and are therefore indistinguishable."""
    languages = [*SYLLABLES, "twin"] * 60
    rows = [
        (n, generate_text(n, 200, name.replace("twin", "aa")), name)
        for n, name in enumerate(languages)
    ]
    return train_language_id(frame(spark, rows, LABELLED_SCHEMA), steps=5_000)


def test_accepts_confident_predictions_and_rejects_ambiguous_ones(spark, model):
    texts = [generate_text("new", 60, language) for language in ("bb", "cc", "aa")]
    german, cyrillic, ambiguous = collect_sorted_by_id(
        identify_language(documents(spark, texts), model)
    )
    assert [(row.lang_pred, row.rejected) for row in (german, cyrillic)] == [
        ("bb", False),
        ("cc", False),
    ]
    assert (
        ambiguous.lang_pred in ("aa", "twin")
        and ambiguous.rejected
        and 0.4 < ambiguous.score < 0.7
    )


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 2_000, "bb") + " " + generate_text(2, 30_000, "cc")
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_language(documents(spark, [None, "", "12 … 😀 _", "12 漢"]), model)
    )
    assert [tuple(row[2:]) for row in rows[:3]] == [("und", 0, True)] * 3
    assert rows[3].lang_pred != "und"


@pytest.mark.parametrize(("language", "expected"), [(None, "und"), ("aa", "aa")])
def test_handles_unlabelled_or_single_language_corpus(spark, language, expected):
    docs = frame(spark, [(1, "ka lo", language)], LABELLED_SCHEMA)
    assert (
        identify_language(docs, train_language_id(docs, steps=10)).first().lang_pred
        == expected
    )


def test_held_out_accuracy(spark, sample_corpus):
    held_out_df = document_languages(spark, sample_corpus).filter("held_out")
    joined_df = held_out_df.join(DOCUMENTS.read(spark, sample_corpus), "doc_id")
    correct = [row.lang == row.lang_pred for row in joined_df.collect()]
    assert sum(correct) >= 0.98 * len(correct) > 0
