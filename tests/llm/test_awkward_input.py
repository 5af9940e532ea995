"""Test every operator and stage on empty tables, nulls, edge-case texts, duplicates and column name collisions."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import frame
from tillflow.llm.__main__ import main
from tillflow.llm.language import identify_language, train_language_id
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.likelihood import PieceModel, score_likelihood
from tillflow.llm.mixing import apply_mix, cyclic_weights, plan_mix, with_word_counts
from tillflow.llm.quality import predict_quality, with_rule_statistics, train_quality
from tillflow.llm.reports import REPORTS
from tillflow.llm.sharding import assign_shards
from tillflow.llm.tables import DOCUMENTS, LABELS
from tillflow.llm.toxicity import score_toxicity, train_toxicity
from tillflow.llm.word_counts import count_words, score_word_counts


def plan_and_apply_mix(df):
    sized_df = with_word_counts(df)
    return apply_mix(
        sized_df, plan_mix(sized_df, cyclic_weights(sized_df, [1, 2]), 1, 2)
    )


ANNOTATORS = {
    "toxicity": lambda df, labels_df: score_toxicity(df, train_toxicity(df, labels_df)),
    "language": lambda df, _: identify_language(df, train_language_id(df, steps=200)),
    "licenses": lambda df, _: scan_licenses(df),
    "quality": lambda df, labels_df: predict_quality(
        df, train_quality(with_rule_statistics(df), labels_df)
    ),
    "likelihood": lambda df, _: score_likelihood(df, PieceModel.of({b"ka": -1.0})),
    "word_counts": lambda df, _: score_word_counts(df, count_words(df), common_words=5),
    "mixing": lambda df, _: plan_and_apply_mix(df),
    "sharding": lambda df, _: assign_shards(df, 3),
}


@pytest.fixture
def awkward_rows(spark, odd_corpus):
    docs = DOCUMENTS.read(spark, odd_corpus)
    null_id_docs = frame(
        spark,
        [(None, None, None, None, None), (None, "no id", "aa", "b", 5)],
        DOCUMENTS.schema,
    )
    return with_conflicting_columns(
        docs.union(docs.filter("doc_id >= 20")).union(null_id_docs)
    )


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotates_every_row_and_preserves_other_columns(
    spark, as_if_large, odd_corpus, awkward_rows, name
):
    labels_df = LABELS.read(spark, odd_corpus)
    result_df = ANNOTATORS[name](
        awkward_rows, with_conflicting_columns(labels_df.union(labels_df))
    )
    rows = result_df.drop(*DOCUMENTS.read(spark, odd_corpus).columns[1:]).collect()

    assert len(set(result_df.columns)) == len(result_df.columns) and set(
        CONFLICTING_COLUMN_NAMES
    ) <= set(result_df.columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in awkward_rows.select("doc_id").collect()
    )
    assert all(
        value is not None and value == value for row in rows for value in row[1:]
    )
    assert {row["a.b"] for row in rows} == {row["_salt"] for row in rows} == {"mine"}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_row_values(
    spark, as_if_large, odd_corpus, awkward_rows, stage
):
    result_df = stage(spark, awkward_rows, odd_corpus)
    assert result_df.dtypes == awkward_rows.dtypes
    assert set() < set(result_df.collect()) < set(awkward_rows.collect())


def test_report_runs_from_cli(spark, odd_corpus, output_dir, capsys, monkeypatch):
    monkeypatch.setattr("tillflow.llm.__main__.build_session", lambda name: spark)
    main(
        [
            "license_findings",
            "--data-dir",
            odd_corpus,
            "--output-dir",
            output_dir,
            "--show",
            "50",
        ]
    )
    assert "apache-2,cc-by-nc,mit" in capsys.readouterr().out
