"""Test that rule statistics are exact and the isolation forest rejects outliers that pass the hard rules."""

import numpy as np

from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    generate_text,
    generate_words,
)
from tests.support import frame
from tillflow.llm.isolation_forest import fit_isolation_forest
from tillflow.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    train_and_predict_quality,
    with_rule_statistics,
    train_quality,
)
from tillflow.llm.reports import quality_verdicts
from tillflow.llm.tables import LABELS

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_rule_counts_match_sql_definition(spark, corpus):
    assert_matches_sql(quality_verdicts(spark, corpus), "rule_counts", corpus)


def test_hard_rule_boundary_values(spark):
    def generate_unique_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        generate_unique_words(49),
        generate_unique_words(50),
        "a " * 25 + generate_unique_words(25),
        "a " * 26 + generate_unique_words(25),
        None,
    ]
    rows = collect_sorted_by_id(
        train_and_predict_quality(
            documents(spark, texts), frame(spark, [], LABELS_SCHEMA)
        )
    )
    assert [(row.n_repeat_words, row.base_failed) for row in rows] == [
        (0, 1),
        (0, 0),
        (25, 0),
        (26, 1),
        (0, 1),
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_outliers_have_high_anomaly_scores():
    features = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0]]])
    scores = fit_isolation_forest(features, 100, 256).scores(features)
    assert scores.argmax() == 500 and np.median(scores) < 0.5 < 0.7 < scores[500]


def test_unsplittable_training_data_gives_neutral_score():
    for features in (np.ones((0, 2)), np.ones((1, 2)), np.ones((40, 2))):
        assert fit_isolation_forest(features, 5, 32).scores(
            np.zeros((1, 2))
        ).tolist() == [0.5]


def test_partial_labels_calibrate_threshold_for_all_documents(spark):
    low_quality = [
        f"{('###', ' |', '!!')[n % 3]} ".join(generate_words(n, 90)).upper()
        for n in range(24)
    ]
    docs = documents(
        spark, low_quality + [generate_text(n, 60 + n) for n in range(300)]
    )
    labels_df = frame(
        spark, [(n, int(n >= 24)) for n in range(0, 324, 2)], LABELS_SCHEMA
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(train_and_predict_quality(docs, labels_df))
    ] == [False] * 24 + [True] * 300
    assert (
        train_quality(
            with_rule_statistics(docs), labels_df.filter("quality = 1")
        ).threshold
        == UNCALIBRATED_THRESHOLD
    )


def test_predictions_match_labels(spark, sample_corpus):
    passed_df = quality_verdicts(spark, sample_corpus).filter("NOT base_failed")
    correct = [
        row.kept == row.quality
        for row in passed_df.join(LABELS.read(spark, sample_corpus), "doc_id").collect()
    ]
    assert sum(correct) >= 0.99 * len(correct) > 0
