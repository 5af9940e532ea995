"""Reject documents that violate a hard rule or whose rule statistics are anomalous for the corpus.

An unsupervised isolation forest computes the anomaly scores. Labels are only used to calibrate the decision
threshold, so a few hundred are enough.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import Columns, compute_text_metrics, with_struct_fields
from tillflow.llm.isolation_forest import IsolationForest, fit_isolation_forest
from tillflow.llm.sampling import uniform
from tillflow.llm.text_statistics import STATISTICS, text_statistics
from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Conventional isolation score cutoff, used unless both classes have labelled examples.
UNCALIBRATED_THRESHOLD = 0.65

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
_PREDICTION_SCHEMA = "base_failed boolean, anomaly_score double, kept boolean"
_SCORE_BINS = 10_000

Counts = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that treats a document as anomalous if its `forest` score exceeds `threshold`."""

    forest: IsolationForest
    threshold: float = UNCALIBRATED_THRESHOLD

    def verdicts(self, counts: Counts) -> dict[str, np.ndarray]:
        failed = _breaks_hard_rule(counts)
        scores = self.forest.scores(_to_rate_features(counts))
        return {
            "base_failed": failed,
            "anomaly_score": scores,
            "kept": ~failed & (scores <= self.threshold),
        }


def with_rule_statistics(documents: DataFrame) -> DataFrame:
    """Add the `text_statistics.STATISTICS` columns for each row's full text. All are 0 for null or empty text."""
    return with_struct_fields(
        documents, compute_text_metrics(text_statistics, _STATISTICS_SCHEMA)
    )


def train_quality(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 300,
    rows_per_tree: int = 32,
) -> QualityModel:
    """Fit the forest on `with_rule_statistics` rows that pass the hard rules, and calibrate on all labelled ones.

    The forest is fitted on a sample of at most `num_trees * rows_per_tree` rows. Trees are small because low-quality
    documents form large clusters whose members would mask each other in a large tree. The threshold minimises errors
    against `labels` (`doc_id`, `quality`); null labels are ignored. `statistics` is scanned multiple times.
    """
    valid_df = statistics.filter(~_breaks_hard_rule(statistics)).select(
        "doc_id", *STATISTICS
    )
    sample_size = num_trees * rows_per_tree
    draw = uniform("forest", "doc_id")
    sample = (
        valid_df.filter(draw * valid_df.count() < 2 * sample_size)
        .orderBy(draw, *STATISTICS)
        .limit(sample_size)
    )
    model = QualityModel(
        fit_isolation_forest(
            _to_rate_features(_extract_counts(sample.toArrow())),
            num_trees,
            rows_per_tree,
        )
    )

    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    score_bin = F.ceil(
        _predict_from_statistics(model)["anomaly_score"] * _SCORE_BINS
    ).alias("step")
    labelled_df = lookup_join(valid_df, doc_labels, ["doc_id"], "inner").select(
        "is_good", score_bin
    )
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for row in labelled_df.groupBy("is_good", "step").count().collect():
        histogram[int(row.is_good), row.step] = row["count"]
    return replace(
        model, threshold=_best_threshold(bad=histogram[0], good=histogram[1])
    )


def predict_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `with_rule_statistics` columns, `base_failed` (hard rule violation), `anomaly_score` and `kept`.

    The hard rules require at least `MIN_WORDS` words, with at most `MAX_REPEAT_PERCENT` in repeated runs, so null and
    empty texts fail. Each row is scored independently on its full text, so duplicates get the same prediction. A score
    equal to the threshold passes. Existing output columns are overwritten, and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        counts = text_statistics(texts)
        return counts | model.verdicts(counts)

    return with_struct_fields(
        documents,
        compute_text_metrics(
            predict_batch, f"{_STATISTICS_SCHEMA}, {_PREDICTION_SCHEMA}"
        ),
    )


def train_and_predict_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train and predict on a corpus with a single scan of its texts, returning `doc_id` and `predict_quality` columns."""
    statistics = _materialize_statistics(documents)
    return with_struct_fields(
        statistics, _predict_from_statistics(train_quality(statistics, labels))
    )


def filter_by_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on a corpus and return the passing rows unchanged. The texts are scanned twice but never shuffled."""
    model = train_quality(_materialize_statistics(documents), labels)
    packed = documents.select("text", F.struct("*").alias("document"))
    return predict_quality(packed, model).filter("kept").select("document.*")


def _materialize_statistics(documents: DataFrame) -> DataFrame:
    return scratch_table(
        with_rule_statistics(documents.select("doc_id", "text")).drop("text")
    )


def _breaks_hard_rule(counts: Counts | DataFrame) -> np.ndarray | Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _to_rate_features(counts: Counts) -> np.ndarray:
    """Normalise counts to rates so that length alone does not make a document anomalous."""
    per_word = (
        "word_chars",
        "n_symbols",
        "n_repeat_words",
        "n_capital_words",
        "n_letterless_words",
        "n_plain_words",
    )
    return np.column_stack(
        [
            *(counts[name] / (counts["n_words"] + 1) for name in per_word),
            counts["n_punctuation"] / (counts["word_chars"] + 1),
            # Smooth the rate for short documents: one duplicate line out of three is weak evidence.
            counts["n_dup_lines"] / (counts["n_lines"] + 10),
        ]
    )


def _extract_counts(statistics: pa.Table) -> Counts:
    return {name: statistics[name].to_numpy() for name in STATISTICS}


def _predict_from_statistics(model: QualityModel) -> Column:
    """Return a struct column of model predictions for rows with precomputed statistics."""

    def predict_batch(statistics: pa.Array) -> pa.Array:
        return pa.record_batch(
            model.verdicts(_extract_counts(pa.Table.from_struct_array(statistics)))
        ).to_struct_array()

    return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(F.struct(*STATISTICS))


def _best_threshold(bad: np.ndarray, good: np.ndarray) -> float:
    """Return the threshold with the fewest errors given per-class score histograms, taking the middle one on ties."""
    if not bad.any() or not good.any():
        return UNCALIBRATED_THRESHOLD
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)
