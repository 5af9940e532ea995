"""Deterministic pseudorandom values and size-limited training samples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName
from tillflow.llm.batches import sanitize_text
from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table


def uniform(salt: str, *columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic uniform value in (0, 1). Different salts give independent values."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 12) + 0.5) / 2.0**52


@dataclass(frozen=True)
class WeightedSample:
    """Labelled texts in random order. `weights` holds the number of same-label rows that each text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_by_label(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> WeightedSample:
    """Sample untruncated texts, roughly balanced by `label`, up to `max_rows` rows and `max_bytes` in total.

    `labels` must have `doc_id` and `label` columns. Rows where either is null and labels with no matching document
    are ignored. Duplicate rows count once. Texts larger than a quarter of `max_bytes` are skipped.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    valid_labels = scratch_table(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    label_counts = scratch_table(
        valid_labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    # The `turn` column approximates a row's rank in a random ordering of the rows with its label.
    approx_rank = uniform("sample", "doc_id") * F.col("label_rows")
    sampled = (
        lookup_join(valid_labels, label_counts, ["label"])
        .withColumn("turn", approx_rank)
        .filter(F.col("turn") < max_rows)
    )
    sampled = F.broadcast(sampled.orderBy("turn", "doc_id").limit(max_rows))

    size = F.octet_length("text")
    texts = (
        documents.select("doc_id", "text")
        .join(sampled, "doc_id")
        .withColumn("text", sanitize_text())
    )
    texts = texts.groupBy("doc_id", "label", "label_rows", "turn").agg(
        F.max("text").alias("text")
    )
    texts = scratch_table(texts.filter(size <= max_bytes // 4))
    running_bytes = F.sum("size").over(Window.orderBy("turn", "doc_id"))
    budget_flags = texts.select("doc_id", "turn", size.alias("size")).withColumn(
        "fits", running_bytes <= max_bytes
    )
    sample = texts.join(
        F.broadcast(budget_flags.filter("fits")), "doc_id", "semi"
    ).toArrow()
    sample = sample.sort_by([("turn", "ascending"), ("doc_id", "ascending")])

    sample_labels = sample["label"].to_numpy()
    _, label_codes, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    return WeightedSample(
        sample["text"].combine_chunks(),
        sample_labels,
        sample["label_rows"].to_numpy() / sample_counts[label_codes],
    )
