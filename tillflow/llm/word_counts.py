"""Compute corpus word counts and score texts with the resulting unigram model."""

from collections.abc import Iterable, Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import total
from tillflow.llm.batches import (
    Columns,
    limit_arrow_batch_size,
    compute_text_metrics,
    iter_text_chunks,
    sanitize_text,
)
from tillflow.llm.words import Words, split
from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Larger chunks reduce how often a task has to process the same word.
_TEXT_BYTES = 5 * 2**20
_MAX_COMMON_WORD_BYTES = 40


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split(pc.ascii_lower(texts))


def count_words(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `word` in the corpus. `END_TOKEN` is counted once per row, even for null text."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})
            for chunk in iter_text_chunks(batch["text"], _TEXT_BYTES):
                words = tokenize_lowercase(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "word": words.vocabulary.cast(pa.string()),
                        "count": np.bincount(words.codes),
                    }
                )

    limit_arrow_batch_size(documents.sparkSession)
    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return scratch_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def score_word_counts(
    documents: DataFrame,
    word_counts: DataFrame,
    common_words: int = 2**18,
    carried: Column | None = None,
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and `base_score` per row, along with the fields of `carried`.

    `carried` is a struct of passthrough columns and defaults to all columns except the text. Any other text metrics
    included in it are computed in the same pass.

    A text's tokens are its words plus `END_TOKEN`. `base_score` is their log10 probability with add-one smoothing,
    where each token has probability (count + 1) / (`train_tokens` + vocabulary size + 1). `n_known` is the number of
    tokens found in `word_counts`.

    The counts of at most `common_words` short words are broadcast, which resolves most tokens, including all hot keys,
    without a shuffle. The remaining tokens are joined with the full table, so the limit does not affect the result.
    """
    train_tokens, vocab_size = word_counts.agg(total("count"), F.count("*")).first()
    top_words = _get_most_common_words(word_counts, common_words)
    common_vocab = top_words["word"].combine_chunks()
    common_log_counts = np.log10(top_words["count"].to_numpy() + 1)
    end_token_count = (
        word_counts.filter(F.col("word") == END_TOKEN).agg(total("count")).first()[0]
    )

    def compute_metrics(texts: pa.Array) -> Columns:
        words = tokenize_lowercase(texts)
        common_idx = (
            pc.index_in(words.vocabulary, common_vocab).fill_null(-1).to_numpy()
        )
        rare_idx = np.flatnonzero(common_idx[words.codes] < 0)
        rare_words = words.vocabulary.take(words.codes[rare_idx])
        return {
            "n_tokens": words.counts + 1,
            "n_common": words.total(common_idx >= 0) + (end_token_count > 0),
            "common_logs": words.total(np.append(common_log_counts, 0)[common_idx])
            + log10(end_token_count + 1),
            "rare": pa.LargeListArray.from_arrays(
                np.searchsorted(rare_idx, words.bounds), rare_words
            ),
        }

    schema = "n_tokens bigint, n_common bigint, common_logs double, rare array<string>"
    carried = F.struct("*").dropFields("text") if carried is None else carried
    metrics_df = documents.select(
        carried.alias("document"),
        compute_text_metrics(compute_metrics, schema, _TEXT_BYTES).alias("counts"),
    )
    metrics_df = scratch_table(
        metrics_df.select(
            "document", "counts.*", F.monotonically_increasing_id().alias("row")
        )
    )

    rare_df = lookup_join(
        metrics_df.select("row", F.explode("rare").alias("word")),
        word_counts,
        ["word"],
        "inner",
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_count_sum = F.col("common_logs") + F.zeroifnull("rare_logs")
    scored_document = (
        F.col("document")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("n_known", F.col("n_common") + F.zeroifnull("n_rare"))
        .withField("train_tokens", F.lit(train_tokens).cast("long"))
        .withField(
            "base_score",
            log_count_sum - F.col("n_tokens") * log10(train_tokens + vocab_size + 1),
        )
    )
    return (
        metrics_df.join(rare_df, "row", "left")
        .select(scored_document.alias("document"))
        .select("document.*")
    )


def _get_most_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` of the most frequent short words. A histogram sets the count threshold to avoid a sort."""
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([num_words for _, num_words in histogram]) <= limit
    return short_words.filter(
        bucket.isin([row[0] for row, fits in zip(histogram, within_limit) if fits])
    ).toArrow()
