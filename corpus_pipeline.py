"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the previous stage's full output and the directory containing the other corpus tables. All stages
except the last return rows unmodified, preserving their input columns. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import decontaminate
from tillflow.llm.mixing import cyclic_weights, mix_sources
from tillflow.llm.quality import filter_by_quality
from tillflow.llm.reports import MIX_BUDGET, MIX_MAX_COPIES, MIX_WEIGHTS, SHARDS
from tillflow.llm.sharding import assign_shards
from tillflow.llm.similarity import drop_near_duplicates
from tillflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillflow.scratch import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or the isolation forest.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, LABELS.read(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one, null and empty texts form a single cluster, and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to 20% of its words to differ.

    Rows with null or empty text or a null id are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep the original id.

    Null is treated as a separate source. Null and empty texts are dropped, and duplicate rows get equal copy counts.
    """
    return mix_sources(
        docs, cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a `shard` and a `slot` within that shard.

    Overwrites any existing `shard`, `slot`, `size` and `ring_position` columns. Null text is treated as empty.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared scratch storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
