"""Joins that handle skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import total
from tillflow.scratch import checkpoint
from tillflow.session import get_shuffle_partitions

# Each split of a hot key is a quarter of a partition, so that two splits landing in one task do not cause skew.
_SPLITS_PER_PARTITION = 4

# Rows are counted per key hash bucket. With this many buckets, salting grows the lookup table by at most an eighth.
_BUCKETS_PER_SPLIT = 16


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup table with one or a few rows per join key. `how` is left, inner, semi or anti.

    Broadcasts the lookup table if it is within `spark.sql.autoBroadcastJoinThreshold`; otherwise falls back to
    `salted_join`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join `facts` to `lookup`, salting hot keys (including null) to spread them across tasks.

    The salt is a hash of the whole fact row, so facts should have an id or already be aggregated. To detect skew,
    their keys are scanned once up front and counted per hash bucket, which requires a fixed-size shuffle.
    """
    split_count = get_shuffle_partitions(facts.sparkSession) * _SPLITS_PER_PARTITION
    # Equal values of different types hash differently, so cast the keys on both sides to their types in `facts`.
    key_hash = F.xxhash64(
        *(
            F.col(key).try_cast(facts.schema[key].dataType.simpleString())
            for key in keys
        )
    )
    bucket = F.pmod(key_hash, F.lit(split_count * _BUCKETS_PER_SPLIT)).alias("_bucket")
    bucket_sizes = checkpoint(facts.groupBy(bucket).count())
    fact_count, max_bucket_size = bucket_sizes.agg(
        total("count"), F.zeroifnull(F.max("count"))
    ).first()
    split_size = ceil(fact_count / split_count)
    if max_bucket_size <= split_size:
        return facts.join(lookup, list(keys), how)

    # Fewer than split_count buckets can exceed split_size, which bounds the size of this broadcast.
    oversized = bucket_sizes.filter(F.col("count") > split_size)
    hot_buckets = F.broadcast(
        oversized.select(
            "_bucket", F.ceil(F.col("count") / split_size).alias("_pieces")
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", bucket)
            .join(hot_buckets, "_bucket", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    salt_count = F.coalesce("_pieces", F.lit(1))
    salted_facts = with_salt(facts, F.pmod(F.xxhash64(*facts.columns), salt_count))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
