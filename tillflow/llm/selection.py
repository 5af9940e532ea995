"""Filter documents against precomputed sets of ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table

_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`. Rows with a null id are kept.

    No text is shuffled as long as the set of rejected ids is small enough to broadcast.
    """
    rejected_ids = scratch_table(rejected.select("doc_id").distinct())
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    return lookup_join(packed, rejected_ids, ["doc_id"], "anti").select("document.*")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` is in `keys_df`, plus some false positives. Use before a join to reduce the shuffle.

    The Bloom filter has at most `_FILTER_WORDS` 64-bit words, which bounds the broadcast size. Beyond roughly ten
    million keys the false positive rate climbs, which slows the join but does not affect its result.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, F.hash(key, F.lit(seed)))
        for seed in range(_BITS_PER_KEY)
    )
    bitmask = reduce(Column.bitwiseOR, bits)
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(bitmask).alias("filter_bits")
        )
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "semi")
