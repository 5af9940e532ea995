"""Schema profiling and offset gap detection for message topics.

`topics` maps a name, returned as `source_table`, to a topic's messages.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import json
from tillflow.functions.measures import safe_divide
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_tables
from tillflow.scratch import checkpoint
from tillflow.sources.messages import with_json_object

# Offsets are compared in blocks of 2**14 to spread a skewed topic partition across many tasks.
OFFSET_BLOCK_BITS = 14


def message_field_profile(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the top-level keys and JSON types in each topic's well-formed messages.

    Reports frequency and first and last occurrence. If a message has duplicate keys, the last value is used.
    """
    field_stats = checkpoint(
        _explode_message_fields(union_tables(topics))
        .groupBy("source_table", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("ends_message").alias("messages_ended"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    # Safe to broadcast: one row per topic.
    topic_totals = F.broadcast(
        field_stats.groupBy("source_table").agg(
            F.sum("messages_ended").alias("messages")
        )
    )
    return (
        field_stats.filter(all_not_null("field_name"))
        .join(topic_totals, "source_table")
        .withColumn("share", safe_divide("message_count", "messages"))
        .select(
            "source_table",
            "field_name",
            "json_type",
            "message_count",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def _explode_message_fields(messages: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per key, flagging its last row with `ends_message`.

    An empty object produces a single row with a null `field_name`.
    """
    tagged_json = json.tag_strings(json.decode_utf8(F.col("msg_value")))
    keys, position = F.col("keys"), F.col("pos")
    entries = (
        with_json_object(messages, tagged_json, "map<string,string>")
        .filter(all_not_null("body"))
        .withColumn("keys", F.map_keys("body"))
        .withColumn("has_repeats", F.size(F.array_distinct(keys)) < F.size(keys))
        .select(
            "source_table",
            "msg_time",
            "keys",
            "has_repeats",
            F.posexplode_outer("body"),
        )
    )
    has_later_duplicate = F.col("has_repeats") & F.array_contains(
        F.slice(keys, position + 2, F.size(keys)), F.col("key")
    )
    return entries.filter(~has_later_duplicate).select(
        "source_table",
        "msg_time",
        json.untag(F.col("key")).alias("field_name"),
        json.tagged_type(F.col("value")).alias("json_type"),
        (position.isNull() | (position == F.size(keys) - 1)).alias("ends_message"),
    )


def topic_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find the missing offset ranges in each topic partition, with the timestamps of the adjacent messages."""
    message = F.struct("msg_offset", "msg_time")
    messages = union_tables(topics).select(
        "source_table",
        "msg_partition",
        F.shiftright("msg_offset", OFFSET_BLOCK_BITS).alias("block"),
        message.alias("first"),
        message.alias("last"),
    )
    blocks = messages.groupBy("source_table", "msg_partition", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return _find_offset_gaps(messages, "block").unionByName(_find_offset_gaps(blocks))


def _find_offset_gaps(offset_ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Find the gaps between adjacent offset ranges, each bounded by a `first` and a `last` message."""
    offset_window = Window.partitionBy(
        "source_table", "msg_partition", *extra_keys
    ).orderBy("first.msg_offset")
    previous_offset = F.col("before.msg_offset")
    current_offset = F.col("first.msg_offset")
    return (
        offset_ranges.withColumn("before", F.lag("last").over(offset_window))
        .filter(current_offset - previous_offset > 1)
        .select(
            "source_table",
            "msg_partition",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing_count"),
            F.col("before.msg_time").alias("time_before"),
            F.col("first.msg_time").alias("time_after"),
        )
    )
