"""Sessionise events by key without sorting the individual events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import shift_timestamp, time_bucket
from tillflow.operators.joins import salted_join


def merge_runs_into_sessions(
    runs: DataFrame, key: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's event runs (`first` to `last`) into sessions, allowing at most `gap` of inactivity.

    A session cannot break inside a time bucket as wide as the gap, so events should be pre-aggregated to one run
    per key and bucket. The window then processes about one row per time bucket, even for a hot key.
    """
    window = Window.partitionBy(key).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn(
            "after_pause", F.col("first") > shift_timestamp(previous_end, gap)
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *measures)
        .drop("session")
    )


def assign_sessions(
    events: DataFrame, sessions: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Return events that fall within a session or up to `gap` after it, each with that session's bounds.

    The join is on key and time bucket, which matches at most two sessions, so an event is never compared with
    all the sessions of its key.
    """
    session_expiry = shift_timestamp("session_end", gap)
    buckets = F.explode(
        F.sequence(time_bucket("session_start", gap), time_bucket(session_expiry, gap))
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows `explode` adds, so a broadcast is unsafe.
    session_buckets = sessions.withColumn("_slot", buckets).hint("merge")
    candidates = salted_join(
        events.withColumn("_slot", time_bucket(time_col, gap)),
        session_buckets,
        [key, "_slot"],
        "inner",
    )
    return candidates.filter(
        F.col(time_col).between(F.col("session_start"), session_expiry)
    ).drop("_slot")
