"""Define the allowed lateness and route late rows to a side output instead of dropping them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.times import (
    DAY,
    HOUR,
    seconds_between,
    shift_timestamp,
    time_bucket,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import with_running_aggregates, max_before
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table
from tillflow.sources.tables import VIEWS
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tillflow.streaming.waiting import ProcessingTimeWatermark, PendingRowBuffer

ALLOWED_LATENESS = HOUR


def is_on_time(time_column: str) -> Column:
    """Check that `processing_time` is at most `ALLOWED_LATENESS` after `time_column`. False if either is null."""
    return (
        F.col("processing_time") <= shift_timestamp(time_column, ALLOWED_LATENESS)
    ).eqNullSafe(True)


def stream_late_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route views that are over an hour behind the maximum event time of earlier arrivals to a side output.

    `processing_time` defines arrival order, regardless of file order. A view is classified once all earlier
    arrivals delivered so far have been read, and is never reclassified.
    """
    with StreamJob(spark, output_dir, pace) as job:
        stream = job.read(VIEWS, data_dir)
        late_table = job.batch_table(
            "late_views", StructType.fromDDL(f"{VIEWS.schema}, newest_seen timestamp")
        )
        on_time_table = job.batch_table("passed_views")
        arrivals = _ArrivalHistory(job)
        watermark = ProcessingTimeWatermark(job, "late_views", VIEWS, data_dir)
        buffer = PendingRowBuffer(job, "unjudged", stream.schema)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            def route_ready_views(views: DataFrame, watermark_micros: int) -> DataFrame:
                is_pending = (
                    F.unix_micros("processing_time") > watermark_micros
                ).eqNullSafe(True)
                ready_views = views.filter(~is_pending)
                joined = lookup_join(
                    ready_views,
                    arrivals.newest_before(ready_views, batch_id),
                    ["processing_time"],
                )
                is_late = (
                    shift_timestamp("event_time", ALLOWED_LATENESS)
                    < F.col("newest_seen")
                ).eqNullSafe(True)
                late_table.append(joined.filter(is_late), batch_id)
                on_time_table.append(
                    joined.filter(~is_late).select(*views.columns), batch_id
                )
                return views.filter(is_pending)

            arrivals.record(batch, batch_id)
            buffer.advance(
                batch, batch_id, watermark.after(batch, batch_id), route_ready_views
            )

        job.start("late_views", stream, write_batch, [buffer])
    lag_seconds = seconds_between("event_time", "newest_seen").alias("behind_seconds")
    return late_table.read().select(
        "doc_id", "view_id", "event_time", "processing_time", "newest_seen", lag_seconds
    )


class _ArrivalHistory:
    """Tracks the maximum `event_time` per `processing_time`.

    Lookups read detail rows only for the requested days and use a daily rollup for the rest.
    """

    def __init__(self, job: StreamJob):
        schema = StructType.fromDDL("processing_time timestamp, event_time timestamp")
        self._instants = job.history("arrivals", schema, "processing_time")
        self._days = job.batch_table("arrival_days", schema)

    def record(self, views: DataFrame, batch_id: int) -> None:
        arrivals = scratch_table(_get_max_event_time_per_arrival(views))
        self._instants.append(arrivals, batch_id)
        combined = (
            union_by_name(self._days.read_batch(batch_id - 1), arrivals)
            if batch_id
            else arrivals
        )
        by_day = combined.groupBy(time_bucket("processing_time", DAY).alias("day"))
        self._days.append(
            by_day.agg(*(F.max(name).alias(name) for name in combined.columns)).drop(
                "day"
            ),
            batch_id,
        )

    def newest_before(self, views: DataFrame, batch_id: int) -> DataFrame:
        """Return the maximum event time of earlier arrivals as `newest_seen` for each `processing_time` in `views`."""
        detail_rows = self._instants.read(
            self._instants.slots_of(views), before=batch_id + 1
        )
        arrivals = _get_max_event_time_per_arrival(
            union_by_name(self._days.read_batch(batch_id), detail_rows)
        )
        running_max = with_running_aggregates(
            arrivals, [], ["processing_time"], newest_seen=max_before("event_time")
        )
        return scratch_table(running_max.drop("event_time"))


def _get_max_event_time_per_arrival(views: DataFrame) -> DataFrame:
    return views.groupBy("processing_time").agg(F.max("event_time").alias("event_time"))
