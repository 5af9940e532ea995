"""Log consumer health metrics to a table for monitoring and alerting."""

import json
import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.sinks.batches import BatchTable
from tillflow.sources.feeds import PURCHASE_FEED, VIEW_FEED
from tillflow.sources.tables import MESSAGE_SCHEMA, read_files
from tillflow.sources.topics import KafkaTopic
from tillflow.streaming.ingest import Consumer, start_consumer
from tillflow.streaming.progress import BatchProgressReader
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_LOG_ENTRY_SCHEMA = pa.schema(
    {
        "consumer": pa.string(),
        "run_id": pa.string(),
        "recorded_at": pa.timestamp("us", "UTC"),
        "state": pa.string(),
        "batch_number": pa.int64(),
        "message_count": pa.int64(),
        "rejected_count": pa.int64(),
        "batch_seconds": pa.float64(),
        "messages_per_second": pa.float64(),
        "backlog": pa.int64(),
        "lag_seconds": pa.float64(),
        "error": pa.string(),
    }
)


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    purchase_topic: str | None = None,
    view_topic: str | None = None,
    stall_after: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Run both consumers, and log their throughput, backlog, batch durations, stalls and failures.

    A row is logged with `state` 'running' for each completed batch, 'stalled' while a batch runs longer than
    `stall_after`, and 'stopped' or 'failed' on termination. `backlog` is the number of unconsumed messages in the
    topic, and `lag_seconds` is the age of the batch's latest message.
    """
    with StreamJob(spark, output_dir, pace) as job:
        topics = {PURCHASE_FEED: purchase_topic, VIEW_FEED: view_topic}
        consumers = [
            start_consumer(job, feed, feed.topic(spark, data_dir, topic))
            for feed, topic in topics.items()
        ]
        monitors = [ConsumerMonitor(consumer, stall_after) for consumer in consumers]
        log_table = job.batch_table("progress_report")
        try:
            job.wait(
                lambda: _append_log_entries(
                    log_table,
                    [entry for monitor in monitors for entry in monitor.new_entries()],
                )
            )
        finally:
            job.stop()
            _append_log_entries(
                log_table,
                [entry for monitor in monitors for entry in monitor.closing_entries()],
            )
    return log_table.read()


class ConsumerMonitor:
    """Builds log entries from a consumer's progress and status."""

    def __init__(self, consumer: Consumer, stall_after: timedelta):
        self._consumer = consumer
        self._reports = BatchProgressReader(consumer.query)
        self._stall_seconds = stall_after.total_seconds()
        self._waiting_since = time.monotonic()
        self._consumed: int | None = None
        self._sent, self._counted_files = 0, set()

    def new_entries(self) -> list[dict]:
        """Return entries for newly completed batches, or a 'stalled' entry at most once per `stall_after`."""
        entries = self._finished_batches()
        status = self._consumer.query.status
        is_processing = status["isTriggerActive"] and status["isDataAvailable"]
        if (
            is_processing
            and not entries
            and time.monotonic() - self._waiting_since > self._stall_seconds
        ):
            entries = [self._entry("stalled")]
        if entries or not is_processing:
            self._waiting_since = time.monotonic()
        return entries

    def closing_entries(self) -> list[dict]:
        """Return entries for the remaining batches and the final state. Call after the consumer has stopped."""
        error = self._consumer.query.exception()
        return [
            *self._finished_batches(),
            (
                self._entry("failed", error=str(error))
                if error
                else self._entry("stopped")
            ),
        ]

    def _finished_batches(self) -> list[dict]:
        return [self._batch_entry(progress) for progress in self._reports.new()]

    def _batch_entry(self, progress: StreamingQueryProgress) -> dict:
        rejected_count, latest_micros = progress.observedMetrics["messages"]
        return self._entry(
            "running",
            batch_number=progress.batchId,
            message_count=progress.numInputRows,
            rejected_count=rejected_count,
            batch_seconds=progress.batchDuration / 1000,
            messages_per_second=progress.processedRowsPerSecond,
            backlog=self._backlog(progress),
            lag_seconds=(
                None if latest_micros is None else time.time() - latest_micros / 1e6
            ),
        )

    def _backlog(self, progress: StreamingQueryProgress) -> int:
        """Return the number of unconsumed messages.

        Kafka reports its latest offsets. File-based topics need a row count per new file, which reads only its footer.
        """
        consumer = self._consumer
        if isinstance(consumer.topic, KafkaTopic):
            return compute_offset_lag(
                progress.sources[0].endOffset, progress.sources[0].latestOffset
            )
        if self._consumed is None:
            prior_batches = range(progress.batchId)
            tables = (consumer.store, consumer.quarantine)
            self._consumed = (
                sum(table.read_batches(prior_batches).count() for table in tables)
                if prior_batches
                else 0
            )
        self._consumed += progress.numInputRows
        if new_files := set(consumer.topic.read().inputFiles()) - self._counted_files:
            self._sent += read_files(
                consumer.topic.spark, new_files, MESSAGE_SCHEMA
            ).count()
            self._counted_files |= new_files
        return self._sent - self._consumed

    def _entry(self, state: str, **fields) -> dict:
        identifiers = {
            "consumer": self._consumer.name,
            "run_id": self._consumer.query.runId,
        }
        return {
            **identifiers,
            "recorded_at": datetime.now(UTC),
            "state": state,
            **fields,
        }


def compute_offset_lag(consumed_json: str, latest_json: str) -> int:
    """Return the total lag between two sets of Kafka offsets, each in the JSON form {topic: {partition: offset}}."""
    consumed_offsets = json.loads(consumed_json)
    return sum(
        latest_offset - consumed_offsets.get(topic, {}).get(partition, 0)
        for topic, partitions in json.loads(latest_json).items()
        for partition, latest_offset in partitions.items()
    )


def _append_log_entries(log_table: BatchTable, entries: Sequence[dict]) -> None:
    if entries:
        df = log_table.spark.createDataFrame(
            pa.Table.from_pylist(entries, _LOG_ENTRY_SCHEMA)
        )
        log_table.append_next(df.coalesce(1))
