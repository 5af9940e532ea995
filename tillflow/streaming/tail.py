"""Consume a topic from its latest offsets and store the raw messages without validation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow import files
from tillflow.sinks.batches import BatchTable
from tillflow.sources.feeds import PURCHASE_FEED
from tillflow.sources.topics import Topic
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_NAME = "messages"


@dataclass(frozen=True)
class Tail:
    table: BatchTable
    query: StreamingQuery


def tail_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
) -> DataFrame:
    """Tail a topic and return metadata for all messages since the first run, including those sent between runs.

    The first run starts at the latest offsets, skipping existing messages. Later runs resume from the checkpoint.
    """
    with StreamJob(spark, output_dir, pace) as job:
        tail = start_tail(job, PURCHASE_FEED.topic(spark, data_dir, topic))
    payload_bytes = F.length("msg_value").alias("payload_bytes")
    return tail.table.read().select(
        "msg_partition", "msg_offset", "msg_time", payload_bytes, "run_number"
    )


def start_tail(job: StreamJob, topic: Topic) -> Tail:
    """Start a query that stores every message sent since the job first started, tagged with the run that read it."""
    checkpoint_dir = job.progress_dir(_NAME)
    run_number = len(files.list_child_numbers(job.spark, checkpoint_dir, "run=")) + 1
    files.touch(job.spark, f"{checkpoint_dir}/run={run_number}")
    messages_df = topic.stream(
        checkpoint_dir, from_latest=True, max_files=job.pace.max_files
    )
    tagged_df = messages_df.withColumn("run_number", F.lit(run_number))
    table = job.batch_table(_NAME, tagged_df.schema)
    return Tail(table, job.start(_NAME, tagged_df, table.append, [table]))
