"""Consumers that ingest topic messages into stores and quarantine invalid messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.validation import is_accepted
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.stores import Store, open_store
from tillflow.sources.collections import COLLECTIONS
from tillflow.sources.feeds import PURCHASE_FEED, VIEW_FEED, EventFeed
from tillflow.sources.messages import rejects, drop_accepted_payloads
from tillflow.sources.topics import Topic
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# Number of low bits of `doc_id` that hold the message's partition. The high bits hold its offset.
PARTITION_BITS = 16


@dataclass(frozen=True)
class Consumer:
    """A running streaming query with its source topic, target store and quarantine table."""

    name: str
    topic: Topic
    store: Store
    quarantine: BatchTable
    query: StreamingQuery


def ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
    store: str | None = None,
    progress_dir: str | None = None,
    from_latest: bool = False,
) -> DataFrame:
    """Consume the purchase topic into the transaction store.

    Messages must have parseable ids, product name, price, quantity and timestamp. Invalid messages are quarantined
    with their raw payload, partition, offset and rejection reason. Payloads and ids are not deduplicated.
    """
    with StreamJob(spark, output_dir, pace, progress_dir, [store]) as job:
        consumer = start_consumer(
            job,
            PURCHASE_FEED,
            PURCHASE_FEED.topic(spark, data_dir, topic),
            store,
            from_latest,
        )
    return consumer.store.read().drop("doc_id")


def ingest_product_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
    store: str | None = None,
    progress_dir: str | None = None,
    from_latest: bool = False,
) -> DataFrame:
    """Consume the view topic into the view store.

    Messages with parseable ids and a timestamp are stored regardless of lateness. Invalid messages are quarantined
    with their raw payload, partition, offset and rejection reason.
    """
    with StreamJob(spark, output_dir, pace, progress_dir, [store]) as job:
        consumer = start_consumer(
            job, VIEW_FEED, VIEW_FEED.topic(spark, data_dir, topic), store, from_latest
        )
    return consumer.store.read().drop("doc_id")


def start_consumer(
    job: StreamJob,
    feed: EventFeed,
    topic: Topic,
    store: str | None = None,
    from_latest: bool = False,
) -> Consumer:
    """Start a query that decodes messages, adds `processing_time` and routes each to the store or the quarantine.

    The store defaults to the table's name under the job's directory, where the reports can read it.
    """
    name = feed.documents.name

    def select_valid_documents(decoded: DataFrame) -> DataFrame:
        doc_id = (
            F.shiftleft("msg_offset", PARTITION_BITS)
            .bitwiseOR(F.col("msg_partition"))
            .alias("doc_id")
        )
        fields = feed.message_format.columns
        return decoded.filter(is_accepted()).select(
            doc_id, "msg_partition", "msg_offset", *fields, "processing_time"
        )

    messages = topic.stream(job.progress_dir(name), from_latest, job.pace.max_files)
    records = (
        drop_accepted_payloads(feed.message_format.decode(messages))
        .withColumn("processing_time", F.current_timestamp())
        .observe(
            "messages",
            F.count("reason").alias("rejected"),
            F.max(F.unix_micros("msg_time")).alias("newest"),
        )
    )
    location = store or feed.documents.path(job.folder)
    document_store = open_store(
        job.spark,
        location,
        select_valid_documents(records).schema,
        COLLECTIONS[feed.documents],
    )
    quarantine = job.batch_table(f"{name}_quarantine")
    query = job.split(
        name, records, {quarantine: rejects, document_store: select_valid_documents}
    )
    return Consumer(name, topic, document_store, quarantine, query)
