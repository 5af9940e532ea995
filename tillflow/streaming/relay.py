"""Run producers and consumers as an end-to-end pipeline from raw requests to stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.jobs.publishing import Producer, make_table_reader
from tillflow.operators.unions import union_by_name, union_tables
from tillflow.sources.feeds import PURCHASE_FEED, VIEW_FEED, EventFeed
from tillflow.streaming.ingest import Consumer, start_consumer
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def requests_to_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    purchase_topic: str | None = None,
    view_topic: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish raw purchases and views as they arrive, consume them into the stores, and reconcile the results.

    Returns daily counts of distinct requests by `outcome`: 'stored', 'published' (sent but not in the store), or
    the producer's rejection reason. If `database` is given, the producers read their lookup tables and last issued
    ids from its collections.
    """
    topics = {PURCHASE_FEED: purchase_topic, VIEW_FEED: view_topic}
    with StreamJob(
        spark, output_dir, pace, destinations=[purchase_topic, view_topic]
    ) as job:
        producers = [
            start_producer(job, feed, data_dir, topic, database)
            for feed, topic in topics.items()
        ]
        job.let_producers_finish()
        consumers = [
            start_consumer(job, producer.feed, producer.topic) for producer in producers
        ]
    pairs = zip(producers, consumers, strict=True)
    outcomes = union_tables(
        {
            producer.feed.requests.name: _read_outcomes(producer, consumer)
            for producer, consumer in pairs
        }
    )
    received_day = utc_day("received_time").alias("received_day")
    return outcomes.groupBy("source_table", received_day, "outcome").agg(
        F.count("*").alias("request_count")
    )


def start_producer(
    job: StreamJob,
    feed: EventFeed,
    data_dir: str,
    topic: str | None = None,
    database: str | None = None,
) -> Producer:
    """Start publishing a feed's requests. The ledger tracks every request, so replayed batches are not republished."""
    name = feed.requests.name
    producer = Producer(
        job.spark,
        feed,
        make_table_reader(job.spark, data_dir, database),
        f"{job.folder}/{name}",
        topic,
    )
    producer.topic.create()
    job.start(
        name,
        job.read(feed.requests, data_dir),
        lambda requests, batch_id: producer.publish(requests),
    )
    return producer


def _read_outcomes(producer: Producer, consumer: Consumer) -> DataFrame:
    id_column = producer.feed.counter
    stored = (
        consumer.store.read()
        .select(id_column, F.lit("stored").alias("outcome"))
        .distinct()
    )
    if producer.ledger.issued.next_batch_id() == 0:
        return stored.sparkSession.createDataFrame(
            [], "received_time timestamp, outcome string"
        )
    published = (
        producer.ledger.issued.read()
        .join(stored, id_column, "left")
        .fillna({"outcome": "published"})
    )
    rejected = producer.ledger.quarantine.read().withColumnRenamed("reason", "outcome")
    return union_by_name(published, rejected).select("received_time", "outcome")
