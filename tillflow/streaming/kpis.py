"""Incrementally update dashboard KPIs from the purchase and view topics, including arbitrarily late events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.measures import activity_measures, is_sale, total
from tillflow.functions.times import utc_day, utc_month
from tillflow.functions.validation import is_accepted, all_not_null
from tillflow.operators.unions import union_by_name, union_tables
from tillflow.scratch import scratch_table
from tillflow.sinks.documents import DocumentCollection, is_mongodb
from tillflow.sinks.history import History
from tillflow.sinks.keyed import KeyedTable
from tillflow.sinks.stores import DocumentStore
from tillflow.sinks.upserts import increment_by
from tillflow.sources.feeds import PURCHASE_FEED, VIEW_FEED, EventFeed
from tillflow.sources.messages import REJECT_COLUMNS
from tillflow.streaming.dedup import deduplicate_batch, start_deduplicated_query
from tillflow.streaming.runner import AVAILABLE_NOW, Sink, Pace, StreamJob, BatchWriter

# Maps each dashboard collection to the event column used as its document key.
KPI_COLLECTIONS = {
    "sales_trends": "event_day",
    "product_popularity": "product_id",
    "customer_behaviour": "customer_id",
}

_KPI_SCHEMA = """event_day date, category string, view_count bigint, transaction_count bigint,
    sale_count bigint, units bigint, revenue decimal(38,2), event_month date"""
_DOCUMENT_SCHEMA = """_id string, view_count bigint, view_seconds bigint, transaction_count bigint, sale_count bigint,
    units bigint, revenue decimal(38,2), buyer_count bigint, last_event timestamp"""
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_BUYER_BUCKETS = 4096
_BUYER_FOLDERS = 8


def topics_to_live_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    purchase_topic: str | None = None,
    view_topic: str | None = None,
) -> DataFrame:
    """Consume both topics and maintain view, purchase and revenue totals per day and category.

    Messages are deduplicated on their decoded values within each topic.
    """
    keys = ["event_month", "event_day", "category"]
    with StreamJob(spark, output_dir, pace) as job:
        table = job.upsert_table("live_kpis", _KPI_SCHEMA, "event_month")

        def write_batch(events: DataFrame, batch_id: int) -> None:
            events_with_month = events.withColumn(
                "event_month", utc_month("event_time")
            )
            table.merge(
                events_with_month.groupBy(*keys).agg(*activity_measures()),
                batch_id,
                increment_by(keys),
            )

        topics = {PURCHASE_FEED: purchase_topic, VIEW_FEED: view_topic}
        _start_kpi_query(
            job, "live_kpis", data_dir, topics, ["category"], write_batch, [table]
        )
    return table.read().drop("event_month")


def topics_to_kpi_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    purchase_topic: str | None = None,
    view_topic: str | None = None,
    database: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Consume both topics and maintain the dashboard documents per day, product and customer.

    Messages are deduplicated on their decoded values within each topic. `database` is a MongoDB location or a
    directory used in its place. Each batch persists the new totals before upserting the documents, so retries are
    idempotent.
    """
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    with StreamJob(spark, output_dir, pace, progress_dir, [database]) as job:
        mongo_collections = KPI_COLLECTIONS if is_mongodb(database or "") else ()
        stores = {
            name: DocumentStore(DocumentCollection(spark, database, name), schema, None)
            for name in mongo_collections
        }
        totals_dir = database if database and not mongo_collections else job.folder
        totals = {
            name: KeyedTable(spark, f"{totals_dir}/{name}", schema, "_id")
            for name in KPI_COLLECTIONS
        }
        buyer_history = _open_buyer_history(job)

        def write_batch(events: DataFrame, batch_id: int) -> None:
            increments = scratch_table(
                _compute_increments(events, buyer_history, batch_id)
            )
            for name, table in totals.items():
                deltas = increments.filter(F.col("collection_name") == name).drop(
                    "collection_name"
                )
                table.upsert(
                    increment_by(["_id"], ["last_event"])(
                        table.read().join(deltas, "_id", "semi"), deltas
                    ),
                    batch_id,
                )
                if name in stores:
                    stores[name].append(table.read_batch(batch_id), batch_id)

        topics = {PURCHASE_FEED: purchase_topic, VIEW_FEED: view_topic}
        columns = ["customer_id", "product_id"]
        sinks = [*totals.values(), *stores.values()]
        _start_kpi_query(
            job,
            "kpi_collections",
            data_dir,
            topics,
            [*columns, "view_duration"],
            write_batch,
            sinks,
        )
    documents = union_tables(
        {name: collection.read() for name, collection in (stores or totals).items()}
    )
    return documents.withColumnsRenamed(
        {"source_table": "collection_name", "_id": "document_key"}
    )


def _open_buyer_history(job: StreamJob) -> History:
    """Open the history of buyers already counted in each document, hash-bucketed by `customer_id`."""
    schema = StructType.fromDDL(
        "collection_name string, _id string, customer_id bigint"
    )
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(_BUYER_BUCKETS))
    return History(
        job.spark,
        f"{job.folder}/buyers",
        schema,
        bucket,
        _BUYER_BUCKETS // _BUYER_FOLDERS,
    )


def _compute_increments(
    events: DataFrame, buyer_history: History, batch_id: int
) -> DataFrame:
    """Aggregate events into KPI increments per document (`collection_name`, `_id`), and record new buyers."""
    document_keys = [
        F.struct(
            F.lit(name).alias("collection_name"), F.col(key).cast("string").alias("_id")
        )
        for name, key in KPI_COLLECTIONS.items()
    ]
    keyed_events = events.select("*", F.inline(F.array(*document_keys)))
    new_buyers = deduplicate_batch(
        keyed_events.filter(is_sale()).select(*buyer_history.schema.names),
        buyer_history,
        batch_id,
    )
    return (
        union_by_name(keyed_events, new_buyers.withColumn("is_new_buyer", F.lit(True)))
        .groupBy("collection_name", "_id")
        .agg(
            *activity_measures(),
            total("view_duration").alias("view_seconds"),
            F.count("is_new_buyer").alias("buyer_count"),
            F.max("event_time").alias("last_event"),
        )
    )


def _start_kpi_query(
    job: StreamJob,
    name: str,
    data_dir: str,
    topics: Mapping[EventFeed, str | None],
    extra_columns: Sequence[str],
    write_batch: BatchWriter,
    sinks: Sequence[Sink],
) -> None:
    """Start a query that quarantines invalid messages and passes deduplicated events to `write_batch`.

    Events include `event_day`, the input columns of the measures, and `extra_columns`. A single query reads both
    topics, so each message is decoded once and the sinks, quarantine and checkpointed offsets stay in sync.
    """
    quarantine = job.batch_table("quarantine")

    def route_batch(events: DataFrame, batch_id: int) -> None:
        quarantine.append(
            events.filter(all_not_null("reject")).select("reject.*"), batch_id
        )
        write_batch(
            events.filter(F.isnull("reject")).withColumn(
                "event_day", utc_day("event_time")
            ),
            batch_id,
        )

    keys = ["is_view", "fingerprint", "event_time"]
    combined = union_by_name(
        *(
            _read_fingerprinted_stream(job, feed, data_dir, topic)
            for feed, topic in topics.items()
        )
    )
    projected = combined.select(
        *keys, "reject", "status", "price", "quantity", *extra_columns
    )
    start_deduplicated_query(
        job, name, projected, keys, "event_time", route_batch, [quarantine, *sinks]
    )


def _read_fingerprinted_stream(
    job: StreamJob, feed: EventFeed, data_dir: str, location: str | None
) -> DataFrame:
    """Read and decode a topic, adding a `fingerprint` of each message's values and a `reject` struct if invalid.

    Rejected messages are fingerprinted by partition and offset instead, so all of them reach the quarantine.
    """
    topic = feed.topic(job.spark, data_dir, location)
    messages = topic.stream(
        job.progress_dir(feed.messages.name), max_files=job.pace.max_files
    )
    values_json = F.to_json(
        F.struct(*feed.message_format.columns), _LOSSLESS_JSON_OPTIONS
    )
    position = F.concat_ws(":", "msg_partition", "msg_offset")
    metadata_columns = {
        "is_view": F.lit(feed is VIEW_FEED),
        "fingerprint": F.unhex(
            F.sha2(F.when(is_accepted(), values_json).otherwise(position), 256)
        ),
        "reject": F.when(~is_accepted(), F.struct(*REJECT_COLUMNS)),
    }
    return (
        feed.message_format.decode(messages)
        .withColumns(metadata_columns)
        .withColumnRenamed("date_time", "event_time")
    )
