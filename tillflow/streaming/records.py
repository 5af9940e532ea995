"""Idempotent ingestion of interactions and log records, which have source-assigned unique ids."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.domain import INTERACTION_TYPES, LOG_LEVELS, REVIEW
from tillflow.functions.validation import is_accepted, first_failed_rule, all_not_null
from tillflow.jobs.ledger import IdLedger
from tillflow.jobs.publishing import send_new_batches
from tillflow.operators.unions import union_by_name, union_tables
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.stores import Store, open_store
from tillflow.sources.messages import (
    INTERACTION_FORMAT,
    LOG_FORMAT,
    MessageFormat,
    drop_accepted_payloads,
)
from tillflow.sources.tables import INTERACTIONS, LOGS, Table
from tillflow.sources.topics import Topic, open_topic
from tillflow.streaming.dedup import start_deduplicated_query
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_RELAY_COLUMNS = """
    source_table record_id outcome event_time customer_id product_id interaction_type details log_level message payload
""".split()


@dataclass(frozen=True)
class RecordSpec:
    """Ingestion settings for a `table` with a unique `key`.

    `reason` builds the rejection reason column, and `tidy` normalizes records before they are written.
    """

    table: Table
    key: str
    message_format: MessageFormat
    reason: Callable[[], Column]
    tidy: Callable[[DataFrame], DataFrame]


def _interaction_rejection_reason() -> Column:
    return first_failed_rule(
        missing_customer_id=all_not_null("customer_id"),
        missing_product_id=all_not_null("product_id"),
        missing_event_time=all_not_null("event_time"),
        unknown_type=F.col("interaction_type").isin(*INTERACTION_TYPES),
    )


def _nullify_non_review_details(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn(
        "details", F.when(F.col("interaction_type") == REVIEW, F.col("details"))
    )


def _log_rejection_reason() -> Column:
    return first_failed_rule(
        missing_event_time=all_not_null("event_time"),
        unknown_level=F.col("log_level").isin(*LOG_LEVELS),
    )


INTERACTION_SPEC = RecordSpec(
    INTERACTIONS,
    "interaction_id",
    INTERACTION_FORMAT,
    _interaction_rejection_reason,
    _nullify_non_review_details,
)
LOG_SPEC = RecordSpec(
    LOGS, "log_id", LOG_FORMAT, _log_rejection_reason, lambda logs: logs
)


def ingest_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
    store: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and store valid wishlist additions, reviews and ratings. Only reviews keep their `details`.

    Reads from `topic` if given, otherwise from the table in `data_dir`.
    """
    with StreamJob(spark, output_dir, pace, progress_dir, [store]) as job:
        sink, _ = start_record_consumer(
            job, INTERACTION_SPEC, data_dir, topic and open_topic(spark, topic), store
        )
    return sink.read()


def ingest_system_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str | None = None,
    store: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and store log records that have an event time and a known log level.

    Reads from `topic` if given, otherwise from the table in `data_dir`.
    """
    with StreamJob(spark, output_dir, pace, progress_dir, [store]) as job:
        sink, _ = start_record_consumer(
            job, LOG_SPEC, data_dir, topic and open_topic(spark, topic), store
        )
    return sink.read()


def relay_interactions_and_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    interaction_topic: str | None = None,
    log_topic: str | None = None,
    interaction_store: str | None = None,
    log_store: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Publish deduplicated interactions and log records to their topics, and consume both into their stores.

    Returns every message with its decoded values and an `outcome` of 'stored' or 'quarantined'.
    """
    locations = {INTERACTION_SPEC: interaction_topic, LOG_SPEC: log_topic}
    stores = {INTERACTION_SPEC: interaction_store, LOG_SPEC: log_store}
    with StreamJob(
        spark, output_dir, pace, progress_dir, [*locations.values(), *stores.values()]
    ) as job:
        topics = {
            spec: start_record_producer(job, spec, data_dir, location)
            for spec, location in locations.items()
        }
        job.let_producers_finish()
        sinks_by_spec = {
            spec: start_record_consumer(job, spec, data_dir, topic, stores[spec])
            for spec, topic in topics.items()
        }
    outcomes = union_tables(
        {
            spec.table.name: _read_outcomes(spec, *sinks)
            for spec, sinks in sinks_by_spec.items()
        }
    )
    return outcomes.select(*_RELAY_COLUMNS)


def start_record_producer(
    job: StreamJob, spec: RecordSpec, data_dir: str, location: str | None = None
) -> Topic:
    """Start publishing the table's distinct rows to a topic without validating them."""
    name = f"{spec.table.name}_producer"
    producer_dir = f"{job.folder}/{name}"
    ledger = IdLedger(job.spark, producer_dir, spec.key, "event_time")
    topic = open_topic(job.spark, location or f"{producer_dir}/{spec.table.name}")

    def publish_batch(records: DataFrame, batch_id: int) -> None:
        ledger.record(
            ledger.unseen(spec.tidy(records)).withColumn(
                "reason", F.lit(None).cast("string")
            ),
            {"number": 0},
        )
        send_new_batches(
            ledger.issued, spec.message_format, "number", topic, producer_dir
        )

    topic.create()
    job.start(name, job.read(spec.table, data_dir), publish_batch)
    return topic


def start_record_consumer(
    job: StreamJob,
    spec: RecordSpec,
    data_dir: str,
    topic: Topic | None = None,
    location: str | None = None,
) -> tuple[Store, BatchTable]:
    """Start a query that deduplicates records, stores the valid ones and quarantines the rest with a `reason`.

    Returns the store and the quarantine table. Quarantined messages keep their partition, offset and raw payload.
    """
    name = spec.table.name
    keys = [spec.key, "event_time"]
    if topic:
        messages = topic.stream(job.progress_dir(name), max_files=job.pace.max_files)
        validated = spec.message_format.decode(messages).withColumn(
            "reason", F.coalesce("reason", spec.reason())
        )
        # Key messages without a parseable id by partition and offset so they are not treated as duplicates.
        position = F.when(
            F.isnull(spec.key), F.concat_ws(":", "msg_partition", "msg_offset")
        )
        records = drop_accepted_payloads(validated).withColumn("position", position)
        keys = [*keys, "position"]
    else:
        records = job.read(spec.table, data_dir).withColumn("reason", spec.reason())

    schema = StructType.fromDDL(spec.table.schema)
    store = open_store(
        job.spark,
        location or spec.table.copy_path(job.spark, data_dir, job.folder),
        schema,
    )
    quarantine = job.batch_table(f"{name}_quarantine", records.drop("position").schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.filter(~is_accepted()).drop("position"), batch_id)
        store.append(
            spec.tidy(batch.filter(is_accepted())).select(*schema.names), batch_id
        )

    start_deduplicated_query(
        job, name, records, keys, "event_time", write_batch, [quarantine, store]
    )
    return store, quarantine


def _read_outcomes(spec: RecordSpec, store: Store, quarantine: BatchTable) -> DataFrame:
    """Return stored and quarantined records with their `payload` and `outcome`.

    The store does not keep raw payloads, but encoding is lossless, so they are rebuilt from the stored rows.
    """
    stored = spec.message_format.encode(store.read()).withColumn(
        "outcome", F.lit("stored")
    )
    quarantined = quarantine.read().withColumn(
        "payload", F.col("msg_value").cast("string")
    )
    return union_by_name(
        stored, quarantined.withColumn("outcome", F.lit("quarantined"))
    ).withColumnRenamed(spec.key, "record_id")
