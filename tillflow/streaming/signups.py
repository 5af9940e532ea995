"""Register new customers and products while the view producer is running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.validation import all_not_null
from tillflow.jobs.ledger import IdLedger, get_max_ids
from tillflow.jobs.publishing import Producer
from tillflow.jobs.registration import (
    APPENDED_ROW_ID_START,
    CUSTOMER_REGISTRATION,
    PRODUCT_REGISTRATION,
    RegistrationSpec,
    sync_appendable_copy,
)
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table
from tillflow.sinks.documents import DocumentCollection, is_mongodb
from tillflow.sources.collections import COLLECTIONS, build_object_id, read_for_lookups
from tillflow.sources.feeds import VIEW_FEED
from tillflow.sources.tables import RAW_VIEWS, VIEWS, Table
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_REQUEST_COLUMNS = ("request_id", "customer_id", "product_id")
_SCHEMA = """request_id bigint, customer_id bigint, product_id bigint, outcome string, view_id bigint, cname string,
    pname string, price decimal(12,2)"""


def signups_to_published_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    database: str | None = None,
    topic: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Register customers and products in the document store, and publish the raw views that can be enriched from it.

    A MongoDB `database` is used as is. A directory (under `output_dir` by default) is seeded from the export in
    `data_dir`. New customers are effective from their account date, and new products from their arrival in the feed.
    Returns each request's `outcome`: 'unknown_customer', 'unknown_product', 'no_time' or 'published'.

    Each batch processes all available registrations before its views, so `max_files` limits only the views.
    """
    with StreamJob(spark, output_dir, pace, progress_dir, [database, topic]) as job:
        database = database or f"{job.folder}/store"
        writers = [
            _MasterDataWriter(job, spec, data_dir, database)
            for spec in (CUSTOMER_REGISTRATION, PRODUCT_REGISTRATION)
        ]

        def read_lookup_table(table: Table) -> DataFrame:
            # The views table is never appended to, so its export is read in place rather than copied.
            return read_for_lookups(
                spark,
                data_dir if table is VIEWS and not is_mongodb(database) else database,
                table,
            )

        producer = Producer(
            spark, VIEW_FEED, read_lookup_table, f"{job.folder}/{RAW_VIEWS.name}", topic
        )
        handlers = {writer.registry.requests: writer.register for writer in writers} | {
            RAW_VIEWS: producer.publish
        }
        streams = {
            writer.registry.requests: writer.registry.requests.stream(spark, data_dir)
            for writer in writers
        }
        streams[RAW_VIEWS] = job.read(RAW_VIEWS, data_dir)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = scratch_table(batch_df)
            for table, handler in handlers.items():
                handler(
                    batch_df.filter(all_not_null(table.name)).select(f"{table.name}.*")
                )

        requests_df = union_by_name(
            *(
                df.select(F.struct("*").alias(table.name))
                for table, df in streams.items()
            )
        )
        job.start("requests", requests_df, write_batch)
    return _read_outcomes(spark, producer.ledger)


class _MasterDataWriter:
    """Writes one type of master data to its collection, using the ledger to make batch replays idempotent."""

    def __init__(
        self, job: StreamJob, spec: RegistrationSpec, data_dir: str, database: str
    ):
        spark = job.spark
        collection = COLLECTIONS[spec.table]
        self.registry = spec
        self._ledger = spec.ledger(spark, f"{job.folder}/{spec.requests.name}")
        if is_mongodb(database):
            mongo_collection = DocumentCollection(spark, database, collection.name)
            self._store = lambda documents_df, batch_id: mongo_collection.upsert(
                documents_df.drop("export_id")
            )
        else:
            self._store = sync_appendable_copy(
                spark, collection.export, "export_id", data_dir, database
            ).append
        max_stored_ids = get_max_ids(
            read_for_lookups(spark, database, spec.table), spec.counter
        )
        self._last_used = {**max_stored_ids, "export_id": APPENDED_ROW_ID_START}
        # Only the ledger's last batch can be missing from the store. Writes are idempotent, so it is safe to replay.
        self._next_to_store = max(self._ledger.issued.next_batch_id() - 1, 0)

    def register(self, requests_df: DataFrame) -> None:
        ledger = self._ledger
        new_requests_df = ledger.unseen(self.registry.check(requests_df))
        ledger.record(
            new_requests_df.withColumn("registered_at", F.current_timestamp()),
            self._last_used,
        )
        for batch_id in range(self._next_to_store, ledger.issued.next_batch_id()):
            self._store(self._documents(ledger.issued.read_batch(batch_id)), batch_id)
            self._next_to_store = batch_id + 1

    def _documents(self, issued_df: DataFrame) -> DataFrame:
        spec = self.registry
        records_df = spec.to_rows(issued_df.withColumn("known_from", spec.known_from()))
        object_id = build_object_id(
            F.unix_seconds("registered_at"), F.col(spec.counter)
        ).alias("_id")
        return records_df.select(
            "export_id",
            object_id,
            *COLLECTIONS[spec.table].stored_fields(),
            "known_from",
        )


def _read_outcomes(spark: SparkSession, ledger: IdLedger) -> DataFrame:
    if ledger.issued.next_batch_id() == 0:
        return spark.createDataFrame([], _SCHEMA)
    detail_cols = ("view_id", "cname", "pname", "price")
    published_df = ledger.issued.read().select(
        *_REQUEST_COLUMNS, F.lit("published").alias("outcome"), *detail_cols
    )
    rejected_df = ledger.quarantine.read().select(
        *_REQUEST_COLUMNS, F.col("reason").alias("outcome")
    )
    return union_by_name(
        published_df, rejected_df.replace("missing_event_time", "no_time", "outcome")
    )
