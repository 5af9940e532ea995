"""Producers that convert raw requests and stored events into topic messages.

`topic` is a directory or a `kafka://` location and defaults to a directory inside `output_dir`. Lookup data and max
ids are read from the tables in `data_dir`, or from the collections in `database` if one is given.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.attributes import region_of
from tillflow.functions.times import parse_iso_time
from tillflow.functions.validation import first_failed_rule, all_not_null
from tillflow.jobs.ledger import IdLedger, get_max_ids
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.scratch import resolve_output_folder
from tillflow.sinks.batches import BatchTable
from tillflow.sources.collections import read_for_lookups
from tillflow.sources.feeds import PURCHASE_FEED, VIEW_FEED, EventFeed
from tillflow.sources.messages import MessageFormat
from tillflow.sources.tables import CUSTOMERS, PRODUCTS, Table
from tillflow.sources.topics import Topic, open_topic

TableReader = Callable[[Table], DataFrame]


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Enrich new raw purchases, assign ids and publish them.

    Each purchase gets product details, a region and the next transaction id, assigned in `request_id` order.
    Purchases with an unparseable customer id or timestamp, or an unknown product, are quarantined with a reason.
    """
    return _publish(
        spark,
        PURCHASE_FEED,
        data_dir,
        resolve_output_folder(spark, output_dir, topic),
        topic,
        database,
    )


def publish_product_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Enrich new raw views, assign ids and publish them.

    Each view gets the customer name, product details and the next view id, assigned in `request_id` order.
    Views with an unknown customer or product, or a missing event time, are quarantined with a reason.
    """
    return _publish(
        spark,
        VIEW_FEED,
        data_dir,
        resolve_output_folder(spark, output_dir, topic),
        topic,
        database,
    )


def replay_transactions_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Republish every stored purchase that has an id, once per `output_dir`, so a consumer can catch up."""
    return _replay(
        spark,
        PURCHASE_FEED,
        data_dir,
        resolve_output_folder(spark, output_dir, topic),
        topic,
    )


def replay_views_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Republish every stored view that has an id, once per `output_dir`, so a consumer can catch up."""
    return _replay(
        spark,
        VIEW_FEED,
        data_dir,
        resolve_output_folder(spark, output_dir, topic),
        topic,
    )


def make_table_reader(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> TableReader:
    """Return a reader that loads a table with its `known_from` column, from `database` if given, else `data_dir`.

    Rows from `data_dir` have a null `known_from`, meaning they are always in effect.
    """

    def read_table(table: Table) -> DataFrame:
        if database:
            return read_for_lookups(spark, database, table)
        return table.read(spark, data_dir).withColumn(
            "known_from", F.lit(None).cast("timestamp")
        )

    return read_table


def send_new_batches(
    events: BatchTable,
    message_format: MessageFormat,
    sequence_col: str,
    topic: Topic,
    progress_dir: str,
) -> None:
    """Publish the batches not yet sent to the topic. Each message is keyed by its first field, the event id."""
    key = F.col(message_format.columns[0]).cast("string").alias("key")
    for batch_id in range(topic.next_batch_id(progress_dir), events.next_batch_id()):
        encoded = message_format.encode(events.read_batch(batch_id))
        topic.publish(
            encoded.select(F.col(sequence_col).alias("sequence"), key, "payload"),
            batch_id,
            progress_dir,
        )


class Producer:
    """Publishes one feed's requests with ids that continue from the max stored id. The ledger is kept in `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        feed: EventFeed,
        reader: TableReader,
        folder: str,
        topic: str | None = None,
    ):
        self.feed = feed
        self.ledger = IdLedger(spark, folder, "request_id", "received_time")
        self.topic = open_topic(spark, topic or f"{folder}/{feed.topic_name}")
        self._read = reader
        self._folder = folder
        self._last_stored = get_max_ids(reader(feed.documents), feed.counter)

    def publish(self, requests: DataFrame) -> None:
        """Validate and record new requests, then publish all ledger batches not yet sent to the topic."""
        self.ledger.record(self._check(self.ledger.unseen(requests)), self._last_stored)
        send_new_batches(
            self.ledger.issued,
            self.feed.message_format,
            self.feed.counter,
            self.topic,
            self._folder,
        )

    def published(self) -> DataFrame:
        """Return all requests accepted so far, with their message fields and `payload`."""
        message_format = self.feed.message_format
        return message_format.encode(
            self.ledger.issued.read().select("request_id", *message_format.columns)
        )

    def _check(self, requests: DataFrame) -> DataFrame:
        """Validate requests, reloading master data on each call so a long-running producer picks up changes."""
        if self.feed is PURCHASE_FEED:
            return validate_purchases(requests, self._read(PRODUCTS))
        return validate_views(requests, self._read(CUSTOMERS), self._read(PRODUCTS))


def validate_purchases(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich raw purchases with product details and region, and set `reason` on invalid rows."""
    trimmed_id = F.trim("raw_customer_id")
    parsed = requests.withColumnsRenamed(
        {"customer_id": "raw_customer_id", "date_time": "raw_date_time"}
    ).withColumns(
        {
            "customer_id": F.when(
                trimmed_id.rlike(r"\A[0-9]+\z"), trimmed_id.try_cast("bigint")
            ),
            "date_time": parse_iso_time("raw_date_time"),
            "region": region_of("country"),
        }
    )
    reason = first_failed_rule(
        unreadable_customer_id=all_not_null("customer_id"),
        unreadable_date_time=all_not_null("date_time"),
        unknown_product=_is_known_at_request_time("product"),
    )
    return _with_product(parsed, products).withColumn("reason", reason)


def validate_views(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich raw views with the customer name and product details, and set `reason` on invalid rows."""
    customer_lookup = get_oldest_per_key(
        customers, "customer_id", "doc_id", "known_from", "customer_name"
    ).withColumnsRenamed(
        {
            "doc_id": "customer_doc_id",
            "known_from": "customer_known_from",
            "customer_name": "cname",
        }
    )
    reason = first_failed_rule(
        unknown_customer=_is_known_at_request_time("customer"),
        unknown_product=_is_known_at_request_time("product"),
        missing_event_time=all_not_null("event_time"),
    )
    return _with_product(
        lookup_join(requests, customer_lookup, ["customer_id"]), products
    ).withColumn("reason", reason)


def _is_known_at_request_time(entity: str) -> Column:
    """Return whether the lookup matched a record that was in effect when the request was received."""
    is_not_yet_effective = F.col(f"{entity}_known_from") > F.col("received_time")
    return all_not_null(f"{entity}_doc_id") & ~is_not_yet_effective.eqNullSafe(True)


def _with_product(requests: DataFrame, products: DataFrame) -> DataFrame:
    column_mapping = {
        "doc_id": "product_doc_id",
        "known_from": "product_known_from",
        "product_name": "pname",
    }
    product_lookup = get_oldest_per_key(
        products, "product_id", *column_mapping, "category", "price", "supplier"
    )
    return lookup_join(
        requests, product_lookup.withColumnsRenamed(column_mapping), ["product_id"]
    )


def _publish(
    spark: SparkSession,
    feed: EventFeed,
    data_dir: str,
    folder: str,
    topic: str | None,
    database: str | None,
) -> DataFrame:
    producer = Producer(
        spark, feed, make_table_reader(spark, data_dir, database), folder, topic
    )
    producer.publish(feed.requests.read(spark, data_dir))
    return producer.published()


def _replay(
    spark: SparkSession,
    feed: EventFeed,
    data_dir: str,
    folder: str,
    location: str | None,
) -> DataFrame:
    """Replay stored events to the topic, recording them before sending so later runs send only new ones."""
    replayed = BatchTable(spark, f"{folder}/replayed")
    topic = open_topic(spark, location or f"{folder}/{feed.topic_name}")
    documents = feed.documents.read(spark, data_dir).filter(all_not_null(feed.counter))
    replayed.append_missing(
        documents.select("doc_id", *feed.message_format.columns), "doc_id"
    )
    send_new_batches(replayed, feed.message_format, "doc_id", topic, folder)
    return feed.message_format.encode(replayed.read()).select("doc_id", "payload")
