"""Tests for the options and data passed to the Kafka and MongoDB connectors, using file-backed fakes.

All addresses in this module are fictitious.
"""

import json
import pickle
import time
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_reference,
    assert_rows,
    append_to_tables,
    uncommit_last_batches,
    frame,
    write_shop_tables,
)
from tillflow.jobs.exports import publish_kpi_tables
from tillflow.jobs.imports import import_collections
from tillflow.jobs.publishing import publish_product_views
from tillflow.reports import last_stored_ids
from tillflow.sinks.stores import open_store
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources import topics
from tillflow.sources.feeds import VIEW_FEED
from tillflow.sources.tables import CUSTOMERS, PRODUCTS, TRANSACTIONS, VIEWS
from tillflow.streaming.ingest import (
    ingest_product_views,
    ingest_transactions,
    start_consumer,
)
from tillflow.streaming.kpis import topics_to_kpi_collections
from tillflow.streaming.runner import AVAILABLE_NOW, StreamJob
from tillflow.streaming.signups import signups_to_published_views

DATABASE = "mongodb://store.example/shop"


def register_fake_data_source(
    spark,
    format_name: str,
    storage_dir: Path,
    collections: dict[str, list[dict]] | None = None,
):
    """Register a fake data source that records writes, replays them as a stream, and serves `collections` to readers.

    Returns a function that lists the (writer options, row) pairs written so far. Streaming reads expose the reader
    options as JSON in each message's `topic` column.
    """
    storage_dir.mkdir()

    def get_writes() -> list[tuple[dict, dict]]:
        return [
            entry
            for file in sorted(storage_dir.iterdir())
            for entry in pickle.loads(file.read_bytes())
        ]

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            entries = [(self.options, row.asDict()) for row in rows]
            (storage_dir / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(
                pickle.dumps(entries)
            )
            return WriterCommitMessage()

    class CollectionReader(DataSourceReader):
        def __init__(self, options, schema):
            name = options["collection"]
            upserts = [
                row
                for write_options, row in get_writes()
                if write_options["collection"] == name
            ]
            latest_by_id = {
                document["_id"]: document
                for document in [*(collections or {}).get(name, []), *upserts]
            }
            self.rows = [
                tuple(map(document.get, schema.names))
                for document in latest_by_id.values()
            ]

        def read(self, partition):
            return iter(self.rows)

    class TopicReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = json.dumps(dict(options))
            self.from_latest = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return {"offset": 1 if self.from_latest else 0}

        def read(self, start):
            values = [row["value"] for _, row in get_writes()]
            records = [
                (None, value, self.topic, 3, offset, datetime.now())
                for offset, value in enumerate(values)
            ]
            return iter(records[start["offset"] :]), {"offset": len(records)}

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return RecordingWriter(
                {**self.options, "overwrite": overwrite} if overwrite else self.options
            )

        def reader(self, schema):
            return CollectionReader(self.options, schema)

        def simpleStreamReader(self, schema):
            return TopicReader(self.options)

    spark.dataSource.register(FakeDataSource)
    return get_writes


def test_view_is_published_to_kafka_and_ingested_into_mongodb(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "kafka_stand_in")
    get_kafka_writes = register_fake_data_source(
        spark, "kafka_stand_in", tmp_path / "sent"
    )
    get_mongo_writes = register_fake_data_source(spark, "mongodb", tmp_path / "stored")
    shop = write_shop_tables(
        tmp_path,
        shop_customers=[{"doc_id": 1, "customer_id": 4, "customer_name": "Ann Lee"}],
        shop_products=[{"doc_id": 1, "product_id": 7}],
        raw_views=[
            {
                "request_id": 1,
                "customer_id": 4,
                "product_id": 7,
                "event_time": datetime(2025, 2, 1),
            }
        ],
    )
    topic = "kafka://one.example:9092,two.example:9092/views?failOnDataLoss=false"

    for _ in range(2):
        publish_product_views(spark, shop, f"{output_dir}/producer", topic)
    with StreamJob(spark, f"{output_dir}/consumer", AVAILABLE_NOW) as job:
        start_consumer(
            job,
            VIEW_FEED,
            topics.open_topic(spark, topic),
            f"{DATABASE}.views?w=majority",
        )

    [(kafka_options, message)], [(mongo_options, document)] = (
        get_kafka_writes(),
        get_mongo_writes(),
    )
    assert kafka_options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "failondataloss": "false",
        "topic": "views",
    }
    assert mongo_options == {
        "connection.uri": f"{DATABASE}?w=majority",
        "database": "shop",
        "collection": "views",
        "operationtype": "replace",
    }
    assert message["key"] == b"1"
    assert (
        document.items()
        >= {
            "_id": f"{3:024x}",
            "view_id": "1",
            "cname": "Ann Lee",
            "msg_partition": 3,
        }.items()
    )


@pytest.mark.parametrize(
    ("from_latest", "start"), [(False, "earliest"), (True, "latest")]
)
def test_kafka_reader_receives_starting_offsets_and_options(
    spark, tmp_path, monkeypatch, from_latest, start
):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "kafka_stand_in")
    register_fake_data_source(spark, "kafka_stand_in", tmp_path / "sent")
    topic = topics.open_topic(
        spark, "kafka://one.example:9092/views?failOnDataLoss=false"
    )
    topic.publish(
        frame(spark, [("1", "old"), ("2", "new")], "key string, payload string"),
        0,
        str(tmp_path),
    )
    with StreamJob(spark, None, AVAILABLE_NOW) as job:
        received = job.append(
            "messages", topic.stream(job.progress_dir("messages"), from_latest)
        )
    options = json.loads(received.read().first().topic)
    assert (
        options.items()
        >= {
            "subscribe": "views",
            "startingoffsets": start,
            "failondataloss": "false",
        }.items()
    )
    assert received.read().count() == 2 - from_latest


def test_ingested_collections_are_imported_unchanged(
    spark, awkward_shop, tmp_path, output_dir
):
    register_fake_data_source(spark, "mongodb", tmp_path / "stored")
    ingest_jobs = {
        "transactions": ingest_transactions,
        "product_views": ingest_product_views,
    }
    stored = {
        name: run(spark, awkward_shop, output_dir, store=f"{DATABASE}.{name}")
        for name, run in ingest_jobs.items()
    }
    import_collections(spark, DATABASE, str(tmp_path / "import"))

    shop = VersionedFolder(spark, str(tmp_path / "import")).current()
    for name, table in (("transactions", TRANSACTIONS), ("product_views", VIEWS)):
        assert_matches_reference(stored[name], ingest_jobs[name], awkward_shop)
        expected = (
            stored[name]
            .orderBy("msg_offset", "msg_partition")
            .drop("msg_offset", "msg_partition")
            .collect()
        )
        assert (
            table.read(spark, shop).orderBy("doc_id").drop("doc_id").collect()
            == expected
        )
        assert all(row.processing_time for row in expected)


def test_streaming_kpis_upsert_only_changed_documents(spark, tmp_path, output_dir):
    get_mongo_writes = register_fake_data_source(spark, "mongodb", tmp_path / "stored")
    tables = generate_edge_case_tables()
    shop = write_shop_tables(
        tmp_path, transaction_messages=tables["transaction_messages"]
    )
    topics_to_kpi_collections(spark, shop, output_dir, database=DATABASE)
    uncommit_last_batches(output_dir)
    topics_to_kpi_collections(spark, shop, output_dir, database=DATABASE)
    initial_write_count = len(get_mongo_writes())

    append_to_tables(shop, view_messages=tables["view_messages"][:2])
    result = topics_to_kpi_collections(spark, shop, output_dir, database=DATABASE)
    assert_matches_reference(result, topics_to_kpi_collections, shop)
    assert 3 <= len(get_mongo_writes()) - initial_write_count <= 6


def test_producers_use_live_collections(spark, tmp_path, output_dir):
    collections = {
        "products": [{"_id": "b1", "product_id": 7, "name": "Lamp"}],
        "product_views": [
            {"_id": "c1", "view_id": "9"},
            {"_id": "c2", "view_id": "10"},
        ],
    }
    get_mongo_writes = register_fake_data_source(
        spark, "mongodb", tmp_path / "stored", collections
    )
    shop = write_shop_tables(
        tmp_path,
        customer_signups=[
            {"signup_id": 1, "customer_name": "Ann Lee", "address": "1 Kiln Row"}
        ],
        raw_views=[
            {
                "request_id": 1,
                "customer_id": 1,
                "product_id": 7,
                "event_time": datetime(2025, 2, 1),
            }
        ],
    )
    for publish in (signups_to_published_views, publish_product_views):
        published = publish(
            spark, shop, f"{output_dir}/{publish.__name__}", database=DATABASE
        )
        assert_rows(
            published.select("view_id", "cname", "pname"), [(11, "Ann Lee", "Lamp")]
        )
    [(options, document)] = get_mongo_writes()
    assert options["collection"] == "customers" and len(document["_id"]) == 24
    assert (
        document.items()
        >= {"customer_id": 1, "name": "Ann Lee", "location": "1 Kiln Row"}.items()
    )


def test_kpi_tables_overwrite_their_collections(spark, tmp_path, output_dir):
    get_mongo_writes = register_fake_data_source(spark, "mongodb", tmp_path / "stored")
    shop = write_shop_tables(
        tmp_path,
        product_views=[
            {"customer_id": 4, "product_id": 7, "event_time": datetime(2024, 5, 6)}
        ],
    )
    publish_kpi_tables(spark, shop, output_dir, DATABASE)
    published = {
        options["collection"]: (row["_id"], row["view_count"])
        for options, row in get_mongo_writes()
    }
    assert published == {
        "kpis_by_day": (date(2024, 5, 6), 1),
        "kpis_by_product": (7, 1),
        "kpis_by_customer": (4, 1),
    }
    assert all(options["overwrite"] for options, _ in get_mongo_writes())


def test_collections_are_imported_as_typed_tables_in_insertion_order(
    spark, tmp_path, output_dir
):
    collections = {
        "customers": [
            {
                "_id": "a1",
                "customer_id": 4,
                "location": "1 Kiln Row",
                "account_created": "2024-01-02",
            }
        ],
        "products": [
            {"_id": "b1", "product_id": 7, "name": "Lamp", "price": 10.1, "rating": 4.3}
        ],
        "transactions": [],
        "product_views": [
            {"_id": "c2", "view_id": "10", "price": "10.1"},
            {"_id": "c1", "view_id": "9", "price": "?"},
        ],
    }
    register_fake_data_source(spark, "mongodb", tmp_path / "stored", collections)
    import_collections(spark, DATABASE, output_dir)
    shop = VersionedFolder(spark, output_dir).current()
    last_ids = {
        "shop_customers": 4,
        "shop_products": 7,
        "shop_transactions": 0,
        "product_views": 10,
    }
    assert_rows(
        last_stored_ids(spark, shop).select("source_table", "last_id"), last_ids.items()
    )
    assert_rows(
        CUSTOMERS.read(spark, shop).select("address", "account_created"),
        [("1 Kiln Row", date(2024, 1, 2))],
    )
    assert_rows(
        PRODUCTS.read(spark, shop),
        [(1, 7, "Lamp", None, Decimal("10.10"), None, Decimal("4.3"))],
    )
    assert_rows(
        VIEWS.read(spark, shop).select("doc_id", "view_id", "price"),
        [(1, 9, None), (2, 10, Decimal("10.10"))],
    )


def test_open_store_requires_collection_name(spark):
    with pytest.raises(ValueError, match="collection"):
        open_store(spark, DATABASE, StructType())
