"""Test batch job outputs, idempotency and failure recovery."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_reference,
    assert_rows,
    append_to_tables,
    dying_before,
    frame,
    write_shop_tables,
    sql_rows,
)
from tillflow.jobs import (
    archives,
    catch_up,
    daily_sales,
    exports,
    imports,
    master_data,
    publishing,
    registration,
    repairs,
)
from tillflow.sinks import WriteVerificationError
from tillflow.sinks.csv_files import CSV_DIALECT, write_checked_csv
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.messages import TRANSACTION_FORMAT, VIEW_FORMAT
from tillflow.sources.tables import CUSTOMERS, PRODUCTS, TRANSACTIONS, VIEWS
from tillflow.sources.topics import FolderTopic


def current(spark, output_dir: str, table: str = ""):
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).current()}/{table}")


@pytest.mark.parametrize(
    ("publish", "message_format", "requests", "topic"),
    [
        (
            publishing.publish_transactions,
            TRANSACTION_FORMAT,
            "raw_purchases",
            "transactions",
        ),
        (publishing.publish_product_views, VIEW_FORMAT, "raw_views", "product_views"),
    ],
)
def test_every_request_is_published_or_quarantined_once(
    spark, awkward_shop, output_dir, publish, message_format, requests, topic
):
    with dying_before(f"{topic}/.*_SUCCESS"):
        publish(spark, awkward_shop, output_dir)
    publish(spark, awkward_shop, output_dir)
    published = publish(spark, awkward_shop, output_dir)
    assert_matches_reference(published, publish, awkward_shop)

    messages = FolderTopic(spark, f"{output_dir}/{topic}").read()
    decoded = message_format.decode(messages).select(
        *message_format.columns, messages["msg_value"].cast("string")
    )
    assert_rows(decoded, published.drop("request_id").collect())
    assert (
        messages.select("msg_partition", "msg_offset").distinct().count()
        == messages.count()
    )
    processed_ids = published.select("request_id").union(
        spark.read.parquet(f"{output_dir}/quarantine").select("request_id")
    )
    assert_rows(
        processed_ids,
        sql_rows(f"SELECT DISTINCT request_id FROM {requests}", awkward_shop),
    )


def test_new_requests_continue_id_sequence_and_preserve_existing_ids(
    spark, tmp_path, output_dir
):
    def make_request(
        request_id: int, customer_id: str = "1", product_id: int = 1
    ) -> dict:
        ids = {
            "request_id": request_id,
            "customer_id": customer_id,
            "product_id": product_id,
        }
        return {**ids, "date_time": "2025-02-01T00:00:00"}

    data_dir = write_shop_tables(
        tmp_path,
        shop_products=[{"doc_id": 1, "product_id": 1}],
        shop_transactions=[{"transaction_id": 9}, {"transaction_id": 10}],
        raw_purchases=[
            make_request(8),
            make_request(5),
            make_request(6, customer_id="guest"),
            make_request(7, product_id=2),
        ],
    )
    publishing.publish_transactions(spark, data_dir, output_dir)
    append_to_tables(data_dir, raw_purchases=[make_request(1), make_request(5)])
    published = publishing.publish_transactions(spark, data_dir, output_dir)

    assert_rows(
        published.select("request_id", "transaction_id"), [(5, 11), (8, 12), (1, 13)]
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select(
            "request_id", "raw_customer_id", "reason"
        ),
        [(6, "guest", "unreadable_customer_id"), (7, "1", "unknown_product")],
    )


@pytest.mark.parametrize(
    ("register", "table"),
    [
        (registration.register_customers, CUSTOMERS),
        (registration.register_products, PRODUCTS),
    ],
)
def test_registration_appends_once_and_preserves_existing_rows(
    spark, awkward_shop, output_dir, register, table
):
    with dying_before(f"{table.name}.*registered/batch_id=0"):
        register(spark, awkward_shop, output_dir)
    register(spark, awkward_shop, output_dir)
    registered = register(spark, awkward_shop, output_dir)
    assert_matches_reference(registered, register, awkward_shop)

    source = table.read(spark, awkward_shop).drop("doc_id")
    target = table.read(spark, output_dir)
    assert_rows(
        target.drop("doc_id"),
        source.union(registered.select(*source.columns)).collect(),
    )
    assert target.select("doc_id").distinct().count() == target.count()


@pytest.mark.parametrize(
    "merge", [master_data.merge_product_changes, catch_up.merge_new_transactions]
)
def test_merge_is_idempotent(spark, awkward_shop, output_dir, merge):
    merge(spark, awkward_shop, output_dir)
    assert_matches_reference(
        merge(spark, awkward_shop, output_dir), merge, awkward_shop
    )


def test_daily_sales_upsert_resumes_from_first_unapplied_batch(
    spark, awkward_shop, output_dir
):
    upsert = daily_sales.upsert_daily_sales
    with dying_before("_applied/batch_id=2"):
        upsert(spark, awkward_shop, output_dir)
    upsert(spark, awkward_shop, output_dir)
    assert_matches_reference(
        upsert(spark, awkward_shop, output_dir), upsert, awkward_shop
    )


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (daily_sales.upsert_daily_sales, "daily_sales"),
        (catch_up.merge_new_transactions, "transactions"),
        (publishing.replay_transactions_to_topic, "transactions"),
        (publishing.replay_views_to_topic, "product_views"),
    ],
)
def test_incremental_run_matches_full_refresh(
    spark, tmp_path, output_dir, job, written
):
    source_tables = {
        name: generate_edge_case_tables()[name]
        for name in ("shop_transactions", "product_views")
    }
    data_dir = write_shop_tables(tmp_path)
    for batch_index in range(2):
        append_to_tables(
            data_dir,
            **{name: rows[batch_index::2] for name, rows in source_tables.items()},
        )
        result = job(spark, data_dir, output_dir)
    assert_rows(result, expected := job(spark, data_dir).collect())
    assert spark.read.parquet(f"{output_dir}/{written}").count() == len(expected)


@pytest.mark.parametrize(
    ("register", "table"),
    [
        (registration.register_customers, CUSTOMERS),
        (registration.register_products, PRODUCTS),
    ],
)
def test_master_data_copy_stays_in_sync_with_source(
    spark, tmp_path, output_dir, register, table
):
    request = {
        "signup_id": 1,
        "feed_id": 1,
        "customer_name": "Ann Lee",
        "product_name": "Lamp",
        "price": Decimal(1),
    }
    data_dir = write_shop_tables(
        tmp_path, customer_signups=[request], product_feed=[request]
    )
    for doc_id, entity_id in ((1, 10), (2, 5)):
        append_to_tables(
            data_dir,
            **{
                table.name: [
                    {
                        "doc_id": doc_id,
                        "customer_id": entity_id,
                        "product_id": entity_id,
                    }
                ]
            },
        )
        register(spark, data_dir, output_dir)
    target_rows = table.read(spark, output_dir).collect()
    assert (
        sorted(row[1] for row in target_rows) == [5, 10, 11]
        and len({row.doc_id for row in target_rows}) == 3
    )


def test_two_producers_on_one_topic_write_unique_partition_offsets(
    spark, awkward_shop, tmp_path
):
    topic = str(tmp_path / "topic")
    published = publishing.publish_transactions(
        spark, awkward_shop, str(tmp_path / "live"), topic
    )
    replayed = publishing.replay_transactions_to_topic(
        spark, awkward_shop, str(tmp_path / "replay"), topic
    )
    messages = TRANSACTION_FORMAT.decode(FolderTopic(spark, topic).read()).collect()
    assert (
        len({(row.msg_partition, row.msg_offset) for row in messages})
        == published.count() + replayed.count()
    )
    assert all(int(row.msg_key) == row.transaction_id for row in messages)
    with pytest.raises(ValueError, match="lasting output folder"):
        publishing.publish_transactions(spark, awkward_shop, topic=topic)


def test_import_reports_conversion_failures(spark, tmp_path, output_dir):
    documents = [
        {"export_id": 1, "_id": "b", "view_id": "superseded"},
        {
            "export_id": 2,
            "_id": "b",
            "view_id": " +10 ",
            "customer_id": "1.0",
            "price": "1e-99999999999",
        },
        {"export_id": 3, "_id": "a", "view_id": "9", "price": "1e99999999999"},
    ]
    imports.import_collections(
        spark, write_shop_tables(tmp_path, view_documents=documents), output_dir
    )
    views = current(spark, output_dir, "product_views.parquet")
    assert views.dtypes == VIEWS.read(spark, str(tmp_path / "shop")).dtypes
    assert_rows(
        views.select("doc_id", "view_id", "price"), [(1, 9, None), (2, 10, Decimal(0))]
    )
    expected_failures = [
        ("product_views", "a", "price", "1e99999999999"),
        ("product_views", "b", "customer_id", "1.0"),
    ]
    assert_rows(current(spark, output_dir, "unconverted"), expected_failures)


def test_quarantine_preserves_raw_payloads(spark, awkward_shop, output_dir):
    catch_up.rejected_messages(spark, awkward_shop, output_dir)
    payloads_by_offset = dict(
        sql_rows("SELECT msg_offset, msg_value FROM view_messages", awkward_shop)
    )
    quarantined = (
        current(spark, output_dir).filter("source_table = 'view_messages'").collect()
    )
    assert quarantined and all(
        row.msg_value == payloads_by_offset[row.msg_offset] for row in quarantined
    )


def test_dedup_outputs_reconcile_with_source(spark, awkward_shop, output_dir):
    repairs.dedup_transactions(spark, awkward_shop, output_dir)
    source = TRANSACTIONS.read(spark, awkward_shop)
    combined = current(spark, output_dir, "outcome=kept").union(
        current(spark, output_dir, "outcome=removed")
    )
    assert_rows(combined.select(*source.columns), source.collect())


def test_backfill_changes_only_missing_prices(spark, awkward_shop, output_dir):
    repairs.backfill_transaction_prices(spark, awkward_shop, output_dir)
    source = TRANSACTIONS.read(spark, awkward_shop)
    backfilled = current(spark, output_dir)
    reverted = backfilled.withColumn(
        "price", F.when(F.isnull("price_source"), F.col("price"))
    )
    assert_rows(reverted.select(*source.columns), source.collect())


def test_kpi_tables_are_replaced_atomically(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(
        tmp_path, product_views=[{"view_id": 1, "customer_id": 4}]
    )
    exports.publish_kpi_tables(spark, data_dir, output_dir)
    append_to_tables(data_dir, product_views=[{"view_id": 2, "customer_id": 4}])
    with dying_before("_PUBLISHED"):
        exports.publish_kpi_tables(spark, data_dir, output_dir)
    assert_rows(
        current(spark, output_dir, "customer").select("customer_id", "view_count"),
        [(4, 1)],
    )

    exports.publish_kpi_tables(spark, data_dir, output_dir)
    assert_rows(
        current(spark, output_dir, "customer").select("customer_id", "view_count"),
        [(4, 2)],
    )


def test_rearchiving_one_month_preserves_other_partitions(spark, tmp_path, output_dir):
    views = [
        {"event_time": time}
        for time in (datetime(2024, 1, 31, 23), datetime(2024, 2, 1), None)
    ]
    data_dir = write_shop_tables(tmp_path, product_views=views)
    archives.archive_views_by_month(spark, data_dir, output_dir)
    january_files = set(
        Path(VIEWS.path(output_dir), "event_month=2024-01-01").iterdir()
    )

    append_to_tables(data_dir, product_views=views)
    manifest = archives.archive_views_by_month(
        spark, data_dir, output_dir, months=[date(2024, 2, 1)]
    )
    assert_rows(
        manifest.select("event_month", "row_count"),
        [(date(2024, 1, 1), 1), (date(2024, 2, 1), 2), (None, 1)],
    )
    assert (
        set(Path(VIEWS.path(output_dir), "event_month=2024-01-01").iterdir())
        == january_files
    )
    assert VIEWS.read(spark, output_dir).count() == 4


@pytest.mark.parametrize(
    "job", [archives.archive_views_by_month, registration.register_customers]
)
def test_rejects_same_source_and_target_path(spark, empty_shop, job):
    with pytest.raises(ValueError, match="into itself"):
        job(spark, empty_shop, f"file://{empty_shop}/")


def test_csv_round_trips_special_characters(spark, output_dir):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('",\\\n\r \0\ufeffN', repeat=length)
        ),
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    assert_rows(
        write_checked_csv(
            frame(spark, rows, "id int, inner string, last string"), output_dir
        ),
        rows,
    )


def test_extract_is_not_published_when_write_verification_fails(
    spark, awkward_shop, output_dir, monkeypatch
):
    monkeypatch.setitem(CSV_DIALECT, "ignoreLeadingWhiteSpace", True)
    with pytest.raises(WriteVerificationError):
        exports.export_sales_extract(spark, awkward_shop, output_dir)
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, output_dir).current()
