"""Streams produce the same results regardless of micro-batch boundaries, stops and restarts."""

import json
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_shop import TICK, generate_edge_case_tables
from tests.support import (
    assert_matches_reference,
    assert_rows,
    append_to_tables,
    dying_before,
    uncommit_last_batches,
    is_defined,
    write_shop_tables,
    sql_rows,
)
from tillflow import reports
from tillflow.commands import STREAMS
from tillflow.scratch import scratch_table
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.history import History
from tillflow.sources.feeds import VIEW_FEED
from tillflow.sources.tables import ALL_TABLES, CUSTOMER_DOCUMENTS
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import (
    dashboards,
    dedup,
    enrich,
    ingest,
    lateness,
    monitoring,
    records,
    relay,
    reminders,
    signups,
    tail,
    windows,
)
from tillflow.streaming.runner import Pace, StreamJob

NOON = datetime(2024, 5, 6, 12)

MASTER_DATA = (
    *("shop_customers", "shop_products", "product_feed", "customer_signups"),
    *("customer_documents", "product_documents", "view_documents"),
)

# Streams that a watermark would make sensitive to input order, mapped to their output tables.
EVENT_TIME_STREAMS = {
    windows.stream_views_tumbling: "hourly_views",
    windows.stream_sessions: "sessions",
    windows.stream_sales_sliding: "sliding_sales",
    windows.stream_conversions: "conversions",
    lateness.stream_late_views: "late_views",
}

# Side outputs, each with a query over the input that must match its final row count.
SIDE_OUTPUTS = {
    "stream_views_tumbling": (
        "late_views",
        "FROM product_views WHERE event_time IS NULL OR processing_time > event_time + INTERVAL 1 HOUR",
    ),
    "stream_sales_sliding": (
        "late_sales",
        """FROM shop_transactions
        WHERE status = 'completed' AND (date_time IS NULL OR processing_time > date_time + INTERVAL 1 HOUR)""",
    ),
    "stream_dedup_views": (
        "unidentifiable_views",
        "FROM product_views WHERE view_id IS NULL OR event_time IS NULL",
    ),
}

# Outputs that, together with the result, must account for the whole input.
COMPLEMENTS = {
    "ingest_transactions": (
        "shop_transactions_quarantine",
        "FROM transaction_messages",
    ),
    "ingest_product_views": ("product_views_quarantine", "FROM view_messages"),
    "ingest_interactions": (
        "user_interactions_quarantine",
        "SELECT DISTINCT interaction_id FROM user_interactions",
    ),
    "ingest_system_logs": (
        "system_logs_quarantine",
        "SELECT DISTINCT log_id FROM system_logs",
    ),
    "stream_late_views": ("passed_views", "FROM product_views"),
}


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def view(
    event_time: datetime,
    arrived: datetime | None = None,
    customer_id: int = 1,
    doc_id: int = 0,
) -> dict:
    timestamps = {"event_time": event_time, "processing_time": arrived or event_time}
    return {
        "doc_id": doc_id,
        "customer_id": customer_id,
        "category": "Books",
        "view_duration": 1,
        **timestamps,
    }


def slice_third(rows: list[dict], index: int) -> list[dict]:
    return rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]


def purchase_message(offset: int, partition: int = 0) -> dict:
    ids = {"transaction_id": offset, "customer_id": 1, "product_id": 1}
    fields = {
        **ids,
        "pname": "Lamp",
        "price": 2.5,
        "quantity": 2,
        "date_time": NOON.isoformat(),
        "status": "completed",
    }
    metadata = {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "transactions",
        "msg_time": minutes_after_noon(offset),
    }
    return {**metadata, "msg_value": json.dumps(fields).encode()}


@pytest.mark.parametrize(
    "command", list(filter(is_defined, STREAMS)), ids=lambda command: command.__name__
)
def test_incremental_input_matches_reference_after_crash(
    spark, as_if_large, tmp_path, output_dir, command
):
    tables = generate_edge_case_tables()
    master_tables = {name: tables.pop(name) for name in MASTER_DATA}
    if command is signups.signups_to_published_views:
        tables["raw_views"].sort(key=lambda request: request["request_id"])
    data_dir = write_shop_tables(tmp_path, **master_tables)
    for chunk_index in range(3):
        append_to_tables(
            data_dir,
            **{name: slice_third(rows, chunk_index) for name, rows in tables.items()},
        )
        if chunk_index == 2:
            uncommit_last_batches(output_dir)
        result = command(spark, data_dir, output_dir)

    row_count = assert_matches_reference(result, command, data_dir)
    assert row_count > 0
    for outputs, already_counted in ((SIDE_OUTPUTS, 0), (COMPLEMENTS, row_count)):
        if command.__name__ in outputs:
            name, sql = outputs[command.__name__]
            assert spark.read.parquet(
                f"{output_dir}/{name}"
            ).count() + already_counted == len(sql_rows(sql, data_dir))


@pytest.mark.parametrize("command", STREAMS, ids=lambda command: command.__name__)
def test_first_run_without_input_files_returns_no_rows(spark, tmp_path, command):
    for table in ALL_TABLES:
        Path(table.path(str(tmp_path))).mkdir()
    result = command(spark, str(tmp_path))
    if command is monitoring.stream_progress_report:
        result = result.filter("state != 'stopped'")
    assert_rows(result, [])


@pytest.mark.parametrize(
    "command", EVENT_TIME_STREAMS, ids=lambda command: command.__name__
)
@pytest.mark.parametrize(
    "shuffled", [False, True], ids=["files swapped", "rows shuffled"]
)
def test_out_of_order_backlog_matches_reference_after_crash(
    spark, tmp_path, output_dir, command, shuffled
):
    tables = {
        name: generate_edge_case_tables()[name]
        for name in ("product_views", "shop_transactions")
    }
    if shuffled:
        tables = {
            name: random.Random(1).sample(rows, len(rows))
            for name, rows in tables.items()
        }
    data_dir = write_shop_tables(tmp_path / "a folder")
    for chunk_index in (1, 0, 2):
        append_to_tables(
            data_dir,
            **{name: slice_third(rows, chunk_index) for name, rows in tables.items()},
        )
    with dying_before("(left|added|_applied)/batch_id=2"):
        command(spark, data_dir, output_dir, Pace(max_files=1))
    row_count = assert_matches_reference(
        command(spark, data_dir, output_dir, Pace(max_files=1)), command, data_dir
    )
    assert (
        spark.read.parquet(f"{output_dir}/{EVENT_TIME_STREAMS[command]}").count()
        == row_count
        > 0
    )


def test_sorted_backlog_closes_windows_incrementally(spark, tmp_path, output_dir):
    for i in range(12):
        append_to_tables(tmp_path, product_views=[view(minutes_after_noon(180 * i))])
    windows.stream_views_tumbling(spark, str(tmp_path), output_dir, Pace(max_files=1))
    hourly_views = spark.read.parquet(f"{output_dir}/hourly_views")
    assert_rows(
        hourly_views.select("window_start", "batch_id"),
        [(minutes_after_noon(180 * i), i + 1) for i in range(11)],
    )


def test_single_file_table_is_not_treated_as_backlog(spark, sample_shop):
    command = windows.stream_views_tumbling
    assert (
        assert_matches_reference(
            command(spark, sample_shop, pace=Pace(max_files=1)), command, sample_shop
        )
        > 0
    )


def test_view_for_closed_window_is_routed_to_late_output(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[
            view(minutes_after_noon(10)),
            view(minutes_after_noon(9_000), arrived=minutes_after_noon(110)),
        ],
    )
    assert_rows(
        windows.stream_views_tumbling(spark, data_dir, output_dir),
        [(NOON, "Books", 1, 1)],
    )

    append_to_tables(
        data_dir,
        product_views=[
            view(minutes_after_noon(55), arrived=minutes_after_noon(115), doc_id=7),
            view(minutes_after_noon(130)),
        ],
    )
    expected = [(NOON, "Books", 1, 1), (minutes_after_noon(120), "Books", 1, 1)]
    assert_rows(windows.stream_views_tumbling(spark, data_dir, output_dir), expected)
    assert_rows(
        spark.read.parquet(f"{output_dir}/hourly_views").drop("batch_id"), expected
    )
    assert_rows(spark.read.parquet(f"{output_dir}/late_views").select("doc_id"), [(7,)])


def test_future_dated_view_does_not_close_windows_in_running_stream(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[
            view(minutes_after_noon(10)),
            view(minutes_after_noon(9_000), arrived=minutes_after_noon(110)),
        ],
    )

    def append_and_process_views(job: StreamJob) -> None:
        [query] = spark.streams.active
        query.processAllAvailable()
        append_to_tables(
            data_dir,
            product_views=[
                view(minutes_after_noon(55), arrived=minutes_after_noon(115)),
                view(minutes_after_noon(130)),
            ],
        )
        query.processAllAvailable()

    monkeypatch.setattr(StreamJob, "wait", append_and_process_views)
    hourly_views = windows.stream_views_tumbling(
        spark, data_dir, output_dir, Pace(every="100 milliseconds")
    )
    assert_rows(hourly_views, [(NOON, "Books", 2, 2)])


def test_reader_between_crash_and_retry_counts_each_row_once(
    spark, tmp_path, output_dir
):
    data_dir = write_shop_tables(tmp_path, transaction_messages=[purchase_message(1)])
    totals_dir = str(tmp_path / "totals")
    with dying_before("shop_transactions.parquet/batch_id=0"):
        ingest.ingest_transactions(spark, data_dir, output_dir)
    dashboards.stream_customer_totals(spark, output_dir, totals_dir)
    ingest.ingest_transactions(spark, data_dir, output_dir)
    totals = dashboards.stream_customer_totals(spark, output_dir, totals_dir)
    assert_rows(totals.select("transaction_count", "spend"), [(1, Decimal(5))])


def test_state_survives_crash_during_batch_publish(spark, tmp_path, output_dir):
    purchase = {"customer_id": 1, "date_time": NOON}
    data_dir = write_shop_tables(tmp_path, shop_transactions=[purchase])
    with dying_before("snapshots/batch_id=0"):
        dashboards.stream_customer_totals(spark, data_dir, output_dir)
    append_to_tables(data_dir, shop_transactions=[purchase])
    assert_rows(
        dashboards.stream_customer_totals(spark, data_dir, output_dir).select(
            "transaction_count"
        ),
        [(2,)],
    )


@pytest.mark.parametrize(
    "options", [{"store": "elsewhere"}, {"pace": Pace(every="1 second")}]
)
def test_trial_run_rejects_external_store_and_interval_trigger(
    spark, empty_shop, options
):
    with pytest.raises(ValueError, match="lasting output folder"):
        ingest.ingest_transactions(spark, empty_shop, **options)


def test_watch_option_prints_batch_rows(spark, tmp_path, capsys):
    data_dir = write_shop_tables(tmp_path, transaction_messages=[purchase_message(1)])
    assert ingest.ingest_transactions(spark, data_dir, pace=Pace(watch=5)).count() == 1
    assert "Lamp" in capsys.readouterr().out


def test_views_are_published_once_customer_and_product_are_registered(
    spark, tmp_path, output_dir
):
    midnight = datetime(2024, 5, 6)

    def make_request(
        request_id: int, received_time: datetime, customer_id: int = 5
    ) -> dict:
        ids = {"request_id": request_id, "customer_id": customer_id, "product_id": 1}
        return {**ids, "event_time": NOON, "received_time": received_time}

    data_dir = write_shop_tables(
        tmp_path,
        customer_documents=[{"export_id": 1, "_id": "a", "customer_id": 4}],
        view_documents=[
            {"export_id": n, "_id": str(n), "view_id": str(n)} for n in (9, 10)
        ],
        customer_signups=[
            {
                "signup_id": 1,
                "customer_name": "Ann Lee",
                "account_created": "2024-05-06",
            }
        ],
        product_feed=[
            {
                "feed_id": 1,
                "product_name": "lamp",
                "price": Decimal("2.125"),
                "feed_time": NOON,
            }
        ],
        raw_views=[
            make_request(1, midnight - TICK),
            make_request(2, midnight),
            make_request(3, NOON - TICK),
            make_request(4, NOON),
        ],
    )
    with dying_before("origin=registered/batch_id=0"):
        signups.signups_to_published_views(spark, data_dir, output_dir)
    append_to_tables(
        data_dir,
        customer_signups=[{"signup_id": 2, "customer_name": "Bo Kim"}],
        raw_views=[make_request(5, NOON, 6)],
    )
    result = signups.signups_to_published_views(spark, data_dir, output_dir)

    expected_rejections = [
        (1, "unknown_customer"),
        (2, "unknown_product"),
        (3, "unknown_product"),
    ]
    assert_rows(
        result.filter("view_id IS NULL").select("request_id", "outcome"),
        expected_rejections,
    )
    published_views = VIEW_FEED.message_format.decode(
        FolderTopic(spark, f"{output_dir}/raw_views/product_views").read()
    )
    expected_views = [
        (11, "Ann Lee", "Lamp", Decimal("2.12")),
        (12, "Bo Kim", "Lamp", Decimal("2.12")),
    ]
    assert_rows(
        published_views.select("view_id", "cname", "pname", "price"), expected_views
    )
    stored_customers = CUSTOMER_DOCUMENTS.read(spark, f"{output_dir}/store").select(
        "customer_id", "name", "account_created"
    )
    assert_rows(
        stored_customers,
        [(4, None, None), (5, "Ann Lee", "2024-05-06"), (6, "Bo Kim", None)],
    )


def test_relay_publishes_records_once_and_quarantines_malformed_messages(
    spark, awkward_shop, output_dir, tmp_path
):
    # Synthetic input: two messages from another producer with the same malformed payload.
    malformed_messages = [
        {"msg_offset": offset, "msg_partition": 0, "msg_value": b"{"}
        for offset in (1, 2)
    ]
    topic = f"{write_shop_tables(tmp_path, view_messages=malformed_messages)}/view_messages.parquet"
    result = records.relay_interactions_and_logs(
        spark, awkward_shop, output_dir, log_topic=topic
    )
    logs = result.filter("source_table = 'system_logs'")

    messages = (
        FolderTopic(spark, topic)
        .read()
        .selectExpr("CAST(msg_key AS STRING)", "CAST(msg_value AS STRING)")
    )
    assert_rows(messages, logs.select("record_id", "payload").collect())
    assert_rows(
        logs.filter("record_id IS NULL").select("outcome"), [("quarantined",)] * 2
    )
    for row in logs.filter("record_id IS NOT NULL").collect():
        timestamp = row.event_time and row.event_time.isoformat()
        fields = {
            "log_id": row.record_id,
            "timestamp": timestamp,
            "level": row.log_level,
            "message": row.message,
        }
        assert json.loads(row.payload) == fields


def test_sessions_merge_and_close_with_microsecond_precision(
    spark, tmp_path, output_dir
):
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[view(minutes_after_noon(0)), view(minutes_after_noon(60))],
    )
    assert_rows(windows.stream_sessions(spark, data_dir, output_dir), [])

    append_to_tables(
        data_dir,
        product_views=[
            view(minutes_after_noon(30), arrived=minutes_after_noon(90)),
            view(minutes_after_noon(150), customer_id=2),
        ],
    )
    assert_rows(windows.stream_sessions(spark, data_dir, output_dir), [])

    append_to_tables(
        data_dir, product_views=[view(minutes_after_noon(150) + TICK, customer_id=2)]
    )
    assert_rows(
        windows.stream_sessions(spark, data_dir, output_dir),
        [(1, minutes_after_noon(0), minutes_after_noon(60), 3, 3)],
    )


def test_rows_with_same_arrival_time_do_not_make_each_other_late_across_batches(
    spark, tmp_path, output_dir
):
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[
            view(minutes_after_noon(0), doc_id=1),
            view(minutes_after_noon(200), doc_id=2),
        ],
    )
    lateness.stream_late_views(spark, data_dir, output_dir)
    same_arrival_views = [
        view(minutes_after_noon(0), minutes_after_noon(200), doc_id=3),
        view(minutes_after_noon(-61), minutes_after_noon(200), doc_id=4),
    ]
    append_to_tables(
        data_dir,
        product_views=[
            *same_arrival_views,
            view(minutes_after_noon(0), minutes_after_noon(201), doc_id=5),
        ],
    )
    late_views = lateness.stream_late_views(spark, data_dir, output_dir)
    assert_rows(
        late_views.select("doc_id", "newest_seen"),
        [(4, minutes_after_noon(0)), (5, minutes_after_noon(200))],
    )


def test_alert_is_retracted_when_later_records_lower_error_rate(
    spark, tmp_path, output_dir
):
    def make_logs(level: str, count: int) -> list[dict]:
        return [
            {"log_id": f"{level}-{n}", "event_time": NOON, "log_level": level}
            for n in range(count)
        ]

    data_dir = write_shop_tables(
        tmp_path, system_logs=make_logs("ERROR", 3) + make_logs("INFO", 9)
    )
    assert_rows(
        dashboards.stream_error_alerts(spark, data_dir, output_dir),
        [(minutes_after_noon(-5), 12, 3, 0.25), (NOON, 12, 3, 0.25)],
    )
    append_to_tables(
        data_dir, system_logs=make_logs("ERROR", 3) + make_logs("WARNING", 1)
    )
    assert_rows(dashboards.stream_error_alerts(spark, data_dir, output_dir), [])


def test_late_sale_retracts_abandoned_wishlist_item(spark, tmp_path, output_dir):
    join_keys = {"customer_id": 1, "product_id": 1}
    due_time = NOON + timedelta(weeks=1)
    wishlist_event = {
        "interaction_id": "wish",
        **join_keys,
        "event_time": NOON,
        "interaction_type": "wishlist_addition",
    }
    data_dir = write_shop_tables(
        tmp_path,
        user_interactions=[wishlist_event],
        shop_transactions=[{"date_time": due_time + timedelta(hours=1)}],
    )
    assert_rows(reminders.stream_abandoned_wishlists(spark, data_dir, output_dir), [])

    append_to_tables(
        data_dir,
        shop_transactions=[{"date_time": due_time + timedelta(hours=1) + TICK}],
    )
    assert_rows(
        reminders.stream_abandoned_wishlists(spark, data_dir, output_dir),
        [("wish", 1, 1, NOON, due_time)],
    )

    append_to_tables(
        data_dir,
        shop_transactions=[{**join_keys, "date_time": due_time, "status": "completed"}],
    )
    assert_rows(reminders.stream_abandoned_wishlists(spark, data_dir, output_dir), [])


def test_catalog_updates_apply_to_new_views_but_not_replayed_batch(
    spark, tmp_path, output_dir
):
    data_dir = write_shop_tables(
        tmp_path,
        shop_products=[{"doc_id": 1, "product_id": 1, "price": Decimal("10.00")}],
        raw_views=[{"request_id": 1, "product_id": 1, "received_time": NOON}],
    )
    enrich.stream_enrich_with_refresh(spark, data_dir, output_dir)
    uncommit_last_batches(output_dir)
    append_to_tables(
        data_dir,
        product_feed=[
            {
                "feed_id": 5,
                "product_id": 1,
                "price": Decimal("8.125"),
                "feed_time": minutes_after_noon(-24 * 60),
            }
        ],
        raw_views=[{"request_id": 2, "product_id": 1, "received_time": NOON}],
    )
    enriched_views = enrich.stream_enrich_with_refresh(
        spark, data_dir, output_dir
    ).select("request_id", "origin", "price")
    assert_rows(
        enriched_views, [(1, "catalog", Decimal("10.00")), (2, "feed", Decimal("8.12"))]
    )


def test_tail_starts_from_latest_offsets_only_on_first_run(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(
        tmp_path, transaction_messages=[purchase_message(5), purchase_message(6)]
    )
    assert_rows(tail.tail_topic(spark, data_dir, output_dir), [])
    append_to_tables(
        data_dir,
        transaction_messages=[purchase_message(9), purchase_message(0, partition=1)],
    )
    tail.tail_topic(spark, data_dir, output_dir)
    uncommit_last_batches(output_dir)
    append_to_tables(data_dir, transaction_messages=[purchase_message(10)])
    messages = tail.tail_topic(spark, data_dir, output_dir).select(
        "msg_partition", "msg_offset", "run_number"
    )
    assert_rows(messages, [(0, 9, 2), (1, 0, 2), (0, 10, 3)])


def test_reports_read_ingestion_output(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(
        tmp_path,
        transaction_messages=[purchase_message(1), purchase_message(1, partition=1)],
    )
    transactions = ingest.ingest_transactions(spark, data_dir, output_dir)
    assert all(
        abs(row.processing_time - datetime.now()) < timedelta(minutes=10)
        for row in transactions.collect()
    )
    assert_rows(
        reports.revenue_trend(spark, output_dir).select("sale_day", "revenue"),
        [(NOON.date(), Decimal(10))],
    )
    assert (
        spark.read.parquet(f"{output_dir}/shop_transactions.parquet")
        .select("doc_id")
        .distinct()
        .count()
        == 2
    )


def test_running_producer_picks_up_new_products_and_consumer_stores_views(
    spark, tmp_path, output_dir
):
    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "customer_id": 1,
            "product_id": 7,
            "event_time": NOON,
        }

    data_dir = write_shop_tables(
        tmp_path,
        shop_customers=[{"doc_id": 1, "customer_id": 1}],
        raw_views=[make_request(1)],
    )
    with StreamJob(spark, output_dir, Pace(every="100 milliseconds")) as job:
        producer = relay.start_producer(job, VIEW_FEED, data_dir)
        [producer_query] = spark.streams.active
        consumer = ingest.start_consumer(job, VIEW_FEED, producer.topic)
        producer_query.processAllAvailable()
        append_to_tables(
            data_dir,
            shop_products=[{"doc_id": 1, "product_id": 7, "product_name": "Lamp"}],
        )
        append_to_tables(data_dir, raw_views=[make_request(1), make_request(2)])
        producer_query.processAllAvailable()
        consumer.query.processAllAvailable()
        job.stop()
    assert_rows(
        producer.ledger.quarantine.read().select("request_id", "reason"),
        [(1, "unknown_product")],
    )
    assert_rows(consumer.store.read().select("view_id", "pname"), [(1, "Lamp")])


def test_resuming_existing_store_without_checkpoint_raises(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(tmp_path, transaction_messages=[purchase_message(1)])
    ingest.ingest_transactions(spark, data_dir, output_dir)
    with pytest.raises(RuntimeError, match="holds no progress"):
        ingest.ingest_transactions(
            spark, data_dir, output_dir, progress_dir=str(tmp_path / "elsewhere")
        )


def test_progress_report_tracks_decreasing_backlog(spark, tmp_path, output_dir):
    data_dir = str(tmp_path)
    empty_message = purchase_message(2) | {"msg_value": b""}
    append_to_tables(
        data_dir,
        view_messages=[],
        transaction_messages=[purchase_message(1), empty_message],
    )
    append_to_tables(
        data_dir,
        transaction_messages=[purchase_message(offset) for offset in (3, 4, 5)],
    )
    report = monitoring.stream_progress_report(
        spark, data_dir, output_dir, Pace(max_files=1)
    )
    purchase_progress = report.filter("consumer = 'shop_transactions'")
    metrics = purchase_progress.select(
        "state", "message_count", "rejected_count", "backlog"
    )
    assert_rows(
        metrics,
        [("running", 2, 1, 3), ("running", 3, 0, 0), ("stopped", None, None, None)],
    )


def test_backlog_is_correct_after_restart_with_older_messages(
    spark, tmp_path, output_dir
):
    data_dir = write_shop_tables(
        tmp_path,
        transaction_messages=[
            purchase_message(8),
            purchase_message(9) | {"msg_value": None},
        ],
    )
    monitoring.stream_progress_report(spark, data_dir, output_dir)
    for offset in (2, 1):
        append_to_tables(
            data_dir, transaction_messages=[purchase_message(offset, partition=offset)]
        )
    report = monitoring.stream_progress_report(
        spark, data_dir, output_dir, Pace(max_files=1)
    )
    batches = report.filter("consumer = 'shop_transactions' AND state = 'running'")
    assert_rows(batches.select("batch_number", "backlog"), [(0, 0), (1, 1), (2, 0)])


@pytest.mark.parametrize(("has_input", "states"), [(True, ["stalled"]), (False, [])])
def test_consumer_is_reported_stalled_only_with_pending_input(has_input, states):
    status = {"isTriggerActive": True, "isDataAvailable": has_input}
    consumer = SimpleNamespace(
        name="views", query=SimpleNamespace(runId="1", lastProgress=None, status=status)
    )
    monitor = monitoring.ConsumerMonitor(consumer, stall_after=-TICK)
    assert [entry["state"] for entry in monitor.new_entries()] == states


def test_stream_failure_stops_job_and_is_reported(spark, tmp_path, output_dir):
    data_dir = write_shop_tables(tmp_path)
    # Synthetic input: a corrupt Parquet file.
    Path(data_dir, "view_messages.parquet", "broken.parquet").write_bytes(
        b"not a table"
    )
    with pytest.raises(StreamingQueryException):
        monitoring.stream_progress_report(
            spark, data_dir, output_dir, Pace(every="1 second")
        )
    assert spark.streams.active == []
    terminal_states = (
        BatchTable(spark, f"{output_dir}/progress_report")
        .read()
        .filter("state != 'running'")
    )
    assert_rows(
        terminal_states.select("consumer", "state"),
        [("shop_transactions", "stopped"), ("product_views", "failed")],
    )


def test_kafka_offset_lag_counts_new_partitions_from_zero():
    assert (
        monitoring.compute_offset_lag('{"t": {"0": 5}}', '{"t": {"0": 8, "1": 2}}') == 5
    )


def test_dedup_aggregates_before_shuffle_and_prunes_history_partitions(
    spark, output_dir, monkeypatch, capsys
):
    def scratch_table_spy(df):
        df.explain()
        files_read.extend(df.inputFiles())
        return scratch_table(df)

    files_read = []
    monkeypatch.setattr(dedup, "scratch_table", scratch_table_spy)
    history = History(
        spark, output_dir, spark.range(0).schema, F.col("id"), slots_per_period=1
    )
    dedup.deduplicate_batch(spark.range(3), history, 0)
    duplicates_df = spark.range(100_000).select((F.col("id") % 2 + 2).alias("id"))
    assert_rows(dedup.deduplicate_batch(duplicates_df, history, 1), [(3,)])
    assert [Path(file).parts[-3] for file in files_read if output_dir in file] == [
        "period=2"
    ]
    plans = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Aggregate", plans
    ) and not re.search("Python|Arrow", plans)
