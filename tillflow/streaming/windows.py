"""Event-time windows, sessions and joins over rows that arrive on time.

Spark's built-in watermark drops late rows silently, and which rows it drops depends on batch boundaries. These jobs
keep their state in tables instead, so results are independent of batch size and file order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    MONEY_TYPE,
    purchase_amount,
    is_sale,
    sales_measures,
    total,
)
from tillflow.functions.times import (
    HOUR,
    format_interval,
    to_micros,
    shift_timestamp,
    time_bucket,
    time_bucket_start,
    utc_month,
)
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.sessions import merge_runs_into_sessions
from tillflow.operators.unions import union_by_name
from tillflow.plans.journeys.browsing import SESSION_GAP
from tillflow.scratch import scratch_table
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.upserts import increment_by
from tillflow.sources.tables import TRANSACTIONS, VIEWS
from tillflow.streaming.lateness import ALLOWED_LATENESS, is_on_time
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tillflow.streaming.waiting import ProcessingTimeWatermark, PendingRowBuffer

SALES_SLIDE = timedelta(minutes=15)
CONVERSION_WINDOW = HOUR

_CUSTOMER_PRODUCT_KEY = ("customer_id", "product_id")
_SLIDING_SCHEMA = """window_start timestamp, region string, sale_count bigint, units bigint,
    revenue decimal(38,2), window_month date"""
_CONVERSION_COLUMNS = (
    "view_doc_id",
    "sale_doc_id",
    *_CUSTOMER_PRODUCT_KEY,
    "event_time",
    "date_time",
    "amount",
)


@dataclass(frozen=True)
class _WindowAggregation:
    """A window aggregation over the `eligible` views, which are pre-aggregated by `key` and time bucket of `width`.

    `merge` combines these partial aggregates with existing windows. `reach` is a window's inclusive end in epoch
    microseconds, and `columns` are the output columns written alongside a closed window's metrics.
    """

    eligible: Column
    key: str
    width: timedelta
    merge: Callable[[DataFrame], DataFrame]
    reach: Column
    columns: tuple[Column | str, ...]


def stream_views_tumbling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate view count and viewing time per category in one-hour tumbling windows.

    Each window is appended once, when the latest view is at least an hour past its end. Views that are late, have no
    event time, or arrive after their window was written are routed to `late_views`.
    """
    hour_bucket = time_bucket("first", HOUR)

    def merge_windows(partials_df: DataFrame) -> DataFrame:
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        return (
            partials_df.groupBy("category", hour_bucket.alias("hour"))
            .agg(*bounds, *_sum_view_metrics())
            .drop("hour")
        )

    output_cols = time_bucket_start(hour_bucket, HOUR).alias("window_start"), "category"
    window_agg = _WindowAggregation(
        F.lit(True),
        "category",
        HOUR,
        merge_windows,
        (hour_bucket + 1) * to_micros(HOUR) - 1,
        output_cols,
    )
    with StreamJob(spark, output_dir, pace) as job:
        table = _start_closed_window_query(job, "hourly_views", data_dir, window_agg)
    return table.read()


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize views and emit each session once both its inactivity gap and the allowed lateness have elapsed.

    Until then, an out-of-order view can still merge two sessions. Views that are late, have no event time, or arrive
    after the sessions for their time range were written are routed to `late_views`.
    """

    def merge_sessions(partials_df: DataFrame) -> DataFrame:
        return merge_runs_into_sessions(
            partials_df, "customer_id", SESSION_GAP, *_sum_view_metrics()
        )

    window_end = F.unix_micros("last") + to_micros(SESSION_GAP)
    output_cols = (
        "customer_id",
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
    )
    window_agg = _WindowAggregation(
        all_not_null("customer_id"),
        "customer_id",
        SESSION_GAP,
        merge_sessions,
        window_end,
        output_cols,
    )
    with StreamJob(spark, output_dir, pace) as job:
        table = _start_closed_window_query(job, "sessions", data_dir, window_agg)
    return table.read()


def stream_sales_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert sales totals per region for one-hour windows that slide every 15 minutes.

    Sales that are late or have no timestamp are routed to `late_sales`.
    """
    window = F.window("date_time", format_interval(HOUR), format_interval(SALES_SLIDE))
    with StreamJob(spark, output_dir, pace) as job:
        table = job.upsert_table("sliding_sales", _SLIDING_SCHEMA, "window_month")
        late_table = job.batch_table("late_sales")

        def write_batch(sales_df: DataFrame, batch_id: int) -> None:
            late_table.append(sales_df.filter(~is_on_time("date_time")), batch_id)
            increments_df = (
                sales_df.filter(is_on_time("date_time"))
                .groupBy(window, "region")
                .agg(*sales_measures())
            )
            table.merge(
                with_window_start(increments_df),
                batch_id,
                increment_by(["window_month", "window_start", "region"]),
            )

        job.start(
            "sliding_sales",
            job.read(TRANSACTIONS, data_dir).filter(is_sale()),
            write_batch,
            [table, late_table],
        )
    return table.read().drop("window_month")


def stream_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each sale to the customer's views of that product in the preceding hour, regardless of arrival order.

    A match is appended by the batch in which its second row arrives. That batch looks up the first row in a history
    table, reading only the partitions for its own days and the adjacent ones.
    """
    with StreamJob(spark, output_dir, pace) as job:
        views_df = job.read(VIEWS, data_dir).filter(is_on_time("event_time"))
        sales_df = job.read(TRANSACTIONS, data_dir).filter(
            is_sale() & is_on_time("date_time")
        )
        sales_df = sales_df.withColumn("amount", purchase_amount().cast(MONEY_TYPE))
        events_df = union_by_name(
            views_df.select(
                F.col("doc_id").alias("view_doc_id"),
                *_CUSTOMER_PRODUCT_KEY,
                "event_time"
            ),
            sales_df.select(
                F.col("doc_id").alias("sale_doc_id"),
                *_CUSTOMER_PRODUCT_KEY,
                "date_time",
                "amount"
            ),
        ).filter(all_not_null(*_CUSTOMER_PRODUCT_KEY))
        history = job.history(
            "events", events_df.schema, F.coalesce("event_time", "date_time")
        )
        table = job.batch_table(
            "conversions", events_df.select(*_CONVERSION_COLUMNS).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = scratch_table(batch_df)
            if batch_id:
                days = {
                    day + offset
                    for day in history.slots_of(batch_df)
                    for offset in (-1, 0, 1)
                }
                history_df = history.read(days, before=batch_id)
                table.append(
                    _join_views_to_sales(
                        union_by_name(history_df, batch_df), batch_df
                    ).union(_join_views_to_sales(batch_df, history_df)),
                    batch_id,
                )
            else:
                table.append(_join_views_to_sales(batch_df, batch_df), batch_id)
            history.append(batch_df, batch_id)

        job.start("conversions", events_df, write_batch, [table, history])
    return table.read()


def with_window_start(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and the `window_month` partition column."""
    start = F.col("window.start")
    return df.withColumns(
        {"window_start": start, "window_month": utc_month(start)}
    ).drop("window")


def _join_views_to_sales(
    view_source_df: DataFrame, sale_source_df: DataFrame
) -> DataFrame:
    """Range join views to sales, with the hour bucket in the join key. Sales probe their own and the previous hour."""
    view_bucket = time_bucket("event_time", CONVERSION_WINDOW)
    sale_bucket = time_bucket("date_time", CONVERSION_WINDOW)
    views_df = view_source_df.filter(all_not_null("event_time")).select(
        "view_doc_id", *_CUSTOMER_PRODUCT_KEY, "event_time", view_bucket.alias("slot")
    )
    sales_df = sale_source_df.filter(all_not_null("date_time")).select(
        "sale_doc_id",
        *_CUSTOMER_PRODUCT_KEY,
        "date_time",
        "amount",
        F.explode(F.array(sale_bucket - 1, sale_bucket)).alias("slot")
    )
    in_window = F.col("date_time").between(
        F.col("event_time"), shift_timestamp("event_time", CONVERSION_WINDOW)
    )
    return (
        lookup_join(views_df, sales_df, [*_CUSTOMER_PRODUCT_KEY, "slot"], "inner")
        .filter(in_window)
        .select(*_CONVERSION_COLUMNS)
    )


def _sum_view_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("view_count", "view_seconds")]


def _start_closed_window_query(
    job: StreamJob, name: str, data_dir: str, window_agg: _WindowAggregation
) -> BatchTable:
    """Start a query that appends each window to the table `name` once it can no longer receive on-time views.

    The latest view's window is always open, so the end of the latest closed window can be stored on the open windows
    as `closed_through`.
    """

    def pre_aggregate(views_df: DataFrame) -> DataFrame:
        partials_df = views_df.groupBy(
            window_agg.key, time_bucket("event_time", window_agg.width).alias("slot")
        ).agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("view_count"),
            total("view_duration").alias("view_seconds"),
        )
        return partials_df.drop("slot").withColumn(
            "closed_through", F.lit(None).cast("bigint")
        )

    def select_output(merged_df: DataFrame) -> DataFrame:
        return merged_df.select(*window_agg.columns, "view_count", "view_seconds")

    stream_df = job.read(VIEWS, data_dir)
    output_table = job.batch_table(name, select_output(pre_aggregate(stream_df)).schema)
    late_table = job.batch_table("late_views")
    watermark_tracker = ProcessingTimeWatermark(job, name, VIEWS, data_dir)
    open_windows = PendingRowBuffer(job, "open", pre_aggregate(stream_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        closed_through_micros = (
            open_windows.before(batch_id).agg(F.max("closed_through")).first()[0]
            if batch_id
            else None
        )
        closed_through = F.lit(closed_through_micros).cast("bigint")
        is_accepted = is_on_time("event_time") & ~(
            F.unix_micros("event_time") <= closed_through
        ).eqNullSafe(True)

        def close_windows(
            partials_df: DataFrame, processing_watermark: int
        ) -> DataFrame:
            merged_df = scratch_table(window_agg.merge(partials_df))
            event_watermark = merged_df.agg(
                F.least(F.max(F.unix_micros("last")), F.lit(processing_watermark))
            ).first()[0] - to_micros(ALLOWED_LATENESS)
            closed_df = merged_df.filter(window_agg.reach < event_watermark)
            output_table.append(select_output(closed_df), batch_id)
            new_closed_through = F.greatest(
                closed_through, closed_df.agg(F.max(window_agg.reach)).scalar()
            )
            return merged_df.filter(window_agg.reach >= event_watermark).withColumn(
                "closed_through", new_closed_through
            )

        views_df = batch_df.filter(window_agg.eligible)
        late_table.append(views_df.filter(~is_accepted), batch_id)
        open_windows.advance(
            pre_aggregate(views_df.filter(is_accepted)),
            batch_id,
            watermark_tracker.after(batch_df, batch_id),
            close_windows,
        )

    job.start(name, stream_df, write_batch, [late_table, open_windows])
    return output_table
