"""Streaming dashboard tables that are updated by every event, including late and out-of-order ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_amount, is_sale, sum_money, safe_divide
from tillflow.functions.times import format_interval, utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.ranking import top_n_per_group
from tillflow.plans.operations.logs import (
    get_timestamped_logs,
    error_measures,
    meets_alert_threshold,
)
from tillflow.scratch import scratch_table
from tillflow.sinks.keyed import KeyedTable
from tillflow.sinks.upserts import increment_by, upsert_by
from tillflow.sources.tables import LOGS, TRANSACTIONS, VIEWS
from tillflow.streaming.dedup import start_deduplicated_query
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from tillflow.streaming.windows import with_window_start

ALERT_WINDOW = timedelta(minutes=10)
ALERT_SLIDE = timedelta(minutes=5)

_LEADERBOARD_SCHEMA = (
    "event_day date, place int, product_id bigint, view_count bigint, event_month date"
)
_ALERT_SCHEMA = "window_start timestamp, log_count bigint, error_count bigint, error_rate double, window_month date"
_COUNT_SCHEMA = (
    "window_start timestamp, log_count bigint, error_count bigint, window_month date"
)


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    count: int = 10,
) -> DataFrame:
    """Maintain a daily leaderboard of the most viewed products, breaking ties by lowest product id.

    All counts are kept in the state store. Since they only increase, each batch needs to rank only the products
    already on the leaderboard and those it has just updated.
    """

    def rerank(leaderboard_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        candidates_df = upsert_by(["event_day", "product_id"])(
            leaderboard_df.drop("place"), changes_df
        )
        return top_n_per_group(
            candidates_df, ["event_day"], [F.desc("view_count"), "product_id"], count
        )

    with StreamJob(spark, output_dir, pace) as job:
        view_counts_df = (
            job.read(VIEWS, data_dir)
            .filter(all_not_null("product_id", "event_time"))
            .groupBy(utc_day("event_time").alias("event_day"), "product_id")
            .agg(F.count("*").alias("view_count"))
            .withColumn("event_month", F.trunc("event_day", "month"))
        )
        table = job.upsert_table("top_products", _LEADERBOARD_SCHEMA, "event_month")
        job.upsert("top_products", view_counts_df, table, rerank)
    return table.read().drop("event_month")


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's purchase count, spend and latest purchase by event time.

    The running totals are kept in the state store, and each batch upserts only the customers that changed.
    """
    latest_purchase = F.max(
        F.when(
            all_not_null("date_time"),
            F.struct("date_time", "doc_id", "product_id", "status"),
        )
    )
    with StreamJob(spark, output_dir, pace) as job:
        totals_df = (
            job.read(TRANSACTIONS, data_dir)
            .filter(all_not_null("customer_id"))
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("transaction_count"),
                F.count_if(is_sale()).alias("sale_count"),
                sum_money(F.when(is_sale(), purchase_amount())).alias("spend"),
                latest_purchase["date_time"].alias("last_time"),
                latest_purchase["product_id"].alias("last_product_id"),
                latest_purchase["status"].alias("last_status"),
            )
        )
        # Recover first, or a partially published batch would be completed without being re-read, losing its state.
        table = KeyedTable(
            spark, f"{job.folder}/customer_totals", totals_df.schema, "customer_id"
        ).recover()
        job.start(
            "customer_totals", totals_df, table.upsert, [table], output_mode="update"
        )
    return table.read()


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the ten-minute sliding windows whose error rate meets the alert threshold.

    An alert is retracted if later records bring its window below the threshold.
    """

    def merge_alerts(alerts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert_by(["window_start"])(alerts_df, changes_df).filter(
            meets_alert_threshold()
        )

    with StreamJob(spark, output_dir, pace) as job:
        counts_table = job.upsert_table("log_counts", _COUNT_SCHEMA, "window_month")
        alerts_table = job.upsert_table("alerts", _ALERT_SCHEMA, "window_month")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            window = F.window(
                "event_time",
                format_interval(ALERT_WINDOW),
                format_interval(ALERT_SLIDE),
            )
            increments_df = scratch_table(
                with_window_start(batch_df.groupBy(window).agg(*error_measures()))
            )
            counts_table.merge(
                increments_df, batch_id, increment_by(["window_month", "window_start"])
            )
            updated_counts_df = counts_table.read(near=increments_df).join(
                increments_df, "window_start", "semi"
            )
            error_rates_df = updated_counts_df.withColumn(
                "error_rate", safe_divide("error_count", "log_count")
            )
            alerts_table.merge(error_rates_df, batch_id, merge_alerts)

        logs_df = get_timestamped_logs(job.read(LOGS, data_dir))
        start_deduplicated_query(
            job,
            "alerts",
            logs_df,
            ["log_id", "event_time"],
            "event_time",
            write_batch,
            [counts_table, alerts_table],
        )
    return alerts_table.read().drop("window_month")
