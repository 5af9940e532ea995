"""Compact small event batches into monthly partitions so that reports benefit from partition pruning."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_amount, is_sale, sum_money, total
from tillflow.functions.times import in_month, utc_month
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks import WriteVerificationError
from tillflow.sources.tables import TRANSACTIONS, VIEWS


def archive_views_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Archive views partitioned by event month, verify row counts and return the archive manifest.

    Each partition written is overwritten. Pass month start dates in `months` to rewrite only those partitions.
    """
    path = VIEWS.copy_path(spark, data_dir, resolve_output_folder(spark, output_dir))
    view_seconds = total("view_duration").alias("view_seconds")
    return archive_events(
        VIEWS.read(spark, data_dir), "event_time", path, months, view_seconds
    )


def archive_transactions_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Archive purchases partitioned by event month, verify row counts and return the archive manifest.

    Each partition written is overwritten. Pass month start dates in `months` to rewrite only those partitions.
    """
    path = TRANSACTIONS.copy_path(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    revenue = sum_money(F.when(is_sale(), purchase_amount())).alias("revenue")
    return archive_events(
        TRANSACTIONS.read(spark, data_dir), "date_time", path, months, revenue
    )


def archive_events(
    events: DataFrame, time_col: str, path: str, months: Sequence[date], measure: Column
) -> DataFrame:
    """Archive events in `months` (all if empty) and return statistics for every partition, with `measure` last.

    Events with a null `time_col` are written to a separate partition.
    """
    month_filter = (
        reduce(or_, (in_month(time_col, month) for month in months))
        if months
        else F.lit(True)
    )
    filtered = events.filter(month_filter).withColumn(
        "event_month", utc_month(time_col)
    )
    # Range partitioning by time balances tasks despite skewed months and improves min/max data skipping.
    clustered = filtered.repartitionByRange(time_col, "doc_id").sortWithinPartitions(
        "event_month", time_col
    )
    writer = clustered.write.partitionBy("event_month").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)

    archived = events.sparkSession.read.schema(filtered.schema).parquet(path)
    manifest = checkpoint(
        archived.groupBy("event_month").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.min(time_col).alias("first_event"),
            F.max(time_col).alias("last_event"),
            measure,
        )
    )
    # Safe to collect: both results have one row per month.
    expected_counts = dict(filtered.groupBy("event_month").count().collect())
    actual_counts = dict(manifest.select("event_month", "row_count").collect())
    if mismatched_months := [
        month
        for month, count in expected_counts.items()
        if actual_counts.get(month) != count
    ]:
        raise WriteVerificationError(
            f"the archive in {path} has the wrong number of rows for {mismatched_months}"
        )
    return manifest
