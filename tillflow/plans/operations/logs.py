"""Application log metrics and incident detection. Redelivered records are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.domain import ERROR, INFO, WARNING
from tillflow.functions.measures import (
    purchase_amount,
    count_labels,
    is_canceled,
    sum_money,
    safe_divide,
    total,
)
from tillflow.functions.times import HOUR, time_bucket, time_bucket_start
from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import with_row_number

INCIDENT_WINDOW = timedelta(minutes=5)

# A time window triggers an alert when both its error count and its error rate reach these thresholds.
ALERT_MIN_ERRORS = 3
ALERT_ERROR_RATE = 0.25


def error_measures() -> list[Column]:
    """Return the `log_count` and `error_count` aggregate expressions for log records."""
    return [
        F.count("*").alias("log_count"),
        F.count_if(F.col("log_level") == ERROR).alias("error_count"),
    ]


def meets_alert_threshold() -> Column:
    """Return the predicate on `error_measures` shared by incident detection and live alerts."""
    return F.col("error_count") >= F.greatest(
        F.lit(ALERT_MIN_ERRORS), F.col("log_count") * ALERT_ERROR_RATE
    )


def get_timestamped_logs(logs: DataFrame) -> DataFrame:
    """Return the id, time and level of records with a non-null event time. Does not deduplicate redeliveries."""
    return logs.filter(all_not_null("event_time")).select(
        "log_id", "event_time", "log_level"
    )


def log_levels_hourly(logs: DataFrame) -> DataFrame:
    """Compute hourly record counts by log level and the error rate. Hours without records are omitted."""
    levels = {"info_count": INFO, "warning_count": WARNING, "error_count": ERROR}
    return (
        get_timestamped_logs(logs)
        .distinct()
        .groupBy(
            time_bucket_start(time_bucket("event_time", HOUR), HOUR).alias(
                "window_start"
            )
        )
        .agg(*count_labels("log_level", levels), F.count("*").alias("log_count"))
        .withColumn("error_rate", safe_divide("error_count", "log_count"))
        .drop("log_count")
    )


def error_incident_impact(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Detect incidents and aggregate the transactions made during each.

    An incident is a run of consecutive five-minute windows that meet the alert threshold.
    """
    alert_windows = (
        get_timestamped_logs(logs)
        .distinct()
        .groupBy(time_bucket("event_time", INCIDENT_WINDOW).alias("slot"))
        .agg(*error_measures())
        .filter(meets_alert_threshold())
    )
    transaction_stats = transactions.groupBy(
        time_bucket("date_time", INCIDENT_WINDOW).alias("slot")
    ).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_canceled()).alias("canceled_count"),
        F.sum(F.when(is_canceled(), purchase_amount())).alias("canceled_amount"),
    )
    # Gaps and islands: `slot` minus the row number is constant across consecutive windows, so it identifies the run.
    return (
        with_row_number(alert_windows, ["slot"], "number")
        .join(transaction_stats, "slot", "left")
        .groupBy((F.col("slot") - F.col("number")).alias("run"))
        .agg(
            time_bucket_start(F.min("slot"), INCIDENT_WINDOW).alias("incident_start"),
            time_bucket_start(F.max("slot") + 1, INCIDENT_WINDOW).alias("incident_end"),
            *(
                total(name).alias(name)
                for name in ("error_count", "transaction_count", "canceled_count")
            ),
            sum_money("canceled_amount").alias("canceled_amount"),
        )
        .drop("run")
    )
