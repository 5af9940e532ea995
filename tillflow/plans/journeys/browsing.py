"""View-to-sale attribution, sessionization and unconverted views."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_amount, is_sale, sum_money, total
from tillflow.functions.times import WEEK, seconds_between, shift_timestamp, time_bucket
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import with_running_aggregates, last_before, sum_before
from tillflow.operators.sessions import assign_sessions, merge_runs_into_sessions
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table

SESSION_GAP = timedelta(minutes=30)

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "product_id")

# Event types on the attribution timeline, in tie-break order for equal timestamps.
_LOOKBACK_START, _VIEW, _SALE = range(3)


def view_attribution(
    transactions: DataFrame, views: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute each sale to the buyer's last view of the product within `lookback`, and count views in that window.

    Avoids a range join by unioning views and sales into one timeline per customer and purchased product. A sale's
    view count is the running count at the sale minus the running count at the start of its lookback window.
    """
    sales = transactions.filter(is_sale()).select(
        *_CUSTOMER_PRODUCT_KEYS, "doc_id", F.col("date_time").alias("time")
    )
    valid_views = views.filter(
        all_not_null(*_CUSTOMER_PRODUCT_KEYS, "event_time")
    ).select(*_CUSTOMER_PRODUCT_KEYS, "doc_id", F.col("event_time").alias("time"))
    timeline = union_by_name(
        sales.withColumns(
            {"kind": F.lit(_LOOKBACK_START), "time": shift_timestamp("time", -lookback)}
        ),
        lookup_join(
            valid_views,
            sales.select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
            _CUSTOMER_PRODUCT_KEYS,
            "semi",
        ).withColumn("kind", F.lit(_VIEW)),
        sales.withColumn("kind", F.lit(_SALE)),
    )
    is_view = F.col("kind") == _VIEW
    window_bounds = with_running_aggregates(
        timeline,
        _CUSTOMER_PRODUCT_KEYS,
        ["time", "kind", F.desc("doc_id")],
        keep=~is_view,
        views=sum_before(is_view.cast("int")),
        last_view=last_before(F.when(is_view, F.struct("doc_id", "time"))),
    )
    start_counts = window_bounds.filter(F.col("kind") == _LOOKBACK_START).select(
        "doc_id", F.col("views").alias("too_early")
    )
    view_count = F.col("views") - F.col("too_early")
    attributed_view = F.when(view_count > 0, F.col("last_view"))
    return (
        window_bounds.filter(F.col("kind") == _SALE)
        .join(start_counts, "doc_id")
        .select(
            F.col("doc_id").alias("sale_doc_id"),
            *_CUSTOMER_PRODUCT_KEYS,
            F.col("time").alias("date_time"),
            view_count.alias("view_count"),
            attributed_view["doc_id"].alias("view_doc_id"),
            seconds_between(attributed_view["time"], "time").alias("delay_seconds"),
        )
    )


def browsing_sessions(
    views: DataFrame, transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each customer's views and aggregate the sales made during each session or up to `gap` after it."""
    bucketed_views = scratch_table(
        views.filter(all_not_null("customer_id", "event_time"))
        .groupBy(
            "customer_id", time_bucket("event_time", gap).alias("slot"), "product_id"
        )
        .agg(
            F.min("event_time").alias("event_time"),
            F.max("event_time").alias("last"),
            F.count("*").alias("views"),
        )
    )
    sales = transactions.filter(
        is_sale() & all_not_null("customer_id", "date_time")
    ).select(
        "doc_id",
        "customer_id",
        F.col("date_time").alias("event_time"),
        purchase_amount().alias("amount"),
    )
    runs = bucketed_views.groupBy("customer_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("last").alias("last")
    )
    sessions = merge_runs_into_sessions(runs, "customer_id", gap).toDF(
        "customer_id", "session_start", "session_end"
    )
    return (
        assign_sessions(
            union_by_name(bucketed_views.drop("slot", "last"), sales),
            sessions,
            "customer_id",
            "event_time",
            gap,
        )
        .groupBy("customer_id", "session_start", "session_end")
        .agg(
            total("views").alias("view_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.count_if(F.isnull("views")).alias("sale_count"),
            sum_money("amount").alias("revenue"),
        )
    )


def viewed_never_bought(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the products that each customer has viewed but never bought."""
    return (
        views.filter(all_not_null(*_CUSTOMER_PRODUCT_KEYS))
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.count("*").alias("view_count"),
            total("view_duration").alias("view_seconds"),
            F.max("event_time").alias("last_view"),
        )
        .join(
            transactions.filter(is_sale()).select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
            list(_CUSTOMER_PRODUCT_KEYS),
            "anti",
        )
    )
