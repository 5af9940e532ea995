"""Customer retention, activity and repurchase metrics.

Events are first reduced to one row per customer and day or month, which bounds every per-customer window.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_amount, is_sale, sum_money, safe_divide
from tillflow.functions.times import utc_day, utc_month
from tillflow.functions.validation import all_not_null
from tillflow.operators.calendars import build_date_spine
from tillflow.operators.ordered import value_at_quantile
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint

# Lengths in days of the rolling windows over which active customers are counted.
ACTIVE_WINDOW_DAYS = (1, 7, 30)


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly buyers, retention and revenue for cohorts defined by month of first purchase."""
    monthly_sales = (
        _filter_customer_sales(transactions)
        .groupBy("customer_id", utc_month("date_time").alias("month"))
        .agg(F.sum(purchase_amount()).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_sales.groupBy(
        "cohort_month",
        (_month_number("month") - _month_number("cohort_month")).alias("months_since"),
    ).agg(F.count("*").alias("buyer_count"), sum_money("revenue").alias("revenue"))
    cohort_size = F.first("buyer_count").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyer_count",
        safe_divide("buyer_count", cohort_size).alias("retention"),
        "revenue",
    )


def rolling_active_customers(
    views: DataFrame, transactions: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute exact active customer counts over trailing 1, 7 and 30-day windows, inclusive of each day.

    Each active day opens an interval that ends no later than the customer's next active day. A customer's
    intervals never overlap, so distinct counts reduce to sums.
    """
    events = union_by_name(
        views, interactions, transactions.withColumnRenamed("date_time", "event_time")
    )
    active_days = (
        events.filter(all_not_null("customer_id", "event_time"))
        .select("customer_id", utc_day("event_time").alias("activity_day"))
        .distinct()
    )
    next_active_day = F.lead("activity_day").over(
        Window.partitionBy("customer_id").orderBy("activity_day")
    )
    interval_days = F.least(
        F.datediff(next_active_day, "activity_day"), F.lit(max(ACTIVE_WINDOW_DAYS))
    )
    intervals = checkpoint(
        active_days.withColumn("days", interval_days)
        .groupBy("activity_day", "days")
        .count()
    )

    idle_days = F.col("idle_days")
    active_counts = (
        intervals.withColumn(
            "idle_days", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("activity_day", idle_days).alias("activity_day"))
        .agg(
            *(
                F.sum(F.when(idle_days < days, F.col("count"))).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            )
        )
    )
    daily_counts = (
        build_date_spine(intervals, "activity_day")
        .join(active_counts, "activity_day", "left")
        .fillna(0)
    )
    return daily_counts.withColumn("stickiness", safe_divide("active_1d", "active_30d"))


def repurchase_intervals(transactions: DataFrame) -> DataFrame:
    """Compute per-category statistics on the intervals between a customer's consecutive purchase days."""
    purchase_days = (
        _filter_customer_sales(transactions)
        .select("customer_id", "category", utc_day("date_time").alias("day"))
        .distinct()
    )
    purchase_window = Window.partitionBy("customer_id", "category").orderBy("day")
    histogram = (
        purchase_days.select(
            "category",
            F.datediff("day", F.lag("day").over(purchase_window)).alias("value"),
            (F.row_number().over(purchase_window) == 2).alias("first_return"),
        )
        .filter(all_not_null("value"))
        .groupBy("category", "value")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("first_return").alias("first_returns"),
        )
    )
    # Window partitions stay small: a category's histogram is bounded by the number of days in the date range.
    category_window = Window.partitionBy("category")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("frequency").over(category_window.orderBy("value")),
            "size": F.sum("frequency").over(category_window),
        }
    )
    return cumulative_histogram.groupBy("category").agg(
        F.sum("frequency").alias("interval_count"),
        F.sum("first_returns").alias("repeat_buyers"),
        safe_divide(
            F.sum(F.col("value") * F.col("frequency")), F.sum("frequency")
        ).alias("mean_days"),
        value_at_quantile(Fraction(1, 2), F.col("reached"), F.col("size")).alias(
            "median_days"
        ),
        value_at_quantile(Fraction(9, 10), F.col("reached"), F.col("size")).alias(
            "p90_days"
        ),
    )


def _filter_customer_sales(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_sale() & all_not_null("customer_id", "date_time"))


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
