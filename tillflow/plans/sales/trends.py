"""Revenue over time. Window functions run over daily or monthly aggregates, never over individual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    MONEY_TYPE,
    purchase_amount,
    is_sale,
    sum_money,
    safe_divide,
    sales_measures,
)
from tillflow.functions.times import utc_day, utc_month
from tillflow.functions.validation import all_not_null
from tillflow.operators.calendars import build_date_spine
from tillflow.scratch import checkpoint


def revenue_by_period(transactions: DataFrame) -> DataFrame:
    """Aggregate sales, distinct buyers, units and revenue for each day and month with at least one sale."""
    sales = _get_dated_sales(transactions).withColumn(
        "sale_month", utc_month("date_time")
    )
    sale_count, units, revenue = sales_measures()
    return (
        sales.groupingSets([["sale_day"], ["sale_month"]], "sale_day", "sale_month")
        .agg(
            F.when(F.grouping("sale_day") == 0, "day")
            .otherwise("month")
            .alias("grain"),
            F.coalesce("sale_day", "sale_month").alias("period_start"),
            sale_count,
            F.count_distinct("customer_id").alias("buyer_count"),
            units,
            revenue,
        )
        .drop("sale_day", "sale_month")
    )


def revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute revenue for every calendar day, with day-over-day change, running total and 7-day moving average."""
    day_window = Window.orderBy("sale_day")
    rolling_7d_window = day_window.rowsBetween(-6, Window.currentRow)
    previous_revenue = F.lag("revenue").over(day_window)
    change = F.col("revenue") - previous_revenue
    return _compute_dense_daily_revenue(_get_dated_sales(transactions)).select(
        "sale_day",
        "revenue",
        change.cast(MONEY_TYPE).alias("revenue_change"),
        safe_divide(change, previous_revenue).alias("change_rate"),
        F.sum("revenue").over(day_window).alias("running_revenue"),
        safe_divide(
            F.sum("revenue").over(rolling_7d_window),
            F.count("*").over(rolling_7d_window),
        ).alias("average_7d"),
    )


def category_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly revenue per region and category, with month-over-month growth and share of regional revenue."""
    monthly_revenue = (
        _get_dated_sales(transactions)
        .groupBy("region", "category", utc_month("date_time").alias("sale_month"))
        .agg(sum_money(purchase_amount()).alias("revenue"))
    )
    month_window = Window.partitionBy("region", "category").orderBy("sale_month")
    has_previous_month = F.lag("sale_month").over(month_window) == F.add_months(
        "sale_month", -1
    )
    previous_revenue = (
        F.when(has_previous_month, F.lag("revenue").over(month_window))
        .otherwise(0)
        .cast(MONEY_TYPE)
    )
    region_revenue = F.sum("revenue").over(Window.partitionBy("region", "sale_month"))
    return monthly_revenue.withColumn("previous_revenue", previous_revenue).withColumns(
        {
            "growth": safe_divide(
                F.col("revenue") - F.col("previous_revenue"), "previous_revenue"
            ),
            "region_share": safe_divide("revenue", region_revenue),
        }
    )


def revenue_anomalies(
    transactions: DataFrame, lookback_days: int = 28, num_stddevs: float = 3
) -> DataFrame:
    """Flag daily revenue per country as 'high', 'low' or 'normal' against the trailing mean and standard deviation."""
    daily_revenue = _compute_dense_daily_revenue(
        _get_dated_sales(transactions).filter(all_not_null("country")), "country"
    )
    lookback_window = (
        Window.partitionBy("country")
        .orderBy("sale_day")
        .rowsBetween(-lookback_days, -1)
    )
    rolling_stats = daily_revenue.withColumns(
        {
            "known_days": F.count("*").over(lookback_window),
            "history_total": F.sum("revenue").over(lookback_window),
            "deviation": F.stddev_samp("revenue").over(lookback_window),
        }
    )
    # Subtract in decimal arithmetic so a constant series, whose standard deviation is 0, matches its baseline exactly.
    residual = safe_divide(
        F.col("revenue") * lookback_days - F.col("history_total"), F.lit(lookback_days)
    )
    threshold = F.col("deviation") * num_stddevs
    return rolling_stats.filter(F.col("known_days") == lookback_days).select(
        "country",
        "sale_day",
        "revenue",
        safe_divide("history_total", F.lit(lookback_days)).alias("baseline"),
        "deviation",
        F.when(residual > threshold, "high")
        .when(residual < -threshold, "low")
        .otherwise("normal")
        .alias("flag"),
    )


def _get_dated_sales(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_sale() & all_not_null("date_time")).withColumn(
        "sale_day", utc_day("date_time")
    )


def _compute_dense_daily_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    daily_revenue = checkpoint(
        sales.groupBy(*keys, "sale_day").agg(F.sum(purchase_amount()).alias("revenue"))
    )
    dense_revenue = build_date_spine(daily_revenue, "sale_day", *keys).join(
        daily_revenue, [*keys, "sale_day"], "left"
    )
    return dense_revenue.withColumn("revenue", F.zeroifnull("revenue").cast(MONEY_TYPE))
